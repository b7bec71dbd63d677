"""Entry points for user jobs that read from a landing folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.users import erasure, linking, profiles, sampling, totals
from starmart.plans.warehouse.dimensions import dim_user
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.workspace import new_staging_path
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import (
    ACCOUNTS,
    PAYMENT_DETAILS,
    PLANS,
    REGISTRATIONS,
    SUBSCRIPTIONS,
)


def mask_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registration's masked email, flagging those that masking leaves exposed."""
    return profiles.flag_exposed_emails(
        Extracts.from_parquet(spark, folder).cleaned(REGISTRATIONS)
    )


def users_with_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Join account rows to their registrations, retaining unregistered users."""
    extracts = Extracts.from_parquet(spark, folder)
    return profiles.users_with_registrations(
        extracts.cleaned(ACCOUNTS), extracts.cleaned(REGISTRATIONS)
    )


def dim_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return user profile versions with validity ranges (SCD Type 2) for point-in-time joins."""
    return profiles.profile_history(
        Extracts.from_parquet(spark, folder).cleaned(REGISTRATIONS)
    )


def sessions_with_profile_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each session to the user profile version that was valid at its start time."""
    sessions = Extracts.from_parquet(spark, folder).sessions()
    return profiles.sessions_with_profile_version(
        sessions, dim_user_history(spark, folder)
    )


def dim_user_rebuild_diff(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Map user surrogate keys from a year-end build to those from a full rebuild."""
    extracts = Extracts.from_parquet(spark, folder)
    accounts = extracts.cleaned(ACCOUNTS)
    registrations = extracts.cleaned(REGISTRATIONS)
    by_year_end = F.col("received_at") < F.lit(date(year + 1, 1, 1))
    year_end_dim, rebuilt_dim = run_concurrently(
        spark,
        lambda: dim_user(
            accounts.filter(by_year_end), registrations.filter(by_year_end)
        ),
        lambda: dim_user(accounts, registrations),
    )
    return profiles.compare_user_keys(year_end_dim, rebuilt_dim)


def payments_with_user_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join each payment row to the user dimension through its registration."""
    extracts = Extracts.from_parquet(spark, folder)
    registrations = extracts.cleaned(REGISTRATIONS)
    users = dim_user(extracts.cleaned(ACCOUNTS), registrations)
    return profiles.payments_with_user_key(
        extracts.cleaned(SUBSCRIPTIONS), extracts.cleaned(PLANS), registrations, users
    )


def user_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user with registration, play and spending totals."""
    extracts = Extracts.from_parquet(spark, folder)
    return totals.user_overview(
        extracts.cleaned(ACCOUNTS),
        extracts.cleaned(REGISTRATIONS),
        extracts.sessions(),
        extracts.cleaned(SUBSCRIPTIONS),
        extracts.cleaned(PLANS),
    )


def signup_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return registered and subscribed counts and time to subscribe per monthly player cohort."""
    extracts = Extracts.from_parquet(spark, folder)
    return totals.signup_funnel(
        extracts.session_dates(),
        extracts.cleaned(REGISTRATIONS),
        extracts.subscriptions(),
    )


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts by shared emails and cards to identify households and repeat sign-ups."""
    sources = (ACCOUNTS, REGISTRATIONS, SUBSCRIPTIONS, PAYMENT_DETAILS)
    extracts = Extracts.from_parquet(spark, folder).open(sources)
    return linking.linked_accounts(*map(extracts.cleaned, sources))


def user_sample_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    share: float = sampling.SAMPLE_FRACTION,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Write all rows for a deterministic sample of users and return row counts per user."""
    extracts = Extracts.from_parquet(spark, folder)
    output = output or new_staging_path(spark, "user-sample")
    return sampling.count_rows_per_user(
        sampling.write_user_sample(extracts, output, share, seed)
    )


def dormant_user_erasure(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: date = date(ANALYSIS_YEAR, 1, 1),
) -> DataFrame:
    """Erase PII of users inactive since `cutoff` from a stored copy; return a row-level audit."""
    extracts = Extracts.from_parquet(spark, folder)
    pii_store = erasure.PiiExtractStore(
        spark, output or new_staging_path(spark, "personal-extracts")
    )
    pii_store.store(extracts)
    sessions = extracts.session_dates(DateRange(cutoff, date.max))
    return pii_store.audit(
        pii_store.erase_dormant(extracts.subscriptions(), sessions, cutoff)
    )
