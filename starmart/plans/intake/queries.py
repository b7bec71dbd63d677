"""Entry points for auditing, screening and preparing a folder of landed extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cleaning import nullify_missing_markers
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.intake import audits, screening, timeliness
from starmart.plans.warehouse.receipts import row_counts
from starmart.runtime.workspace import new_staging_path
from starmart.sources import session_files
from starmart.sources.extracts import Extracts
from starmart.sources.formats import write_with_quarantine
from starmart.sources.layouts import (
    ACCOUNTS,
    CHANNELS,
    EXTRACT_SCHEMAS,
    PAYMENT_DETAILS,
    REGISTRATIONS,
    SESSION_FILES,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
)
from starmart.sources.prepared import write_prepared


def key_uniqueness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report uniqueness and duplicate counts for each extract's natural key."""
    return audits.audit_keys(
        Extracts.from_parquet(spark, folder).open(audits.NATURAL_KEYS)
    )


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether at least 95% of the rows have a match for each foreign key."""
    return audits.audit_foreign_keys(
        Extracts.from_parquet(spark, folder).open(EXTRACT_SCHEMAS)
    )


def date_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid values per date or time column and report whether at least 95% are usable."""
    return audits.audit_dates(Extracts.from_parquet(spark, folder))


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile session arrival delays by month, to help decide when monthly figures are final."""
    return timeliness.arrival_delays(Extracts.from_parquet(spark, folder).sessions())


def session_overcount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicates and corrections inflate monthly session counts."""
    return timeliness.session_overcount(Extracts.from_parquet(spark, folder).sessions())


def calendar_coverage_audit(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Count the rows whose dates are missing from the date dimension as built at year end."""
    source_names = (SESSIONS, SUBSCRIPTIONS, REGISTRATIONS)
    extracts = Extracts.from_parquet(spark, folder).open(source_names)
    tables = {name: extracts.cleaned(name) for name in source_names}
    return timeliness.calendar_coverage(spark, tables, built_on=date(year + 1, 1, 1))


def prepare_extracts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a cleaned copy partitioned by month to speed up reports, and return its row counts."""
    extracts = Extracts.from_parquet(spark, folder)
    return row_counts(
        spark, write_prepared(extracts, output or new_staging_path(spark, "prepared"))
    )


def clean_payment_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment details with missing-value markers set to null and expiry dates parsed."""
    return Extracts.from_parquet(spark, folder).cleaned(PAYMENT_DETAILS)


def session_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct session versions with dense surrogate keys in order of first arrival."""
    return screening.deduplicate_and_key_sessions(
        Extracts.from_parquet(spark, folder).cleaned(SESSIONS)
    )


def session_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write sessions to an accepted or a quarantine folder based on foreign key checks.

    Both folders keep the raw values, so that repaired rows can be loaded like any delivery.
    Returns the check results for every row.
    """
    reference_tables = (CHANNELS, STATUSES, ACCOUNTS)
    extracts = Extracts.from_parquet(spark, folder).open([SESSIONS, *reference_tables])
    flagged = screening.flag_sessions(
        extracts.raw(SESSIONS), *map(extracts.cleaned, reference_tables)
    )
    output = output or new_staging_path(spark, "screening")
    screened = write_with_quarantine(
        flagged, F.col("accepted"), f"{output}/screened_sessions"
    )
    return nullify_missing_markers(screened).select(
        "play_session_id",
        "user_id",
        "channel_code",
        "status_code",
        "received_at",
        "channel_found",
        "status_found",
        "user_found",
        "accepted",
    )


def _read_session_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{SESSION_FILES}.parquet")


def session_files_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift in the session files: headers, missing columns and name collisions."""
    return session_files.audit_headers(_read_session_files(spark, folder))


def session_files_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all session files into one typed table, quarantining malformed records."""
    output = output or new_staging_path(spark, "session-files")
    return session_files.load_session_files(
        _read_session_files(spark, folder), f"{output}/records"
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column in the session files, per file and across all files."""
    return session_files.infer_file_column_types(_read_session_files(spark, folder))
