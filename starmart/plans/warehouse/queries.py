"""Entry points that build warehouse tables and reports from a landing folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import DateRange
from starmart.operators.ordering import sort_chronological
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.warehouse import (
    build,
    dimensions,
    facts,
    quality,
    receipts,
    reports,
)
from starmart.plans.warehouse.tally import materialize_session_counts
from starmart.runtime.workspace import new_staging_path, materialize
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import (
    ACCOUNTS,
    CHANNELS,
    LOOKUP_EXTRACTS,
    FREQUENCIES,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from all dates in sessions, subscriptions and registrations."""
    extracts = Extracts.from_parquet(spark, folder)
    date_sources = [
        name for name in (SESSIONS, SUBSCRIPTIONS, REGISTRATIONS) if name in extracts
    ]
    return sort_chronological(
        dimensions.dim_date(spark, map(extracts.cleaned, date_sources)), "full_date"
    )


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the play channel dimension, with surrogate keys in first-seen order."""
    return dimensions.dim_channel(
        Extracts.from_parquet(spark, folder).cleaned(CHANNELS)
    )


def dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the session end status dimension, with surrogate keys in first-seen order."""
    return dimensions.dim_status(Extracts.from_parquet(spark, folder).cleaned(STATUSES))


def dim_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Build the plan dimension with numeric costs, billing labels and surrogate keys."""
    extracts = Extracts.from_parquet(spark, folder)
    return dimensions.dim_plan(extracts.cleaned(PLANS), extracts.optional(FREQUENCIES))


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension of distinct profiles with masked emails and dense surrogate keys."""
    extracts = Extracts.from_parquet(spark, folder)
    return dimensions.dim_user(
        extracts.cleaned(ACCOUNTS), extracts.cleaned(REGISTRATIONS)
    )


def fact_play_session(spark: SparkSession, folder: str) -> DataFrame:
    """Build the session fact with parsed timestamps, dimension keys and duration."""
    sessions = Extracts.from_parquet(spark, folder).sessions()
    return facts.fact_play_session(
        sessions, dim_channel(spark, folder), dim_status(spark, folder)
    )


def fact_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Build the subscription fact with parsed dates, date keys and the plan key."""
    subscriptions = Extracts.from_parquet(spark, folder).cleaned(SUBSCRIPTIONS)
    return facts.fact_subscription(subscriptions, dim_plan(spark, folder))


def _build_payment_fact(
    extracts: Extracts, year: int | None, frequencies: DataFrame | None
) -> DataFrame:
    plans = dimensions.dim_plan(extracts.cleaned(PLANS), frequencies)
    subscriptions = extracts.subscriptions(
        None if year is None else DateRange.year(year)
    )
    return facts.fact_payments(
        facts.fact_subscription(subscriptions, plans), plans, frequencies
    )


def _load_payments_for_year(extracts: Extracts, year: int) -> DataFrame | None:
    if PLANS not in extracts or SUBSCRIPTIONS not in extracts:
        return None
    return _build_payment_fact(extracts, year, extracts.optional(FREQUENCIES))


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payments fact: each subscription row with its plan cost and billing frequency."""
    extracts = Extracts.from_parquet(spark, folder)
    return _build_payment_fact(extracts, None, extracts.optional(FREQUENCIES))


def sessions_by_channel(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Count the year's sessions by channel name, in descending order."""
    sessions = Extracts.from_parquet(spark, folder).session_dates(DateRange.year(year))
    channels = dim_channel(spark, folder)
    return reports.sessions_by_channel(
        facts.fact_play_session(sessions, channels), channels, year
    )


def monthly_sessions(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Count the year's sessions by start month."""
    sessions = Extracts.from_parquet(spark, folder).session_dates(DateRange.year(year))
    return reports.monthly_sessions(facts.fact_play_session(sessions), year)


def sessions_forecast(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Forecast the next year's monthly sessions from the linear trend in `year`."""
    return reports.monthly_forecast(
        monthly_sessions(spark, folder, year), "sessions", year
    )


def plan_mix(spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR) -> DataFrame:
    """Count the registrations that started each plan type in the year, in descending order."""
    extracts = Extracts.from_parquet(spark, folder)
    return reports.plan_mix(
        _build_payment_fact(extracts, year, extracts.optional(FREQUENCIES)), year
    )


def monthly_revenue(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Return the year's revenue proxy, counting each subscription's cost once in its start month."""
    payments = _build_payment_fact(
        Extracts.from_parquet(spark, folder), year, frequencies=None
    )
    return reports.monthly_revenue(payments, year)


def revenue_forecast(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Forecast the next year's monthly revenue proxy from the linear trend in `year`."""
    return reports.monthly_forecast(
        monthly_revenue(spark, folder, year), "revenue", year
    )


def publish_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema as Parquet and CSV, and read both back for reconciliation totals."""
    output = output or new_staging_path(spark, "warehouse")
    published = build.publish_star(Extracts.from_parquet(spark, folder), output)
    return receipts.reconciliation_totals(spark, published)


def quality_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    extra_checks: quality.ExtraChecks | None = None,
) -> DataFrame:
    """Run quality checks on the star schema, write the report as CSV and return it."""
    extracts = Extracts.from_parquet(spark, folder)
    star = (
        build.build_star(extracts)
        if extra_checks
        else build.build_star_for_checks(extracts)
    )
    report = materialize(quality.quality_report(star, extra_checks))
    quality.write_quality_report(report, output or new_staging_path(spark, "quality"))
    return report


def insights(
    spark: SparkSession,
    folder: str,
    year: int = ANALYSIS_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Write the year's reports and forecasts as CSV and return their union."""
    extracts = Extracts.from_parquet(spark, folder).open(
        [SESSIONS, SUBSCRIPTIONS, *LOOKUP_EXTRACTS]
    )
    star = build.build_facts(extracts)
    session_counts = None
    if SESSIONS in extracts:
        sessions = extracts.session_dates(DateRange.year(year))
        session_fact = facts.fact_play_session(sessions, star.get("dim_channel"))
        session_counts = materialize_session_counts({"fact_play_session": session_fact})
    report_dfs = reports.build_reports(
        spark, star, year, session_counts, _load_payments_for_year(extracts, year)
    )
    published = build.publish_reports(
        spark, report_dfs, year, output or new_staging_path(spark, "reports")
    )
    return reports.union_reports(spark, published)


def run_summary(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Return a one-row summary of checks passed and run, and the year's sessions and revenue."""
    extracts = Extracts.from_parquet(spark, folder)
    star = build.build_star_for_checks(extracts)
    session_counts = materialize_session_counts(star)
    checks = quality.quality_report(star, tally=session_counts)
    return reports.summary_metrics(
        checks, year, session_counts, _load_payments_for_year(extracts, year)
    )
