"""Subscription reports over a folder of landed extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import DateRange
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.conformed import PERIOD_KEY, with_plan_types
from starmart.plans.subscriptions import attribution, lifecycle, revenue
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import FREQUENCIES, PAYMENT_DETAILS, PLANS, REGISTRATIONS


def classify_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return every subscription row with its billing frequency and one of four plan types."""
    extracts = Extracts.from_parquet(spark, folder)
    classified_df = with_plan_types(
        extracts.subscriptions(), extracts.cleaned(PLANS), extracts.cleaned(FREQUENCIES)
    )
    return classified_df.select(
        *PERIOD_KEY, "payment_frequency_code", "payment_frequency_desc", "plan_type"
    )


def recurring_revenue(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Compute the year's monthly revenue, including renewals that the start-month proxy omits."""
    extracts = Extracts.from_parquet(spark, folder)
    return revenue.recurring_revenue(
        extracts.subscriptions(),
        extracts.cleaned(PLANS),
        extracts.cleaned(FREQUENCIES),
        year,
    )


def deferred_revenue(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Compute recognized and deferred revenue by prorating each charge over its service period."""
    extracts = Extracts.from_parquet(spark, folder)
    return revenue.deferred_revenue(
        extracts.subscriptions(),
        extracts.cleaned(PLANS),
        extracts.cleaned(FREQUENCIES),
        year,
    )


def recurring_revenue_bridge(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Split monthly changes in annual recurring revenue into gained, upgraded, downgraded, lost."""
    extracts = Extracts.from_parquet(spark, folder)
    return revenue.recurring_revenue_bridge(
        extracts.subscriptions(),
        extracts.cleaned(PLANS),
        extracts.cleaned(FREQUENCIES),
        year,
    )


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime value curves by month of first subscription."""
    extracts = Extracts.from_parquet(spark, folder)
    return revenue.cohort_revenue(extracts.subscriptions(), extracts.cleaned(PLANS))


def revenue_by_payment_method(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Compute the year's monthly revenue proxy by payment method."""
    extracts = Extracts.from_parquet(spark, folder)
    subscriptions = extracts.subscriptions(DateRange.year(year))
    return revenue.revenue_by_payment_method(
        subscriptions, extracts.cleaned(PLANS), extracts.cleaned(PAYMENT_DETAILS), year
    )


def expiring_payment_methods(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """List periods active at year end whose payment method expired or will within three months."""
    extracts = Extracts.from_parquet(spark, folder)
    plans = extracts.cleaned(PLANS)
    payment_details = extracts.cleaned(PAYMENT_DETAILS)
    return revenue.expiring_payment_methods(
        extracts.subscriptions(), plans, payment_details, as_of=date(year, 12, 31)
    )


def subscriber_churn(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Compute monthly opening, closing, gained and lost subscriber counts and the churn rate."""
    return lifecycle.subscriber_churn(
        Extracts.from_parquet(spark, folder).subscriptions(), year
    )


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between plans and report the resulting price change."""
    extracts = Extracts.from_parquet(spark, folder)
    return lifecycle.plan_transitions(extracts.subscriptions(), extracts.cleaned(PLANS))


def subscription_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each registration's adjacent or overlapping periods into continuous spells."""
    return lifecycle.subscription_spells(
        Extracts.from_parquet(spark, folder).subscriptions()
    )


def subscription_survival(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Compute survival curves per plan type, censoring periods still active at year end."""
    extracts = Extracts.from_parquet(spark, folder)
    plans = extracts.cleaned(PLANS)
    frequencies = extracts.cleaned(FREQUENCIES)
    return lifecycle.subscription_survival(
        extracts.subscriptions(), plans, frequencies, as_of=date(year + 1, 1, 1)
    )


def sessions_by_plan_type(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Aggregate the year's sessions by the player's plan type that day, including free usage."""
    extracts = Extracts.from_parquet(spark, folder)
    return attribution.sessions_by_plan_type(
        extracts.sessions(DateRange.year(year)),
        extracts.cleaned(REGISTRATIONS),
        extracts.subscriptions(),
        extracts.cleaned(PLANS),
        extracts.cleaned(FREQUENCIES),
        year,
    )
