"""Approximate queries over a folder of landed extracts."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.sketches import estimates
from starmart.runtime.workspace import new_staging_path
from starmart.sources.extracts import Extracts
from starmart.sources.formats import write_parquet
from starmart.sources.layouts import ACCOUNTS, CHANNELS, SESSIONS, SUBSCRIPTIONS

# Columns where a very frequent value suggests account sharing or data skew in other jobs.
MONITORED_COLUMNS = (
    (SESSIONS, "user_id"),
    (ACCOUNTS, "ip_address"),
    (SUBSCRIPTIONS, "plan_id"),
    (SUBSCRIPTIONS, "user_registration_id"),
)


def approx_active_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily player sketches and use them to estimate daily, monthly and yearly actives."""
    sessions = Extracts.from_parquet(spark, folder).session_dates()
    output = output or new_staging_path(spark, "sketches")
    daily_sketches = write_parquet(
        estimates.daily_player_sketches(sessions), f"{output}/daily_players"
    )
    return estimates.estimate_active_users(daily_sketches)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of session duration per month and channel."""
    extracts = Extracts.from_parquet(spark, folder)
    return estimates.estimate_duration_quantiles(
        extracts.sessions(), extracts.cleaned(CHANNELS)
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in the monitored columns, such as shared accounts and popular plans."""
    extracts = Extracts.from_parquet(spark, folder)
    return estimates.estimate_frequent_values(
        {
            f"{source}.{column}": extracts.cleaned(source).select(column)
            for source, column in MONITORED_COLUMNS
        }
    )


def approx_channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of players shared by each pair of channels."""
    extracts = Extracts.from_parquet(spark, folder)
    return estimates.estimate_channel_overlap(
        extracts.cleaned(SESSIONS), extracts.cleaned(CHANNELS)
    )
