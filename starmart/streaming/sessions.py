"""Aggregations over cleaned sessions, with identical results for streaming and batch input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.numbers import meets_min_ratio
from starmart.functions.times import minutes_interval
from starmart.operators.checks import MIN_MATCH_RATIO
from starmart.plans.conformed import with_channel_names
from starmart.plans.intake.screening import flag_code_found

LATE_THRESHOLD_HOURS = 24


def is_late() -> Column:
    """Return whether a row was received over a day after its start, or null if it has no start."""
    deadline = F.col("start_instant") + minutes_interval(60 * LATE_THRESHOLD_HOURS)
    return F.col("received_at") > deadline


def monthly_channel_sessions(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Count sessions by start month and channel name, with each group's latest arrival time."""
    return (
        with_channel_names(
            sessions.filter(F.col("start_datetime").isNotNull()), channels
        )
        .groupBy(month_start("start_datetime").alias("month"), "channel_name")
        .agg(
            F.count("play_session_id").alias("sessions"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("month", month_label("month"))
    )


def daily_quality_checks(
    sessions: DataFrame, channels: DataFrame, min_ratio: float = MIN_MATCH_RATIO
) -> DataFrame:
    """Run the start time and channel checks per arrival date, so a bad release is easy to spot."""
    row_count = F.col("row_count")
    return (
        flag_code_found(sessions, "channel", channels)
        .groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("start_datetime").alias("dated_rows"),
            F.count_if("channel_found").alias("channel_rows"),
            F.count_if(is_late()).alias("late_rows"),
        )
        .withColumn(
            "coverage_passed",
            meets_min_ratio(F.col("dated_rows"), row_count, min_ratio),
        )
        .withColumn(
            "channel_passed",
            meets_min_ratio(F.col("channel_rows"), row_count, min_ratio),
        )
    )
