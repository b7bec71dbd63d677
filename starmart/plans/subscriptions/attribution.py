"""Attribution of play sessions to the player's active plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.plan_types import NO_PLAN
from starmart.functions.times import sum_valid_minutes
from starmart.operators.calendars import filter_year
from starmart.operators.intervals import lookup_covering_span
from starmart.plans.conformed import (
    filter_reportable_sessions,
    get_current_periods,
    with_owners,
    with_plan_types,
)


def sessions_by_plan_type(
    sessions: DataFrame,
    registrations: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    frequencies: DataFrame,
    year: int,
) -> DataFrame:
    """Aggregate the year's sessions, players and minutes by month and plan type active that day.

    If a player's periods overlap, the one with the latest start is used, so each session counts
    once. Sessions are pre-aggregated to one row per player and day before the period lookup.
    """
    daily_activity = (
        filter_year(filter_reportable_sessions(sessions), "start_datetime", year)
        .groupBy("user_id", F.to_date("start_datetime").alias("day"))
        .agg(F.count("*").alias("sessions"), sum_valid_minutes().alias("minutes"))
    )
    user_periods = with_owners(
        get_current_periods(subscriptions), registrations
    ).withColumnsRenamed({"start_date": "start", "end_date": "end"})
    attributed_df = lookup_covering_span(
        daily_activity, user_periods, "user_id", "plan_id", year
    )
    plan_type = F.when(F.col("plan_id").isNull(), NO_PLAN).otherwise(F.col("plan_type"))
    return (
        with_plan_types(attributed_df, plans, frequencies)
        .groupBy(month_start("day").alias("month"), plan_type.alias("plan_type"))
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count_distinct("user_id").alias("players"),
            F.sum("minutes").alias("minutes"),
        )
        .withColumn("month", month_label("month"))
    )
