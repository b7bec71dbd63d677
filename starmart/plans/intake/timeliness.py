"""Measure the impact of late-arriving and duplicate data on published reports."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.times import minutes_interval
from starmart.operators.calendars import drop_null_dates
from starmart.operators.columns import existing_columns
from starmart.operators.joins import lookup_date_keys
from starmart.plans.conformed import filter_reportable_sessions
from starmart.plans.warehouse.dimensions import CALENDAR_COLUMNS, dim_date
from starmart.runtime.workspace import stage_as_table
from starmart.sources.layouts import SESSION_CONTENT_COLUMNS

DELAY_HOURS = {
    "within_hour": 1,
    "within_day": 24,
    "within_week": 7 * 24,
    "within_month": 30 * 24,
}


def arrival_delays(sessions: DataFrame) -> DataFrame:
    """Return, per start month, the share of sessions received within each delay threshold.

    This shows how long to wait before treating a month's figures as final.
    """
    delay = F.col("received_at") - F.col("start_instant")
    shares = [
        F.avg((delay <= minutes_interval(60 * hours)).cast("int")).alias(name)
        for name, hours in DELAY_HOURS.items()
    ]
    last_arrival = F.max("received_at").alias("last_received_at")
    return (
        filter_reportable_sessions(sessions)
        .groupBy(month_start("start_datetime").alias("month"))
        .agg(F.count("*").alias("sessions"), *shares, last_arrival)
        .withColumn("month", month_label("month"))
    )


def session_overcount(sessions: DataFrame) -> DataFrame:
    """Break down monthly session counts into distinct sessions, corrections and exact duplicates.

    Usage reports count every delivered row. `overcount` is the fraction by which that exceeds the
    distinct session count.
    """
    reported_count = F.sum("deliveries")
    version_count = F.count("*")
    distinct_count = F.count_distinct("play_session_id")
    return (
        filter_reportable_sessions(sessions)
        .groupBy(*SESSION_CONTENT_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
        .groupBy(month_start("start_datetime").alias("month"))
        .agg(
            reported_count.alias("reported_sessions"),
            distinct_count.alias("distinct_sessions"),
            (version_count - distinct_count).alias("corrections"),
            (reported_count - version_count).alias("copies"),
            (reported_count / distinct_count - 1).alias("overcount"),
        )
        .withColumn("month", month_label("month"))
    )


def calendar_coverage(
    spark: SparkSession, tables: Mapping[str, DataFrame], built_on: date
) -> DataFrame:
    """Count, per date column, the rows with no key in the date dimension as of `built_on`.

    The dimension holds only observed dates, so late-arriving facts can reference dates it lacks.
    """
    on_time_tables = [
        table.filter(F.col("received_at") < F.lit(built_on))
        for table in tables.values()
    ]
    calendar = stage_as_table(dim_date(spark, on_time_tables), "calendar")

    def count_rows_per_day(source: str, table: DataFrame) -> DataFrame:
        columns = existing_columns(table, CALENDAR_COLUMNS)
        date_structs = [
            F.struct(F.lit(f"{source}.{name}"), F.to_date(name)) for name in columns
        ]
        unpivoted = table.select(F.inline(F.array(*date_structs))).toDF(
            "column_name", "day"
        )
        return drop_null_dates(unpivoted, "day").groupBy("column_name", "day").count()

    daily_counts = reduce(
        DataFrame.union, map(count_rows_per_day, tables, tables.values())
    )
    is_missing = F.col("date_key").isNull()
    return (
        lookup_date_keys(daily_counts, calendar, {"day": "date_key"})
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("dated_rows"),
            F.sum(F.col("count") * is_missing.cast("int")).alias("unkeyed_rows"),
            F.count_if(is_missing).alias("missing_dates"),
            F.min(F.when(is_missing, F.col("day"))).alias("first_missing_date"),
        )
    )
