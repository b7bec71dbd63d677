"""Reports for an analysis year and forecasts for the following year.

Only sessions with an id are counted, and redelivered sessions are not deduplicated. Revenue is a
proxy: the plan cost, counted once in the month the subscription starts.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.numbers import sum_money
from starmart.operators.calendars import filter_year
from starmart.operators.checks import quality_summary
from starmart.operators.cleaning import classify_plans
from starmart.operators.joins import left_enrich
from starmart.operators.ordering import (
    descending_sort_keys,
    sort_by_measure,
    sort_chronological,
)
from starmart.operators.trends import MIN_POINTS, forecast_next_year
from starmart.plans.warehouse.tally import START_DATE_KEY, materialize_session_counts
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.workspace import materialize


def _sum_sessions_by_month(tally: DataFrame, year: int, *group_cols: str) -> DataFrame:
    """Sum the year's sessions per month and `group_cols`.

    Filters on the date key because Parquet predicate pushdown works for integers but not for
    timestamps without a time zone.
    """
    date_key = F.col(START_DATE_KEY)
    return (
        tally.filter(date_key.between(year * 10_000 + 101, year * 10_000 + 1231))
        .groupBy(F.floor(date_key % 10_000 / 100).alias("month"), *group_cols)
        .agg(F.sum("sessions").alias("sessions"))
        .withColumn("month", F.format_string(f"{year}-%02d", "month"))
    )


def _count_sessions_by_month(
    session_fact: DataFrame, year: int, *group_cols: str
) -> DataFrame:
    has_session_key = F.col("play_session_key").isNotNull().cast("int")
    return _sum_sessions_by_month(
        session_fact.withColumn("sessions", has_session_key), year, *group_cols
    )


def _sum_sessions_by_channel_name(
    tally: DataFrame, dim_channel: DataFrame, year: int
) -> DataFrame:
    measure = f"sessions_{year}"
    enriched_df = left_enrich(tally, dim_channel, "channel_key")
    totals_df = enriched_df.groupBy("channel_name").agg(
        F.sum("sessions").alias(measure)
    )
    return sort_by_measure(totals_df, measure, "channel_name")


def sessions_by_channel(
    session_fact: DataFrame, dim_channel: DataFrame, year: int
) -> DataFrame:
    """Count the year's sessions per channel name, descending. Unknown channels group under null."""
    return _sum_sessions_by_channel_name(
        _count_sessions_by_month(session_fact, year, "channel_key"), dim_channel, year
    )


def monthly_sessions(session_fact: DataFrame, year: int) -> DataFrame:
    """Count the year's sessions per start month. Months with no rows are omitted."""
    return sort_chronological(_count_sessions_by_month(session_fact, year), "month")


def plan_mix(payment_fact: DataFrame, year: int) -> DataFrame:
    """Count the distinct registrations that started each plan type in the year, descending."""
    measure = f"registrations_{year}"
    mix_df = (
        classify_plans(filter_year(payment_fact, "start_date", year))
        .groupBy("plan_type")
        .agg(F.count_distinct("user_registration_key").alias(measure))
    )
    return sort_by_measure(mix_df, measure, "plan_type")


def revenue_per_month(
    payment_fact: DataFrame, year: int, *group_cols: str
) -> DataFrame:
    """Sum the year's revenue proxy per start month and `group_cols`. The result is unsorted."""
    return (
        filter_year(payment_fact, "start_date", year)
        .groupBy(month_start("start_date").alias("month"), *group_cols)
        .agg(sum_money("cost_amount").alias("revenue"))
        .withColumn("month", month_label("month"))
    )


def monthly_revenue(payment_fact: DataFrame, year: int) -> DataFrame:
    """Sum the year's revenue proxy per start month. Null costs count as 0."""
    return sort_chronological(revenue_per_month(payment_fact, year), "month")


def gross_revenue(monthly_df: DataFrame) -> DataFrame:
    """Return the total of `monthly_revenue`, or null if it has fewer than `MIN_POINTS` months."""
    total = F.when(F.count("*") >= MIN_POINTS, sum_money("revenue"))
    return monthly_df.agg(total.alias("gross_revenue"))


def monthly_forecast(monthly_df: DataFrame, value_col: str, year: int) -> DataFrame:
    """Forecast next year's twelve months from a linear fit to this year's observed months."""
    return sort_chronological(
        forecast_next_year(monthly_df, value_col, year).drop("points"), "month"
    )


def _build_trend_reports(
    monthly_df: DataFrame, value_col: str, year: int
) -> dict[str, DataFrame]:
    if monthly_df.count() < MIN_POINTS:
        return {}
    return {
        f"monthly_{value_col}_{year}": sort_chronological(monthly_df, "month"),
        f"monthly_{value_col}_forecast_{year + 1}": monthly_forecast(
            monthly_df, value_col, year
        ),
    }


def _can_report(star: Mapping[str, DataFrame], dim_name: str, fact_name: str) -> bool:
    return fact_name in star and dim_name in star and not star[dim_name].isEmpty()


def _build_session_reports(
    star: Mapping[str, DataFrame], year: int, tally: DataFrame | None
) -> dict[str, DataFrame]:
    if not _can_report(star, "dim_channel", "fact_play_session"):
        return {}
    tally = materialize_session_counts(star) if tally is None else tally
    if START_DATE_KEY not in tally.columns or (
        tally.isEmpty() and star["fact_play_session"].isEmpty()
    ):
        return {}
    by_channel_df = _sum_sessions_by_month(tally, year, "channel_key")
    return {
        f"sessions_by_channel_{year}": _sum_sessions_by_channel_name(
            by_channel_df, star["dim_channel"], year
        ),
        **_build_trend_reports(_sum_sessions_by_month(tally, year), "sessions", year),
    }


def _build_payment_reports(
    star: Mapping[str, DataFrame], year: int, payments: DataFrame | None
) -> dict[str, DataFrame]:
    if not _can_report(star, "dim_plan", "fact_payments"):
        return {}
    payments = star["fact_payments"] if payments is None else payments
    monthly_df = materialize(revenue_per_month(payments, year)).coalesce(1)
    if monthly_df.isEmpty() and star["fact_payments"].isEmpty():
        return {}
    return {
        f"plan_mix_and_revenue_{year}": plan_mix(payments, year),
        **_build_trend_reports(monthly_df, "revenue", year),
    }


def report_names(year: int) -> list[str]:
    """Return the names of all six reports for a year."""
    prefixes = (f"monthly_{metric}" for metric in ("sessions", "revenue"))
    trend_names = (
        f"{prefix}_{suffix}"
        for prefix in prefixes
        for suffix in (year, f"forecast_{year + 1}")
    )
    return [f"sessions_by_channel_{year}", f"plan_mix_and_revenue_{year}", *trend_names]


def build_reports(
    spark: SparkSession,
    star: Mapping[str, DataFrame],
    year: int,
    tally: DataFrame | None = None,
    payments: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build whichever of the six reports the star schema has data for, keyed by name.

    A report requires non-empty fact and dimension tables. A series with fewer than two months gets
    neither a monthly report nor a forecast. If provided, `tally` (materialized session counts) and
    `payments` are used in place of the fact tables and only need to cover the given year.
    """
    session_reports, payment_reports = run_concurrently(
        spark,
        partial(_build_session_reports, star, year, tally),
        partial(_build_payment_reports, star, year, payments),
    )
    return session_reports | payment_reports


def summary_metrics(
    checks_df: DataFrame, year: int, tally: DataFrame | None, payments: DataFrame | None
) -> DataFrame:
    """Return one row with checks passed and run, plus the year's sessions and revenue if available."""
    metric_dfs = [quality_summary(checks_df)]
    if tally is not None and START_DATE_KEY in tally.columns:
        total_sessions = F.zeroifnull(F.sum("sessions")).alias(f"sessions_{year}")
        metric_dfs.append(_sum_sessions_by_month(tally, year).agg(total_sessions))
    if payments is not None:
        metric_dfs.append(gross_revenue(revenue_per_month(payments, year)))
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def union_reports(spark: SparkSession, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union two-column reports into long format: `report`, `position`, `label` and `value`."""

    def to_long_format(name: str, report_df: DataFrame) -> DataFrame:
        sort_keys = (
            ["label"]
            if report_df.columns[0] == "month"
            else descending_sort_keys("value", "label")
        )
        return report_df.toDF("label", "value").select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy(*sort_keys)).alias("position"),
            "label",
            F.col("value").cast("double"),
        )

    empty_df = to_long_format("", spark.range(0).select(F.lit(""), F.lit(0)))
    return reduce(
        DataFrame.union, map(to_long_format, reports, reports.values()), empty_df
    )
