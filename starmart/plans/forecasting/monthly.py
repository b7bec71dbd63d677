"""The warehouse's linear trend forecast, applied per player, plan and channel.

As in the warehouse, a series includes only months that have data. These are indexed consecutively,
so missing months are skipped rather than zero-filled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.numbers import snap_to_zero
from starmart.operators.calendars import filter_year
from starmart.operators.trends import (
    forecast_next_year,
    fit_linear_trend,
    add_one_step_forecasts,
    add_period_index,
)
from starmart.plans.conformed import (
    filter_player_sessions,
    with_channel_names,
    with_plan_terms,
)
from starmart.plans.warehouse.reports import revenue_per_month


def _monthly_series(sessions: DataFrame, year: int, group_col: str) -> DataFrame:
    monthly_counts = (
        filter_year(sessions, "start_datetime", year)
        .groupBy(group_col, month_start("start_datetime").alias("month"))
        .agg(F.count("play_session_id").alias("sessions"))
    )
    return add_period_index(monthly_counts, "month", [group_col])


def user_session_trends(sessions: DataFrame, year: int) -> DataFrame:
    """Fit a monthly session trend for each player active in at least two months of the year."""
    series = _monthly_series(filter_player_sessions(sessions), year, "user_id")
    return fit_linear_trend(series, "sessions", ["user_id"]).select(
        "user_id",
        F.col("points").alias("months"),
        F.col("total").alias("sessions"),
        snap_to_zero(F.col("slope")).alias("slope"),
        snap_to_zero(F.col("intercept")).alias("intercept"),
    )


def revenue_forecast_by_plan(
    subscriptions: DataFrame, plans: DataFrame, year: int
) -> DataFrame:
    """Forecast next year's monthly revenue proxy for plans sold in two or more months of `year`."""
    monthly_revenue = revenue_per_month(
        with_plan_terms(subscriptions, plans), year, "plan_id"
    )
    forecast = forecast_next_year(monthly_revenue, "revenue", year, ["plan_id"])
    return forecast.withColumnRenamed("points", "months_observed")


def sessions_forecast_backtest(
    sessions: DataFrame, channels: DataFrame, year: int
) -> DataFrame:
    """Return one-step-ahead forecasts of each channel's monthly sessions, alongside actuals."""
    series = _monthly_series(
        with_channel_names(sessions, channels), year, "channel_name"
    )
    return add_one_step_forecasts(series, "sessions", ["channel_name"]).select(
        "channel_name",
        month_label("month").alias("month"),
        F.col("sessions").alias("actual"),
        "previous",
        "forecast",
    )
