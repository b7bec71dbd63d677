"""Daily session trends per channel, robust to outliers such as holiday spikes and outages."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange
from starmart.operators.joins import left_enrich
from starmart.operators.trends import fit_robust_trend
from starmart.plans.conformed import count_daily_sessions
from starmart.runtime.workspace import materialize

SEASONALITY_WEEKS = 52
TREND_WEEKS = 26

# Pseudo-count added to every weekday, which shrinks a low-volume channel's factors toward 1.
_SEASONALITY_PRIOR = 10


def robust_session_trend(
    sessions: DataFrame, channels: DataFrame, year: int
) -> DataFrame:
    """Fit a least absolute deviations trend to each channel's sessions by day of the year."""
    daily_counts = count_daily_sessions(sessions, channels, DateRange.year(year))
    trends = fit_robust_trend(
        daily_counts.withColumn("t", F.dayofyear("day")), "sessions", ["channel_name"]
    )
    return trends.withColumnRenamed("total", "sessions")


def seasonal_sessions_forecast(
    sessions: DataFrame, channels: DataFrame, year: int
) -> DataFrame:
    """Forecast each channel's daily sessions for the January after `year`, alongside actuals.

    The forecast is a weekday factor times a level. The factors come from each weekday's share of
    sessions over whole weeks. The level is a robust trend fitted to the last 26 weeks of
    deseasonalized counts, so it tracks slowing growth and ignores the spike just before the
    forecast origin.
    """
    origin = date(year + 1, 1, 1)
    date_range = DateRange(date(year, 1, 1), date(year + 1, 2, 1))
    t = F.col("t")
    session_count = F.col("sessions")
    factor = F.col("factor")
    channel_window = Window.partitionBy("channel_name")
    weekday_window = Window.partitionBy("channel_name", F.weekday("day"))
    history_total = F.sum(F.when(t.between(-7 * SEASONALITY_WEEKS, -1), session_count))
    weekday_total = history_total.over(weekday_window) + _SEASONALITY_PRIOR
    avg_weekday_total = history_total.over(channel_window) / 7 + _SEASONALITY_PRIOR
    daily_counts = materialize(
        count_daily_sessions(sessions, channels, date_range)
        .withColumn("t", F.datediff("day", F.lit(origin)))
        .withColumn(
            "has_history", F.bool_or((t < 0) & (session_count > 0)).over(channel_window)
        )
        .withColumn("factor", weekday_total / avg_weekday_total)
        .filter("has_history")
    )
    deseasonalized = daily_counts.filter(t.between(-7 * TREND_WEEKS, -1)).withColumn(
        "level", session_count / factor
    )
    trends = fit_robust_trend(deseasonalized, "level", ["channel_name"])
    level = F.greatest(F.col("slope") * t + F.col("intercept"), F.lit(0.0))
    return left_enrich(daily_counts.filter(t >= 0), trends, "channel_name").select(
        "channel_name",
        "day",
        (level * factor).alias("forecast"),
        session_count.alias("actual"),
    )
