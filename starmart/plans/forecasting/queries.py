"""Entry points that compute trends and forecasts from a folder of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import DateRange
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.forecasting import daily, monthly, plan_mix
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import CHANNELS, FREQUENCIES, PLANS


def user_session_trends(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Fit each player's monthly session trend to identify rising and declining engagement."""
    sessions = Extracts.from_parquet(spark, folder).session_dates(DateRange.year(year))
    return monthly.user_session_trends(sessions, year)


def revenue_forecast_by_plan(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Forecast next year's monthly revenue proxy for each plan."""
    extracts = Extracts.from_parquet(spark, folder)
    subscriptions = extracts.subscriptions(DateRange.year(year))
    return monthly.revenue_forecast_by_plan(
        subscriptions, extracts.cleaned(PLANS), year
    )


def sessions_forecast_backtest(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Backtest the linear trend forecast against each channel's monthly sessions."""
    extracts = Extracts.from_parquet(spark, folder)
    sessions = extracts.session_dates(DateRange.year(year))
    return monthly.sessions_forecast_backtest(
        sessions, extracts.cleaned(CHANNELS), year
    )


def robust_session_trend(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Fit each channel's daily session trend, robust to spikes and outages."""
    extracts = Extracts.from_parquet(spark, folder)
    sessions = extracts.session_dates(DateRange.year(year))
    return daily.robust_session_trend(sessions, extracts.cleaned(CHANNELS), year)


def seasonal_sessions_forecast(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Forecast each channel's daily sessions for next January from trend and weekly seasonality."""
    extracts = Extracts.from_parquet(spark, folder)
    sessions = extracts.session_dates(DateRange(date(year, 1, 1), date(year + 1, 2, 1)))
    return daily.seasonal_sessions_forecast(sessions, extracts.cleaned(CHANNELS), year)


def plan_mix_projection(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Project existing subscribers' monthly plan mix for next year at observed transition rates."""
    extracts = Extracts.from_parquet(spark, folder)
    transitions = plan_mix.count_month_end_transitions(
        extracts.subscriptions(),
        extracts.cleaned(PLANS),
        extracts.cleaned(FREQUENCIES),
        year,
    )
    return plan_mix.project_plan_mix(transitions, date(year + 1, 1, 1))
