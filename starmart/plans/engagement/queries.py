"""Entry points that run engagement reports on a folder of raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import DateRange
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.engagement import players, usage
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import CHANNELS, STATUSES


def session_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sessions, players and minutes by month, channel and status, with all subtotals."""
    extracts = Extracts.from_parquet(spark, folder)
    return usage.session_cube(
        extracts.sessions(), extracts.cleaned(CHANNELS), extracts.cleaned(STATUSES)
    )


def weekday_hour_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return session counts and median duration by channel, weekday and hour."""
    extracts = Extracts.from_parquet(spark, folder)
    return usage.weekday_hour_usage(extracts.sessions(), extracts.cleaned(CHANNELS))


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day, for capacity planning."""
    return usage.peak_concurrent_sessions(
        Extracts.from_parquet(spark, folder).sessions()
    )


def daily_volume_anomalies(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Flag anomalies in daily sessions per channel, such as outages, bad releases and spikes."""
    extracts = Extracts.from_parquet(spark, folder)
    sessions = extracts.session_dates(
        DateRange.year(year).reaching_back(usage.BASELINE_DAYS)
    )
    return usage.daily_volume_anomalies(sessions, extracts.cleaned(CHANNELS), year)


def rolling_active_users(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Compute exact 1, 7 and 30-day active players for every day of the year."""
    sessions = Extracts.from_parquet(spark, folder).session_dates(
        players.activity_range(year)
    )
    return players.rolling_active_users(sessions, year)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player retention matrix by month of first play."""
    return players.cohort_retention(
        Extracts.from_parquet(spark, folder).session_dates()
    )


def play_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's longest streak of consecutive play days."""
    return players.play_streaks(Extracts.from_parquet(spark, folder).session_dates())


def monthly_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players per month and channel."""
    extracts = Extracts.from_parquet(spark, folder)
    return players.monthly_leaderboard(
        extracts.session_dates(), extracts.cleaned(CHANNELS)
    )
