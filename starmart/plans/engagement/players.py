"""Player activity metrics over time, computed from cleaned sessions.

Sessions are reduced to one row per player and day or month before any window function runs. This
limits skew: a shared or scripted account contributes at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    DateRange,
    date_sequence,
    month_label,
    month_start,
    calendar_months_between,
)
from starmart.plans.conformed import (
    get_play_days,
    filter_player_sessions,
    with_channel_names,
)

ACTIVITY_WINDOWS = (1, 7, 30)
LEADERBOARD_SIZE = 10


def activity_range(year: int) -> DateRange:
    """Return the year's date range plus the lookback needed for the longest rolling window."""
    return DateRange.year(year).reaching_back(max(ACTIVITY_WINDOWS) - 1)


def rolling_active_users(sessions: DataFrame, year: int) -> DataFrame:
    """Compute exact 1, 7 and 30-day active players and stickiness for every day of the year.

    Each play day covers the days until that player's next one, so no player is counted twice on
    any day. Play days are first aggregated by date and gap to the next play day; only that small
    aggregate is exploded over the following days.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    next_play_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    players_by_recency = (
        get_play_days(sessions)
        .filter(activity_range(year).holds(F.col("day")))
        .withColumn(
            "wait", F.least(F.datediff(next_play_day, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "wait")
        .agg(F.count("*").alias("players"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
        .select(F.date_add("day", "age").alias("day"), "age", "players")
    )
    year_range = DateRange.year(year)
    date_spine = sessions.sparkSession.range(1).select(
        F.explode(date_sequence(year_range)), F.lit(0), F.lit(0)
    )

    def count_active_users(window_days: int) -> Column:
        return F.sum(F.when(F.col("age") < window_days, F.col("players"))).alias(
            f"active_{window_days}d"
        )

    return (
        players_by_recency.union(date_spine)
        .filter(year_range.holds(F.col("day")))
        .groupBy("day")
        .agg(*map(count_active_users, ACTIVITY_WINDOWS))
        .withColumn(
            "stickiness", F.try_divide("active_1d", f"active_{max_window_days}d")
        )
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention for player cohorts defined by month of first play."""
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort"))
    return (
        filter_player_sessions(sessions)
        .select("user_id", month_start("start_datetime").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort", calendar_months_between("cohort", "month").alias("months_since")
        )
        .agg(F.count("*").alias("active_users"))
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_users).alias("retention"),
        )
    )


def play_streaks(sessions: DataFrame) -> DataFrame:
    """Return each player's play day count, streak count and longest streak (earliest on ties)."""
    # Gaps and islands: date minus row number is constant within a streak of consecutive days.
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    return (
        get_play_days(sessions)
        .withColumn("run", F.date_sub("day", row_num))
        .groupBy("user_id", "run")
        .agg(F.count("*").cast("int").alias("days"), F.min("day").alias("first_day"))
        .groupBy("user_id")
        .agg(
            F.sum("days").cast("int").alias("play_days"),
            F.count("*").cast("int").alias("streaks"),
            F.max("days").alias("longest_days"),
            F.min(F.struct(-F.col("days"), "first_day"))["first_day"].alias(
                "longest_start"
            ),
        )
    )


def monthly_leaderboard(
    sessions: DataFrame, channels: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top players by best session score per month and channel; lower ids win ties.

    Spark applies the top-N limit in every task before the shuffle, so each window partition
    receives only candidate rows.
    """
    rank_window = Window.partitionBy("month", "channel_name").orderBy(
        F.desc("best_score"), "user_id"
    )
    scored_sessions = filter_player_sessions(sessions).filter(
        F.col("total_score").isNotNull()
    )
    return (
        with_channel_names(scored_sessions, channels)
        .groupBy(
            month_start("start_datetime").alias("month"), "channel_name", "user_id"
        )
        .agg(F.max("total_score").alias("best_score"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("month", month_label("month"))
        .select("month", "channel_name", "place", "user_id", "best_score")
    )
