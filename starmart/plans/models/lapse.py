"""Churn model that predicts which recently active players will lapse next month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.plans.conformed import get_play_days
from starmart.plans.models.snapshots import score_last_cutoff

RECENT_MONTHS = 3


def _build_snapshots(sessions: DataFrame, as_of: date) -> DataFrame:
    """Build one row per recent player and monthly cutoff, labelled with whether they lapsed.

    Repartitions by user before exploding the cutoffs, to avoid shuffling the exploded rows.
    """
    days_ago = F.when(F.col("day") < F.col("cutoff"), F.datediff("cutoff", "day"))
    return (
        get_play_days(sessions)
        .repartition("user_id")
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(RECENT_MONTHS))))
        .withColumn("cutoff", F.add_months(month_start("day"), F.col("ahead")))
        .filter(F.col("cutoff") <= F.lit(as_of))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(days_ago).alias("days_idle"),
            F.max(days_ago).alias("days_known"),
            F.count(days_ago).alias("play_days"),
            F.count_if(days_ago <= 30).alias("recent_play_days"),
            F.bool_and(days_ago.isNotNull()).alias("outcome"),
        )
        .filter(F.col("play_days") > 0)
    )


def _feature_columns() -> list[Column]:
    days_idle = F.col("days_idle")
    play_days = F.col("play_days")
    smoothed_gap = (F.col("days_known") - days_idle + 14) / play_days
    return [
        days_idle / 30,
        F.log(days_idle),
        F.log("days_known"),
        F.log(play_days),
        F.log1p("recent_play_days"),
        F.log1p(days_idle / smoothed_gap),
    ]


def predict_player_lapse(sessions: DataFrame, as_of: date) -> DataFrame:
    """Predict each player's probability of having no session in the month starting at `as_of`.

    Scores players active in the previous three months. The model is trained on every earlier month
    that has players.
    """
    return score_last_cutoff(
        _build_snapshots(sessions, as_of), _feature_columns(), as_of
    ).select(
        "user_id",
        "days_idle",
        F.col("probability").alias("lapse_probability"),
        F.col("outcome").alias("lapsed"),
    )
