"""Heuristic detection of automated (bot) accounts.

There is no labelled data, so the score is a weighted sum of signals between 0 and 1:

- `uniform_length`: the probability that two of an account's sessions have a similar duration.
- `clock_spread`: the circular variance of its start times; humans favour a time of day.
- `pace`: its number of sessions per active day.
- `address_sharing`: the number of other accounts on its most widely shared IP address.

Volume alone is weak evidence: a shared guest account has many sessions, but they are varied.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.operators.skew import salted_lookup
from starmart.plans.conformed import filter_reportable_sessions, filter_player_sessions
from starmart.runtime.workspace import stage_as_table

SIGNAL_WEIGHTS = {
    "uniform_length": 0.6,
    "clock_spread": 0.25,
    "pace": 0.1,
    "address_sharing": 0.05,
}
AUTOMATION_THRESHOLD = 0.5

# Durations in the same log-scale bin (about 20% wide) count as equal.
_BIN_WIDTH = 0.2
# The counts at which the evidence weight, the pace signal and the IP sharing signal reach 0.5.
_EVIDENCE_HALF_SATURATION = 4
_PACE_HALF_SATURATION = 3
_IP_SHARING_HALF_SATURATION = 10


def _saturate(count: Column, half_saturation: float) -> Column:
    return count / (count + half_saturation)


def _session_length_signal(sessions: DataFrame) -> DataFrame:
    """Compute `uniform_length` for each user.

    Uses two sets of bins, offset by half a bin, so that a bin edge cannot split a bot's
    near-constant session durations.
    """
    duration_bin = F.floor(F.log("duration_minutes") / _BIN_WIDTH + F.col("shift"))
    bin_count = F.col("count").cast("double")
    total_count = F.sum(bin_count)
    return (
        sessions.filter(F.col("duration_minutes") > 0)
        .withColumn("shift", F.explode(F.array(F.lit(0.0), F.lit(0.5))))
        .groupBy("user_id", "shift", duration_bin)
        .count()
        .groupBy("user_id", "shift")
        .agg(
            F.try_divide(
                F.sum(bin_count * (bin_count - 1)), total_count * (total_count - 1)
            ).alias("alike")
        )
        .groupBy("user_id")
        .agg(F.max("alike").alias("uniform_length"))
    )


def _timing_signals(sessions: DataFrame) -> DataFrame:
    angle = (F.hour("start_datetime") * 60 + F.minute("start_datetime")) * (
        math.tau / 1440
    )
    session_count = F.sum("sessions")
    return (
        sessions.groupBy("user_id", F.to_date("start_datetime"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum(F.cos(angle)).alias("x"),
            F.sum(F.sin(angle)).alias("y"),
        )
        .groupBy("user_id")
        .agg(
            session_count.alias("sessions"),
            F.abs(1 - F.hypot(F.sum("x"), F.sum("y")) / session_count).alias(
                "clock_spread"
            ),
            _saturate(session_count / F.count("*") - 1, _PACE_HALF_SATURATION).alias(
                "pace"
            ),
        )
    )


def _ip_sharing_signal(accounts: DataFrame) -> DataFrame:
    user_ips = accounts.select("user_id", "ip_address").dropna().distinct()
    other_user_counts = user_ips.groupBy("ip_address").agg(
        (F.count("*") - 1).alias("others")
    )
    return (
        salted_lookup(user_ips, other_user_counts, "ip_address")
        .groupBy("user_id")
        .agg(
            _saturate(F.max("others"), _IP_SHARING_HALF_SATURATION).alias(
                "address_sharing"
            )
        )
    )


def compute_automation_scores(sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each player's distinct `sessions`, signals, `score` from 0 to 1 and `is_automated`.

    Sessions are deduplicated by user and start time, as duplicates would look automated. The score
    shrinks towards 0 for accounts with few sessions.
    """
    by_start = filter_player_sessions(sessions).groupBy("user_id", "start_datetime")
    deduplicated = stage_as_table(
        by_start.agg(F.max("duration_minutes").alias("duration_minutes")), "plays"
    )
    evidence_weight = _saturate(F.pow("sessions", 2), _EVIDENCE_HALF_SATURATION**2)
    score = evidence_weight * sum(
        F.col(name) * weight for name, weight in SIGNAL_WEIGHTS.items()
    )
    return (
        _timing_signals(deduplicated)
        .join(_session_length_signal(deduplicated), "user_id", "left")
        .join(_ip_sharing_signal(accounts), "user_id", "left")
        .fillna(0.0, list(SIGNAL_WEIGHTS))
        .select("user_id", "sessions", *SIGNAL_WEIGHTS, score.alias("score"))
        .withColumn("is_automated", F.col("score") >= AUTOMATION_THRESHOLD)
    )


def split_monthly_sessions(sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Split monthly session counts between accounts flagged in `scores` and all other accounts."""
    is_automated = F.col("is_automated").eqNullSafe(True)
    player_counts = (
        filter_reportable_sessions(sessions)
        .groupBy(month_start("start_datetime").alias("month"), "user_id")
        .agg(F.count("*").alias("sessions"))
    )
    return (
        player_counts.join(scores.select("user_id", "is_automated"), "user_id", "left")
        .groupBy("month")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum(F.col("sessions") * (~is_automated).cast("int")).alias(
                "human_sessions"
            ),
            F.sum(F.col("sessions") * is_automated.cast("int")).alias(
                "automated_sessions"
            ),
            F.count_if(is_automated).alias("automated_players"),
        )
        .withColumn("month", month_label("month"))
    )
