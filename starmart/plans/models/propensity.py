"""Subscription propensity model for registered users who have never paid."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, calendar_months_between, shift_month
from starmart.plans.conformed import get_first_subscriptions, get_play_days
from starmart.plans.models.snapshots import score_last_cutoff

HORIZON_MONTHS = 2
PLAY_LOOKBACK_DAYS = 90


def _cutoff_dates(start_column: str, end_date: Column, as_of: date) -> Column:
    """Return an array of the month starts after `start_column`, up to and including `end_date`.

    Only `as_of` and cutoffs whose outcome is already known are included.
    """
    offsets = F.sequence(
        F.lit(0), F.greatest(calendar_months_between(start_column, end_date), F.lit(0))
    )
    month_starts = F.transform(
        offsets, lambda offset: F.add_months(month_start(start_column), offset)
    )
    last_labelled = F.lit(shift_month(as_of, -HORIZON_MONTHS))
    return F.filter(
        month_starts,
        lambda day: (day > F.col(start_column))
        & ((day <= last_labelled) | (day == F.lit(as_of))),
    )


def _build_snapshots(
    registrations: DataFrame, subscriptions: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per cutoff and registered user yet to pay, with their recent play activity."""
    cutoff = F.col("cutoff")
    first_subscription = F.col("first_subscription")
    days_ago = F.datediff("cutoff", "day")
    activity_cutoffs = _cutoff_dates(
        "day", F.date_add("day", PLAY_LOOKBACK_DAYS), as_of
    )
    unpaid_cutoffs = _cutoff_dates(
        "registered", F.least(first_subscription, F.lit(as_of)), as_of
    )
    activity = (
        get_play_days(sessions)
        .repartition("user_id")
        .withColumn("cutoff", F.explode(activity_cutoffs))
        .groupBy("user_id", "cutoff")
        .agg(F.min(days_ago).alias("days_idle"), F.count("*").alias("play_days"))
    )
    return (
        registrations.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registration_date").alias("registered"))
        .join(get_first_subscriptions(registrations, subscriptions), "user_id", "left")
        .withColumn("cutoff", F.explode(unpaid_cutoffs))
        .withColumn("days_registered", F.datediff(cutoff, "registered"))
        .withColumn(
            "outcome",
            (first_subscription < F.add_months(cutoff, HORIZON_MONTHS)).eqNullSafe(
                True
            ),
        )
        .join(activity, ["user_id", "cutoff"], "left")
        .fillna({"days_idle": PLAY_LOOKBACK_DAYS + 1, "play_days": 0})
    )


def _feature_columns() -> list[Column]:
    days_registered = F.col("days_registered")
    return [
        F.log(days_registered),
        F.exp(-days_registered / 7),
        F.exp(-days_registered / 30),
        F.log("days_idle"),
        F.log1p("play_days"),
    ]


def subscription_propensity(
    registrations: DataFrame, subscriptions: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Predict the probability that each registered user yet to pay subscribes within two months.

    The model is trained on every earlier month whose outcome is known.
    """
    snapshots = _build_snapshots(registrations, subscriptions, sessions, as_of)
    return score_last_cutoff(snapshots, _feature_columns(), as_of).select(
        "user_id",
        "days_registered",
        "probability",
        F.col("outcome").alias("subscribed"),
    )
