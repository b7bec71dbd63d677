"""Per-user play and spending metrics. Inputs are aggregated to one row per user before joining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.functions.numbers import sum_money
from starmart.functions.times import sum_valid_minutes
from starmart.operators.medians import mark_median_values
from starmart.plans.conformed import (
    get_first_subscriptions,
    filter_player_sessions,
    get_registration_owners,
    with_plan_terms,
)


def _play_totals(sessions: DataFrame) -> DataFrame:
    channel_code = F.col("channel_code")
    top_channel = F.min(
        F.when(channel_code.isNotNull(), F.struct(-F.col("sessions"), channel_code))
    )
    return (
        sessions.filter(F.col("play_session_id").isNotNull())
        .groupBy("user_id", "channel_code")
        .agg(
            F.count("*").alias("sessions"),
            sum_valid_minutes().alias("minutes"),
            F.min("start_datetime").alias("first"),
            F.max("start_datetime").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("minutes").alias("minutes"),
            F.to_date(F.min("first")).alias("first_play"),
            F.to_date(F.max("last")).alias("last_play"),
            top_channel["channel_code"].alias("main_channel_code"),
        )
    )


def _spending_totals(
    registrations: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    registration_totals = (
        with_plan_terms(subscriptions, plans)
        .groupBy("user_registration_id")
        .agg(
            F.count("*").alias("subscriptions"),
            sum_money("cost_amount").alias("revenue"),
        )
    )
    return (
        get_registration_owners(registrations)
        .join(registration_totals, "user_registration_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("registrations"),
            F.sum("subscriptions").alias("subscriptions"),
            sum_money("revenue").alias("revenue"),
        )
    )


def user_overview(
    accounts: DataFrame,
    registrations: DataFrame,
    sessions: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
) -> DataFrame:
    """Return all-time registration, play and revenue proxy totals for each user with an account."""
    metric_columns = (
        "registrations",
        "sessions",
        "minutes",
        "subscriptions",
        "revenue",
    )
    return (
        accounts.select("user_id")
        .filter(F.col("user_id").isNotNull())
        .distinct()
        .join(_play_totals(sessions), "user_id", "left")
        .join(_spending_totals(registrations, subscriptions, plans), "user_id", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in metric_columns})
        .select(
            "user_id",
            "registrations",
            "sessions",
            "minutes",
            "first_play",
            "last_play",
            "main_channel_code",
            "subscriptions",
            "revenue",
        )
    )


def signup_funnel(
    sessions: DataFrame, registrations: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return player, registered and subscribed counts and median days to subscribe per cohort.

    Cohorts are defined by month of first play. Days to subscribe is negative for users who
    subscribed before they first played.
    """
    conversion_counts = (
        filter_player_sessions(sessions)
        .groupBy("user_id")
        .agg(F.to_date(F.min("start_datetime")).alias("first_play"))
        .join(
            get_first_subscriptions(registrations, subscriptions).withColumn(
                "owner", F.lit(True)
            ),
            "user_id",
            "left",
        )
        .groupBy(
            month_start("first_play").alias("month"),
            F.datediff("first_subscription", "first_play").alias("days"),
        )
        .agg(F.count("*").alias("players"), F.count("owner").alias("registered"))
    )
    return (
        mark_median_values(conversion_counts, ["month"], "days", "players")
        .groupBy("month")
        .agg(
            F.sum("players").alias("players"),
            F.sum("registered").alias("registered"),
            F.sum(F.col("players") * F.col("days").isNotNull().cast("int")).alias(
                "subscribed"
            ),
            F.avg("middle").alias("median_days"),
        )
        .withColumn("month", month_label("month"))
    )
