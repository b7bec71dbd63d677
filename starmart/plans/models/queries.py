"""Entry points for running models on landed extracts. Predictions are made as of year end."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import DateRange
from starmart.plans import ANALYSIS_YEAR
from starmart.plans.models import (
    automation,
    lapse,
    propensity,
    recommendation,
    segments,
)
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import ACCOUNTS, REGISTRATIONS


def player_lapse_model(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Predict the probability that each player active in the last quarter lapses in January."""
    as_of = date(year + 1, 1, 1)
    sessions = Extracts.from_parquet(spark, folder).session_dates()
    return lapse.predict_player_lapse(sessions, as_of)


def subscription_propensity(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Predict the probability that each registered user yet to pay subscribes before March."""
    extracts = Extracts.from_parquet(spark, folder)
    as_of = date(year + 1, 1, 1)
    sessions = extracts.session_dates()
    return propensity.subscription_propensity(
        extracts.cleaned(REGISTRATIONS), extracts.subscriptions(), sessions, as_of
    )


def player_segments(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Cluster the year's players into five segments and return them with their features."""
    sessions = Extracts.from_parquet(spark, folder).sessions(DateRange.year(year))
    return segments.segment_players(segments.build_player_features(sessions, year))


def next_plan_recommendation(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Recommend the three plans that each subscriber is most likely to choose next."""
    subscriptions = Extracts.from_parquet(spark, folder).subscriptions()
    return recommendation.recommend_next_plans(subscriptions, date(year + 1, 1, 1))


def automated_play_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each player for automated play, so that bots can be excluded from reports."""
    extracts = Extracts.from_parquet(spark, folder)
    return automation.compute_automation_scores(
        extracts.sessions(), extracts.cleaned(ACCOUNTS)
    )


def sessions_without_automation(
    spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR
) -> DataFrame:
    """Return the year's monthly session counts, split into human and automated sessions."""
    sessions = Extracts.from_parquet(spark, folder).session_dates(DateRange.year(year))
    return automation.split_monthly_sessions(
        sessions, automated_play_detection(spark, folder)
    )
