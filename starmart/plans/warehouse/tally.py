"""Single-scan aggregates of the session fact for the date dimension, quality checks and reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import existing_columns
from starmart.plans.warehouse.dimensions import CALENDAR_COLUMNS
from starmart.runtime.workspace import materialize

START_DATE_KEY = "start_datetime_date_key"


def aggregate_session_counts(session_fact: DataFrame, *group_cols: str) -> DataFrame:
    """Count all `rows` and the `sessions` that have an id, per start date and `group_cols`.

    Grouping columns missing from the fact table are ignored.
    """
    grouped = session_fact.groupBy(
        *existing_columns(session_fact, [START_DATE_KEY, *group_cols])
    )
    counts_df = grouped.agg(
        F.count("*").alias("rows"), F.count("play_session_key").alias("sessions")
    )
    return counts_df.filter(F.col("rows") > 0)


def materialize_session_days(star: Mapping[str, DataFrame]) -> DataFrame | None:
    """Materialize session counts grouped by channel and every date column.

    The result covers the same dates as the fact table, so it can feed both the date dimension and
    `materialize_session_counts`. Returns None if the star schema has no session fact.
    """
    session_fact = star.get("fact_play_session")
    if session_fact is None:
        return None
    date_cols = {
        name: F.to_date(name)
        for name in existing_columns(session_fact, CALENDAR_COLUMNS)
    }
    return materialize(
        aggregate_session_counts(
            session_fact.withColumns(date_cols), *date_cols, "channel_key"
        )
    )


def materialize_session_counts(
    star: Mapping[str, DataFrame], session_days: DataFrame | None = None
) -> DataFrame | None:
    """Materialize session counts per start date and channel; None if there is no session fact.

    The result is bounded by the number of dates and channels, so it is coalesced to one partition
    to avoid downstream shuffles. If `session_days` (from `materialize_session_days`) is provided,
    it is rolled up instead of scanning the fact table.
    """
    if "fact_play_session" not in star:
        return None
    if session_days is None:
        counts_df = aggregate_session_counts(star["fact_play_session"], "channel_key")
    else:
        grouped = session_days.groupBy(
            *existing_columns(session_days, [START_DATE_KEY, "channel_key"])
        )
        counts_df = grouped.agg(
            F.sum("rows").alias("rows"), F.sum("sessions").alias("sessions")
        )
    return materialize(counts_df).coalesce(1)
