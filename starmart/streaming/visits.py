"""Sessionization of a player's sessions into visits, split on gaps of more than 30 minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label
from starmart.functions.times import minutes_interval
from starmart.operators.intervals import merge_spans
from starmart.plans.conformed import filter_player_sessions
from starmart.sources.stored_table import Bounds
from starmart.streaming.sinks import TableSink

IDLE_TIMEOUT_MINUTES = 30


def to_session_spans(sessions: DataFrame) -> DataFrame:
    """Convert each session to a single-row visit in UTC. Implausible durations count as 0."""
    start = F.col("start_instant")
    return filter_player_sessions(sessions).select(
        "user_id",
        start.alias("start"),
        F.greatest(start, start + F.col("elapsed")).alias("end"),
        F.lit(1).cast("bigint").alias("row_count"),
    )


def _merge_visits(spans: DataFrame) -> DataFrame:
    return merge_spans(
        spans, "user_id", "row_count", minutes_interval(IDLE_TIMEOUT_MINUTES)
    )


def _upsert_visits(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _merge_visits(stored.unionByName(arrived))


def _mergeable_date_bounds() -> Bounds:
    """Return the first and last day on which a visit can merge with another."""
    idle_timeout = minutes_interval(IDLE_TIMEOUT_MINUTES)
    return Bounds(
        F.unix_date(F.to_date("start")),
        F.unix_date(F.to_date(F.col("end") + idle_timeout)),
    )


def _find_merge_candidates(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return stored visits within the idle timeout of a player's monthly range of new visits."""
    idle_timeout = minutes_interval(IDLE_TIMEOUT_MINUTES)
    time_ranges = arrived.groupBy(
        F.col("user_id").alias("player"), month_label("start")
    ).agg(
        (F.min("start") - idle_timeout).alias("earliest"),
        (F.max("end") + idle_timeout).alias("latest"),
    )
    overlaps = (F.col("end") >= F.col("earliest")) & (F.col("start") <= F.col("latest"))
    return stored.join(
        time_ranges,
        F.col("user_id").eqNullSafe(F.col("player")) & overlaps,
        "left_semi",
    )


class VisitsSink(TableSink):
    """Upserts visits from a stream of cleaned sessions into a table partitioned by start month.

    An arbitrarily late row can extend or merge visits. `session_window` would therefore have to
    keep every visit in state, with all of a shared account's rows in one task. Instead, the table
    serves as the state, and each micro-batch reads only the files that overlap its dates.
    """

    def __init__(self, sessions: DataFrame, folder: str):
        spans = to_session_spans(sessions)
        super().__init__(
            spans, folder, spans.schema, month_label("start"), _mergeable_date_bounds()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            _merge_visits(batch_df), _find_merge_candidates, _upsert_visits, batch_id
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumnsRenamed({"start": "visit_start", "end": "visit_end"})
        )
