"""Live session load over one-hour sliding windows that advance every 15 minutes, in UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import hour_number
from starmart.functions.times import sum_valid_minutes
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.workspace import materialize
from starmart.sources.extracts import clean_sessions
from starmart.sources.formats import write_parquet
from starmart.sources.stored_table import match_on_key
from starmart.streaming.sessions import is_late
from starmart.streaming.sinks import TableSink

_WINDOW_SCHEMA = "window_start timestamp_ntz, sessions bigint, minutes double"


def is_live() -> Column:
    """Return the live load predicate: the row has an ID and a start time, and is not late."""
    return F.col("play_session_id").isNotNull() & is_late().eqNullSafe(False)


def _aggregate_by_window(
    partial_totals_df: DataFrame, window_start: Column
) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("sessions", "minutes"))
    return (
        partial_totals_df.withColumn("window_start", window_start)
        .groupBy("window_start")
        .agg(*totals)
    )


def hourly_load(sessions_df: DataFrame) -> DataFrame:
    """Return the live session count and total minutes per `window_start`.

    Sessions that start in the same quarter hour fall into the same four windows, so they are
    pre-aggregated before the window expansion.
    """
    quarter_hours_df = (
        sessions_df.filter(is_live())
        .groupBy(hour_number("start_instant"), F.floor(F.minute("start_instant") / 15))
        .agg(
            F.min("start_instant").alias("first_start"),
            F.count("*").alias("sessions"),
            sum_valid_minutes().alias("minutes"),
        )
    )
    return _aggregate_by_window(
        quarter_hours_df, F.window("first_start", "1 hour", "15 minutes")["start"]
    )


def _merge_window_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _aggregate_by_window(stored.unionByName(arrived), F.col("window_start"))


class HourlyLoadSink(TableSink):
    """Sink that adds each micro-batch of raw sessions to the window totals, partitioned by year.

    Excluded rows are written unchanged to `set_aside/batch=<number>` before the batch is
    committed. A replayed batch overwrites its own folder, so the write is idempotent.
    """

    def __init__(self, stream_df: DataFrame, folder: str):
        super().__init__(
            stream_df,
            folder,
            StructType.fromDDL(_WINDOW_SCHEMA),
            F.year("window_start"),
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        sessions_df = clean_sessions(batch_df.withColumn("_landed", F.struct("*")))
        excluded_df = sessions_df.filter(~is_live()).select("_landed.*")
        windows_df, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(hourly_load(sessions_df)),
            lambda: write_parquet(
                excluded_df, f"{self.folder}/set_aside/batch={batch}"
            ),
        )
        self.table.merge(
            windows_df, match_on_key("window_start"), _merge_window_totals, batch
        )
