"""Upserted fact tables holding the latest version of each session or subscription period."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_label
from starmart.operators.versions import get_latest_versions
from starmart.plans.conformed import PERIOD_PRECEDENCE
from starmart.runtime.parallel import run_concurrently
from starmart.runtime.workspace import materialize
from starmart.sources.extracts import clean_sessions, clean_subscriptions
from starmart.sources.formats import QUARANTINE, write_parquet
from starmart.sources.stored_table import Bounds, VersionedTable, match_on_key


class IncrementalFact(ABC):
    """A fact table at `<folder>/table`, partitioned by start month, with each key's latest version.

    Keeping the highest-precedence version is idempotent and commutative, so batches can be
    replayed, applied out of order or resumed after an interruption with the same result.
    """

    key: Sequence[str]
    precedence: Sequence[str]
    start: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
    ):
        """`enrich` adds columns derived from a row's own values, such as dimension keys."""
        self.folder = folder
        self._enrich = enrich
        bounds = Bounds.of(self.ordered_by())
        self.table = VersionedTable(
            spark, f"{folder}/table", month_label(self.start), bounds
        )

    @abstractmethod
    def ordered_by(self) -> Column:
        """Return the part of the key used to skip files that a batch cannot affect."""

    @abstractmethod
    def prepare(self, raw: DataFrame) -> DataFrame:
        """Transform raw rows into fact rows, passing unknown columns through."""

    def apply(self, raw: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Rows with any null key column go to `<folder>/quarantine` unmodified.

        A merge has to materialize the batch anyway, so quarantined rows are read from that copy
        too. The initial load does not, and rescans its input for null keys rather than
        materializing all of it.
        """
        has_null_key = F.greatest(F.lit(False), *map(F.isnull, self.key))
        rows = self.prepare(raw.withColumn("_landed", F.struct("*")))
        if table_exists := self.table.exists():
            rows = materialize(
                rows.withColumn("_landed", F.when(has_null_key, F.col("_landed")))
            )
            changes = rows.filter(~has_null_key).drop("_landed")
        else:
            changes = self._latest(rows.filter(~has_null_key).drop("_landed"))
        run_concurrently(
            raw.sparkSession,
            lambda: self.table.merge(
                changes,
                self._meets,
                self._combine,
                enrich=self._enrich,
                materialized=table_exists,
            ),
            lambda: write_parquet(
                rows.filter(has_null_key).select("_landed.*"),
                f"{self.folder}/{QUARANTINE}/delivery={batch_id}",
            ),
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.table.read()

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, self.key, self.precedence)

    def _meets(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Match existing rows on distinct keys, as a batch may hold several versions of a key."""
        return match_on_key(*self.key)(existing, changes.select(*self.key).distinct())

    def _combine(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return self._latest(existing.unionByName(changes, allowMissingColumns=True))


class SessionFact(IncrementalFact):
    """One row per session id: the most recently received record, with ties broken by its values."""

    key = ("play_session_key",)
    precedence = (
        "received_at",
        "end_datetime",
        "start_datetime",
        "total_score",
        "status_code",
        "channel_code",
        "user_id",
        "duration_minutes",
    )
    start = "start_datetime"

    def ordered_by(self) -> Column:
        return F.col("play_session_key")

    def prepare(self, raw: DataFrame) -> DataFrame:
        sessions = clean_sessions(raw).drop("start_instant", "elapsed")
        return sessions.withColumnRenamed("play_session_id", "play_session_key")


class SubscriptionFact(IncrementalFact):
    """One row per period, so a period resent with an end date replaces its open-ended version."""

    key = ("user_registration_key", "plan_id", "start_date")
    precedence = PERIOD_PRECEDENCE
    start = "start_date"

    def ordered_by(self) -> Column:
        return F.unix_date("start_date")

    def prepare(self, raw: DataFrame) -> DataFrame:
        periods = clean_subscriptions(raw)
        return periods.withColumnRenamed(
            "user_registration_id", "user_registration_key"
        )
