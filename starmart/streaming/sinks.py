"""Exactly-once streaming sinks. Each stores its data and checkpoint in one folder.

A sink restarted on the same folder resumes from its checkpoint. Without a trigger `interval`, such
as "1 minute", it processes the available data and then stops, which suits scheduled jobs.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starmart.runtime import filesystem
from starmart.sources.formats import write_parquet
from starmart.sources.stored_table import Bounds, VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs a read before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store. Queries copy the config when they start."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder's `batch=<number>` partitions. The result is empty before the first batch."""
    if not filesystem.exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


class Sink(ABC):
    """Base class for sinks that write a stream to an output folder."""

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer for the output folder."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()


class ParquetAppendSink(Sink):
    """Appends rows to Parquet. The file sink's metadata log hides files from incomplete batches."""

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def read(self) -> DataFrame:
        reader = self.stream.sparkSession.read.schema(self.stream.schema)
        return reader.parquet(f"{self.folder}/rows")


class BatchPartitionSink(Sink):
    """Writes each micro-batch's updated rows to a `rows/batch=<number>` partition.

    Writes are idempotent: a batch replayed after a restart overwrites its own partition.
    """

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(batch_df, f"{self.folder}/rows/batch={batch_id}")

    def read(self) -> DataFrame:
        return read_batches(
            self.stream.sparkSession, f"{self.folder}/rows", self.stream.schema
        )


class TableSink(Sink):
    """Commits each micro-batch as a new version of a `VersionedTable`."""

    output_mode = "append"

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        schema: StructType,
        partition: Column | None = None,
        bounds: Bounds | None = None,
    ):
        """`schema` describes the stored rows; `partition` and `bounds` are passed to the table."""
        super().__init__(stream, folder)
        self.schema = schema
        self.table = VersionedTable(
            stream.sparkSession, f"{folder}/table", partition, bounds
        )

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, committing its batch ID to the table together with its rows."""

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Batch replayed after a restart: skip the table write, but run it to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store_once
        )

    def read(self) -> DataFrame:
        if not self.table.exists():
            return self.stream.sparkSession.createDataFrame([], self.schema)
        return self.table.read()


class OverwriteSink(TableSink):
    """Overwrites the table with the complete result of a small aggregation on every micro-batch."""

    output_mode = "complete"

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(stream, folder, stream.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df, batch=batch_id)
