"""Checkpoints and staging tables on shared storage, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_as_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table that lasts until the application exits.

    Unlike a checkpoint, a written table has a known size. If it is small, Spark broadcasts it
    without first shuffling the other side of the join; otherwise Spark uses a shuffle join.
    """
    spark = rows.sparkSession
    return _write_and_read(
        rows, filesystem.create_temporary_folder(spark, shared_folder(spark), label)
    )


class RollingStagingTable:
    """A staging table where each write replaces the last, so at most two versions exist at once."""

    def __init__(self) -> None:
        self._latest: filesystem.TemporaryFolder | None = None

    def stage(self, rows: DataFrame, label: str) -> DataFrame:
        """Stage a DataFrame like `stage_as_table`, then delete the previous version."""
        spark = rows.sparkSession
        folder = filesystem.TemporaryFolder(spark, shared_folder(spark), label)
        staged_df = _write_and_read(rows, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return staged_df
