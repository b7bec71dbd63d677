"""Backfill of late-arriving sessions into an append-only table partitioned by start month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label


def write_session_batch(sessions: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write cleaned sessions to `month=<start month>/delivery=<batch_id>` and return the table.

    Dynamic partition overwrite replaces only this batch's partitions; files from other batches are
    neither read nor modified. The write is idempotent, so a rerun, even after an interruption,
    adds no duplicates.
    """
    partition_cols = {
        "month": month_label("start_datetime"),
        "delivery": F.lit(batch_id),
    }
    batch = sessions.withColumns(partition_cols)
    writer = batch.hint("rebalance", "month").write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    return sessions.sparkSession.read.schema(batch.schema).parquet(folder)


def summarize_restated_months(table: DataFrame, batch_id: int) -> DataFrame:
    """Return monthly session counts before and after a batch, and the total rows it added."""
    has_id = F.col("play_session_id").isNotNull()
    in_batch = F.col("delivery") == batch_id
    return (
        table.filter(F.col("delivery") <= batch_id)
        .groupBy("month")
        .agg(
            F.count_if(has_id & ~in_batch).alias("sessions_before"),
            F.count_if(has_id).alias("sessions_after"),
            F.count_if(in_batch).alias("rows_added"),
        )
    )
