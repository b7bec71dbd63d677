"""Stream deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch. Requires the `update` output mode.

    Streaming `dropDuplicates` shuffles every duplicate to the one task that holds the row's state.
    An aggregation combines duplicates before the shuffle, so a heavily repeated row causes no skew.
    `current_timestamp` is the micro-batch timestamp, which stays the same when a batch is replayed.
    """
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
