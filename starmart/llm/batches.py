"""Arrow batch size configuration for passing texts to Python workers."""

from pyspark.sql import DataFrame

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def use_small_batches(df: DataFrame) -> None:
    """Set the Arrow batch size of the DataFrame's session to `BATCH_BYTES`, unless already set.

    Each batch is copied several times across JVM heap, off-heap and Python memory. At Spark's
    default of 64 MB, this costs a few hundred megabytes per core without improving throughput.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
