"""Dense surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.runtime.workspace import stage_as_table


def _number_across_partitions(
    df: DataFrame, key: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Prepend a sequential key 1..N. Each partition must be sorted and contained in one task.

    Each task numbers its own rows, and only the partition sizes go through a global window. The
    numbered rows are staged eagerly so both reads see the same partitions, even on executor loss.
    """
    staged = stage_as_table(
        df.withColumn("_serial", F.monotonically_increasing_id()), "numbered"
    )
    cumulative_rows = F.sum("_rows").over(Window.orderBy(*partition_cols))
    offsets = (
        staged.groupBy(*partition_cols)
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial"))
        .select(
            *partition_cols, (cumulative_rows - F.col("_last_serial")).alias("_shift")
        )
    )
    # `offsets` has one row per shuffle partition or file split, so it is safe to broadcast.
    # Every row matches, but a left join lets Spark prune the join and count if the key is unused.
    numbered = staged.join(F.broadcast(offsets), list(partition_cols), "left")
    columns = [named(name) for name in df.columns if name not in partition_cols]
    return numbered.select((F.col("_serial") + F.col("_shift")).alias(key), *columns)


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], *, small: bool = False
) -> DataFrame:
    """Prepend a sequential key 1..N, ascending by `order_by` with nulls last.

    `order_by` must uniquely identify each row. Rows are range-partitioned and numbered in parallel.
    Set `small` if a size check has shown that the table fits in one task; the result is then lazy.
    """
    sort_keys = [named(name).asc_nulls_last() for name in order_by]
    if small:
        row_number = F.row_number().over(Window.orderBy(*sort_keys))
        return df.select(row_number.cast("bigint").alias(key), "*")
    sorted_df = df.orderBy(*sort_keys).withColumn("_range", F.spark_partition_id())
    return _number_across_partitions(sorted_df, key, ["_range"])


def number_in_file_order(
    scan: DataFrame, key: str, *, small: bool = False
) -> DataFrame:
    """Prepend a sequential key 1..N to a file scan, ordered by file path and position in file."""
    split_cols = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
    }
    with_splits = scan.withColumns(split_cols)
    if not small:
        return _number_across_partitions(with_splits, key, list(split_cols))
    with_splits = with_splits.withColumn("_row", F.monotonically_increasing_id())
    return assign_surrogate_keys(
        with_splits, key, [*split_cols, "_row"], small=True
    ).drop(*split_cols, "_row")
