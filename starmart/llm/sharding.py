"""Contiguous, byte-balanced sharding based on global prefix sums. Uses built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.expressions import nested_literal, text_or_empty, unpack_row
from starmart.llm.prefix_sums import running_totals

RECORD_HEADER_BYTES = 8


def record_size(text: str = "text") -> Column:
    """Return a document's serialized size in bytes: its UTF-8 text plus a length header."""
    return F.octet_length(text_or_empty(text)).cast("bigint") + RECORD_HEADER_BYTES


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and consecutive zero-based `slot` in the shard.

    Rows are sorted by `order_by`, the total size is split into equal byte ranges, and each row is
    assigned to the range containing its midpoint. Each shard therefore deviates from the target
    size by less than the largest row, and a row larger than a shard can leave an adjacent shard
    empty.

    `size` defaults to `record_size`, so null and empty texts count only the header; sizes that are
    null or below 1 count as 1. Null keys sort first. Tied and duplicate rows each get their own
    slot, smallest first, and may be assigned to different shards. Empty input returns no rows.
    Existing columns with the output names are overwritten; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    size = F.greatest(record_size() if size is None else size, F.lit(1))
    prefix_sums_df = running_totals(documents, [*map(named, order_by), size], size)

    doubled_midpoint = (2 * F.col("weight_before") + F.col("weight")).cast(
        "decimal(20,0)"
    )
    shard = F.call_function(
        "div", doubled_midpoint * num_shards, 2 * F.col("total_weight")
    ).cast("int")
    sharded_df = prefix_sums_df.withColumn("shard", shard)

    first_row_by_shard = dict(
        sharded_df.groupBy("shard").agg(F.min("rows_before")).collect()
    )
    shard_offsets = nested_literal(
        [first_row_by_shard.get(i) for i in range(num_shards)], "array<bigint>"
    )
    slot = F.col("rows_before") - shard_offsets[F.col("shard")]
    return unpack_row(
        sharded_df, {"size": F.col("weight"), "shard": F.col("shard"), "slot": slot}
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder, partitioned by `shard`.

    The rows are already ordered, so no shuffle is needed and multiple tasks can write a large
    shard. Reading a shard's files in filename order returns its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
