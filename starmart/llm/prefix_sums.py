"""Global running totals without a single-partition sort.

Rows are range-partitioned by sort key into roughly equal ranges, one per shuffle partition. Only
each range's lower bound and totals are collected to the driver; each range's local running total
is then offset by the totals of the preceding ranges.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.llm.expressions import nested_literal
from starmart.runtime.session import shuffle_partitions
from starmart.runtime.workspace import stage_as_table


@dataclass(frozen=True)
class KeyRanges:
    """The lower bounds of `count` consecutive key ranges, stored as an array literal."""

    starts: Column
    count: int

    def index_of(self, key: Column) -> Column:
        """Return the zero-based index of the range containing `key`, using binary search."""

        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(self.starts, index + stride) <= key
            return F.when(can_advance, index + stride).otherwise(index)

        strides = [1 << power for power in reversed(range(self.count.bit_length()))]
        return F.aggregate(F.lit(strides), F.lit(0), advance)


def compute_key_ranges(df: DataFrame, key: str) -> KeyRanges:
    """Compute range partition bounds for a struct column. Empty input yields a single range."""
    partitioned_df = df.select(key).repartitionByRange(
        shuffle_partitions(df.sparkSession), key
    )
    min_keys = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.to_json(F.min(key)))
        .collect()
    )
    starts = [json.loads(start) for _, start in sorted(min_keys)]
    return KeyRanges(
        nested_literal(starts, ArrayType(df.schema[key].dataType)), max(len(starts), 1)
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Return each row as struct `row` with `weight`, `rows_before`, `weight_before`, `total_weight`.

    Rows are sorted ascending with nulls first, and null weights count as 0. Ties keep their input
    order and may span ranges, so hot keys cause no skew. The input is evaluated only once.
    """
    sort_key = F.struct(
        *(column.alias(f"by_{i}") for i, column in enumerate(order_by)),
        F.monotonically_increasing_id().alias("serial"),
    )
    weight = F.coalesce(weight.cast("bigint"), F.lit(0))
    packed_df = df.select(
        F.struct("*").alias("row"), sort_key.alias("key"), weight.alias("weight")
    )
    staged_df = stage_as_table(packed_df, "weighed")
    ranges = compute_key_ranges(staged_df, "key")
    with_range_df = staged_df.withColumn("range", ranges.index_of(F.col("key")))

    row_counts = [0] * ranges.count
    weight_sums = [0] * ranges.count
    for index, count, total in (
        with_range_df.groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
    ):
        row_counts[index], weight_sums[index] = count, total

    def exclusive_prefix_sum(value: Column, range_totals: list[int]) -> Column:
        offsets = nested_literal(
            list(accumulate(range_totals, initial=0)), "array<bigint>"
        )
        range_window = Window.partitionBy("range").orderBy("key")
        cumulative_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return offsets[F.col("range")] + F.sum(value).over(cumulative_window) - value

    return with_range_df.repartitionById(ranges.count, "range").select(
        "row",
        "weight",
        exclusive_prefix_sum(F.lit(1), row_counts).alias("rows_before"),
        exclusive_prefix_sum(F.col("weight"), weight_sums).alias("weight_before"),
        F.lit(sum(weight_sums)).cast("bigint").alias("total_weight"),
    )
