"""Skew handling for tables in which a few hot keys can hold a large share of the rows.

Hot keys are detected from exact counts, and never outnumber the shuffle partitions. They use a
different execution plan from other keys but produce the same result.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import left_enrich
from starmart.runtime.session import shuffle_partitions
from starmart.runtime.sizing import is_small

HOT_KEY_MIN_ROWS = 1_000
BROADCAST_BYTES = 8 << 20


def _build_hot_key_predicate(
    table: DataFrame, key: str, hot_key_threshold: int
) -> Column | None:
    """Return a predicate for keys over both the threshold and the mean partition size, or None."""
    key_counts = table.groupBy(key).count()
    # Derive the total from the same shuffled counts so that the table is computed only once.
    mean_partition_rows = key_counts.agg(
        F.sum("count") / shuffle_partitions(table.sparkSession)
    ).scalar()
    hot_keys = dict(
        key_counts.filter(
            F.col("count") > F.greatest(mean_partition_rows, F.lit(hot_key_threshold))
        ).collect()
    )
    if not hot_keys:
        return None
    non_null_keys = [value for value in hot_keys if value is not None]
    return F.when(F.col(key).isNull(), None in hot_keys).otherwise(
        F.col(key).isin(non_null_keys)
    )


def apply_per_key(
    table: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    hot_key_threshold: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Apply a transform whose steps all group by the key plus finer columns, minimizing shuffles.

    Non-hot keys are repartitioned by key once, after which no step needs a shuffle. Hot keys go
    through the transform's own shuffles, which distribute them by the finer columns.
    """
    is_hot = _build_hot_key_predicate(table, key, hot_key_threshold)
    if is_hot is None:
        return transform(table.repartition(key))
    return transform(table.filter(~is_hot).repartition(key)).union(
        transform(table.filter(is_hot))
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: Literal["left", "inner"] = "left",
    hot_key_threshold: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Join skewed rows to a lookup table with few rows per key. Null keys never match.

    Adaptive query execution (AQE) measures skew in bytes, so it misses heavily duplicated rows,
    which compress to almost nothing. Unless the table's files are small enough to broadcast, hot
    keys are salted by input partition id and their lookup rows are replicated for each salt.
    """
    lookup = table.filter(F.col(on).isNotNull())
    join_condition = F.col(on) == F.col("_match")
    if is_small(table, BROADCAST_BYTES):
        lookup = F.broadcast(lookup)
    elif (is_hot := _build_hot_key_predicate(rows, on, hot_key_threshold)) is not None:
        num_salts = F.when(is_hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
        rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
        lookup = lookup.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_condition &= F.col("_salt") == F.col("_copy")
    joined = rows.join(lookup.withColumnRenamed(on, "_match"), join_condition, how)
    return joined.drop("_match", "_salt", "_copy")


def tiled_left_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    row_ids: tuple[str, str],
    tile_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Return the same result as `left_enrich`, for large tables with hot keys on either side.

    AQE cannot split the right side of a left join, and it detects skew by input size rather than
    join fan-out. Each side of a hot key is therefore hashed by `row_ids` into buckets of roughly
    `tile_rows` rows or more, and each pair of buckets (a tile) becomes a separate join key.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(on, F.lit(True).alias("_left")).union(
        right.select(on, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(on).agg(
        F.count_if("_left").alias("_down"), F.count_if(~F.col("_left")).alias("_across")
    )
    # Any key outside the top `num_partitions` has fewer rows than an average partition.
    max_side_rows = F.greatest("_down", "_across")
    hot_keys = (
        key_counts.filter(max_side_rows > tile_rows)
        .orderBy(max_side_rows.desc(), on)
        .limit(num_partitions)
    )
    hot_keys = F.broadcast(
        hot_keys.withColumn("_right_is_cut", F.col("_across") > tile_rows)
    )

    def count_buckets(axis: str) -> Column:
        return F.least(
            F.ceil(F.greatest(axis, F.lit(1)) / tile_rows), F.lit(num_partitions)
        )

    def assign_tiles(
        df: DataFrame, row_id: str, split_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            left_enrich(df, hot_keys, on)
            .withColumn(
                split_axis, F.pmod(F.xxhash64(row_id), count_buckets(split_axis))
            )
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), count_buckets(replicate_axis) - 1)),
            )
            .withColumn("_tile", F.struct(on, "_down", "_across"))
            .drop("_down", "_across")
        )

    left_tiles = assign_tiles(left, row_ids[0], "_down", "_across")
    right_tiles = assign_tiles(right, row_ids[1], "_across", "_down").drop(
        on, "_right_is_cut"
    )
    joined = left_tiles.repartition(num_partitions, "_tile").join(
        right_tiles.withColumn("_matched", F.lit(True)), "_tile", "left"
    )
    # Drop unmatched rows caused by an empty right bucket: the key still matches in other buckets.
    is_spurious_unmatched = F.col("_matched").isNull() & F.col(
        "_right_is_cut"
    ).eqNullSafe(True)
    return joined.filter(~is_spurious_unmatched).drop(
        "_tile", "_matched", "_right_is_cut"
    )
