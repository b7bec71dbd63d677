"""Approximate distinct counts, quantiles, frequent values and overlaps using Spark's sketches."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, month_start
from starmart.operators.columns import prevent_filter_pushdown
from starmart.plans.conformed import filter_player_sessions, with_channel_names

# 2^15 registers: about 0.6% standard error in at most 32 KiB.
HLL_PRECISION = 15
# 2^14 retained hashes: exact up to that many players, about 0.8% standard error above it.
THETA_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The count error is under 0.03% of rows, so a 0.15% threshold includes every value with a
# frequency of at least 0.2% and excludes every value below 0.1%.
MAX_TRACKED_ITEMS = 10_000
MIN_FREQUENT_SHARE = 0.0015

_MERGE_BUCKETS = 256
_GRAIN_PREFIX_LENGTHS = {"day": 10, "month": 7, "year": 4}


def daily_player_sketches(sessions: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of player IDs per `day`."""
    return (
        filter_player_sessions(sessions)
        .groupBy(F.to_date("start_datetime").alias("day"))
        .agg(F.hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per day, month and year by merging the daily sketches."""
    day = F.col("day").cast("string")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.substring(day, 1, prefix_length).alias("period"),
        )
        for grain, prefix_length in _GRAIN_PREFIX_LENGTHS.items()
    ]
    return (
        daily_sketches.select("sketch", F.inline(F.array(*periods)))
        .groupBy("grain", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"))
    )


def estimate_duration_quantiles(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of valid session durations per month and channel."""
    valid_sessions = prevent_filter_pushdown(sessions, "duration_minutes").filter(
        F.col("duration_minutes") >= 0
    )
    estimates = F.percentile_approx(
        "duration_minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_channel_names(valid_sessions, channels)
        .groupBy(month_start("start_datetime").alias("month"), "channel_name")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            month_label("month").alias("month"),
            "channel_name",
            "row_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_frequent_values(
    column_dfs: Mapping[str, DataFrame], min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Estimate which values make up at least `min_share` of each column's non-null rows.

    `column_dfs` maps names to single-column DataFrames. Partial sketches are merged per bucket
    first, so that no single task has to merge them all.
    """
    labeled_dfs = [
        df.toDF("value").select(
            F.lit(name).alias("column_name"), F.col("value").cast("string")
        )
        for name, df in column_dfs.items()
    ]
    max_items = F.lit(MAX_TRACKED_ITEMS)
    partial_sketch = F.call_function("approx_top_k_accumulate", "value", max_items)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items)
    return (
        reduce(DataFrame.union, labeled_dfs)
        .filter(F.col("value").isNotNull())
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("column_name", "lane")
        .agg(F.count("*").alias("total_rows"), partial_sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("total_rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            F.inline(F.call_function("approx_top_k_estimate", "sketch", max_items)),
            "total_rows",
        )
        .toDF("column_name", "value", "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )


def estimate_channel_overlap(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Estimate the union and intersection of players for each pair of named channels.

    Sessions are aggregated to one theta sketch per channel name before pairing, so the number of
    pairs is bounded by the size of the channel lookup table.
    """

    def estimate_players(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    preceding_window = Window.orderBy("channel_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    union_size = estimate_players(
        F.theta_union("sketch", "other.sketch", THETA_PRECISION)
    )
    intersection_size = estimate_players(F.theta_intersection("sketch", "other.sketch"))
    return (
        with_channel_names(sessions, channels)
        .filter(F.col("user_id").isNotNull() & F.col("channel_name").isNotNull())
        .groupBy("channel_name")
        .agg(F.theta_sketch_agg("user_id", THETA_PRECISION).alias("sketch"))
        .withColumn("earlier", F.collect_list(F.struct("*")).over(preceding_window))
        .select("channel_name", "sketch", F.explode("earlier").alias("other"))
        .select(
            F.col("other.channel_name").alias("channel_a"),
            F.col("channel_name").alias("channel_b"),
            union_size.alias("either_players"),
            F.least(intersection_size, union_size).alias("both_players"),
        )
    )
