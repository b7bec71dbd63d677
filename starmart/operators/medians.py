"""Exact medians for groups of any size.

Spark's built-in `median` holds all distinct values of a group in a single task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.runtime.workspace import stage_as_table

# A bucket spans about 1.6% of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 64


def _contains_median_rank(preceding: Column, count: Column, total: Column) -> Column:
    """Return whether the `count` ranks after the first `preceding` include a median rank."""
    return (2 * preceding <= total) & (2 * (preceding + count) >= total)


def _count_preceding_rows(
    group_cols: Sequence[str], order_col: str, count_col: str
) -> Column:
    return F.sum(count_col).over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col(count_col)


def mark_median_values(
    histogram: DataFrame, by: Sequence[str], value: str, count_col: str
) -> DataFrame:
    """Add `middle`: the value if it is at a median rank, else null. Its group mean is the median.

    The histogram has one row per group and value, so this suits values from a bounded range, such
    as days. Null values are ignored.
    """
    counts = histogram.withColumn(
        "_n", F.when(F.col(value).isNull(), 0).otherwise(F.col(count_col))
    )
    total = F.sum("_n").over(Window.partitionBy(*by))
    has_median_rank = _contains_median_rank(
        _count_preceding_rows(by, value, "_n"), F.col("_n"), total
    )
    return counts.withColumn("middle", F.when(has_median_rank, F.col(value))).drop("_n")


def exact_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return each group's count of `rows` and `median` of non-null values (null if it has none).

    The first pass counts rows per logarithmic bucket and finds the one or two buckets that contain
    the median. The second pass ranks only the distinct values in those buckets. Both read a staged
    copy of the required columns, so the input is computed only once.
    """
    value_expr = F.col(value)
    bucket = F.floor(
        F.signum(value_expr) * F.log1p(F.abs(value_expr)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = stage_as_table(df.select(*by, value), "values").withColumn(
        "_bucket", bucket
    )
    bucket_key = [*by, "_bucket"]

    group_window = Window.partitionBy(*by)
    median_buckets = (
        bucketed.groupBy(*bucket_key)
        .agg(F.count("*").alias("_rows"), F.count(value).alias("_values"))
        .select(
            F.struct(*bucket_key).alias("_place"),
            "_values",
            _count_preceding_rows(by, "_bucket", "_values").alias("_below"),
            F.sum("_values").over(group_window).alias("_total"),
            F.sum("_rows").over(group_window).alias("rows"),
        )
        .filter(
            _contains_median_rank(F.col("_below"), F.col("_values"), F.col("_total"))
        )
    )
    preceding = F.col("_below") + _count_preceding_rows(bucket_key, value, "_repeats")
    return (
        bucketed.withColumn("_place", F.struct(*bucket_key))
        .join(stage_as_table(median_buckets, "middle-buckets"), "_place")
        .groupBy(*bucket_key, "_below", "_total", "rows", value)
        .agg(F.count(value).alias("_repeats"))
        .withColumn(
            "_middle",
            _contains_median_rank(preceding, F.col("_repeats"), F.col("_total")),
        )
        .groupBy(*by, "rows")
        .agg(F.avg(F.when(F.col("_middle"), value_expr)).alias("median"))
    )
