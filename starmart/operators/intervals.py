"""Time interval operations: merging, peak overlap and point-in-time lookup.

A span is a row with `start` and `end` columns, representing the half-open interval [start, end).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange, hour_number, month_start, month_sequence


def label_runs(
    spans: DataFrame, group_cols: Sequence[str], max_gap: Column | None = None
) -> DataFrame:
    """Add `run_start`, identifying each run of spans at most `max_gap` apart (gaps and islands).

    Also adds `reach`, the latest end among the group's preceding spans. Each group is sorted in a
    single task, so its size must be bounded, for example to one row per day.
    """
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    cutoff = F.col("reach") if max_gap is None else F.col("reach") + max_gap
    new_run_start = F.when(cutoff.isNull() | (F.col("start") > cutoff), F.col("start"))
    return spans.withColumn("reach", max_prior_end).withColumn(
        "run_start", F.max(new_run_start).over(window)
    )


def merge_spans(spans: DataFrame, key: str, weight: str, max_gap: Column) -> DataFrame:
    """Merge each key's spans that are at most `max_gap` apart, summing their weights.

    Spans are first merged within their start hour. That leaves only a few per key and hour, so the
    final per-key pass is bounded by the time range. Merging is associative: merged spans can be
    merged again with new ones.
    """

    def merge_within(df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            label_runs(df, group_cols, max_gap)
            .groupBy(*group_cols, F.col("run_start").alias("start"))
            .agg(F.max("end").alias("end"), F.sum(weight).alias(weight))
        )

    distinct_starts = spans.groupBy(key, "start").agg(
        F.max("end").alias("end"), F.sum(weight).alias(weight)
    )
    hourly = merge_within(
        distinct_starts.withColumn("_hour", hour_number("start")), key, "_hour"
    )
    return merge_within(hourly, key)


def _add_carryover(segments: DataFrame, *partition_cols: str) -> DataFrame:
    """Increase each segment's peak by the number of spans still open from earlier segments."""
    running_net = F.sum("net").over(Window.partitionBy(*partition_cols).orderBy("at"))
    return segments.withColumn("peak", F.col("peak") + running_net - F.col("net"))


def _merge_segments_by_block(segments: DataFrame, block: Column) -> DataFrame:
    """Aggregate the consecutive segments of each block into a single segment."""
    peak_sort_key = F.when(
        F.col("peak").isNotNull(), F.struct(-F.col("peak"), "peak_at")
    )
    return (
        _add_carryover(segments.withColumn("_block", block), "_block")
        .groupBy("_block")
        .agg(
            F.min("at").alias("at"),
            F.sum("started").alias("started"),
            F.sum("net").alias("net"),
            F.max("peak").alias("peak"),
            F.min(peak_sort_key)["peak_at"].alias("peak_at"),
        )
    )


def daily_peak_overlap(spans: DataFrame) -> DataFrame:
    """Return the spans `started`, `peak` concurrency and earliest `peak_at` per `day` with a start.

    A global running count of starts and ends would need a single partition. Instead, each time
    segment is summarized by its net change and its peak relative to its starting level. Timestamps
    roll up into minutes and minutes into days, and only the daily rows go through a global window.
    """

    def make_event(time_col: str, started: int, net: int) -> Column:
        return F.struct(
            F.col(time_col).alias("at"),
            F.lit(started).alias("started"),
            F.lit(net).alias("net"),
        )

    by_timestamp = (
        spans.select(
            F.inline(F.array(make_event("start", 1, 1), make_event("end", 0, -1)))
        )
        .groupBy("at")
        .agg(F.sum("started").alias("started"), F.sum("net").alias("net"))
        .withColumns(
            {"peak": F.when(F.col("started") > 0, F.col("net")), "peak_at": F.col("at")}
        )
    )
    by_minute = _merge_segments_by_block(
        by_timestamp, hour_number("at") * 60 + F.minute("at")
    )
    by_day = _merge_segments_by_block(by_minute, F.to_date("at"))
    return (
        _add_carryover(by_day)
        .filter(F.col("started") > 0)
        .select(F.col("_block").alias("day"), "started", "peak", "peak_at")
    )


def lookup_covering_span(
    points: DataFrame, spans: DataFrame, key: str, value: str, year: int
) -> DataFrame:
    """Add the value of the span covering each point's `day` in `year`, or null if there is none.

    Points must be distinct. If several spans match, the latest start wins, then the highest value.
    A null end is open-ended. Spans are split at month boundaries and deduplicated per key and date
    range, so each point joins to a bounded number of candidates however many spans its key has.
    """
    month, day = F.col("_month"), F.col("day")
    monthly_spans = (
        spans.withColumn(
            "_month", F.explode(month_sequence(DateRange.year(year).first, 12))
        )
        .withColumn("_first", F.greatest("start", month))
        .withColumn("_until", F.least("end", F.add_months(month, 1)))
        .filter(F.col("_first") < F.col("_until"))
        .groupBy(
            F.col(key).alias("_key"), month.alias("_cut_month"), "_first", "_until"
        )
        .agg(F.max(F.struct("start", value)).alias("_candidate"))
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (month == F.col("_cut_month"))
        & (day >= F.col("_first"))
        & (day < F.col("_until"))
    )
    return (
        points.withColumn("_month", month_start("day"))
        .join(monthly_spans, join_condition, "left")
        .groupBy(*points.columns, "_month")
        .agg(F.max("_candidate")[value].alias(value))
        .drop("_month")
    )
