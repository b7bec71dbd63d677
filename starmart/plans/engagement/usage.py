"""Usage metrics by time and channel, computed from cleaned sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange, month_label, month_start
from starmart.functions.numbers import snap_to_zero
from starmart.functions.times import valid_duration_minutes, sum_valid_minutes
from starmart.operators.columns import prevent_filter_pushdown
from starmart.operators.intervals import daily_peak_overlap
from starmart.operators.medians import exact_median
from starmart.plans.conformed import (
    filter_reportable_sessions,
    count_daily_sessions,
    with_channel_names,
    with_status_names,
)

BASELINE_DAYS = 28
ANOMALY_Z_SCORE = 3


def session_cube(
    sessions: DataFrame, channels: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Cube sessions, exact distinct players and minutes by month, channel and status.

    `level` is a grouping ID bitmask: 4, 2 and 1 mark month, channel and status as rolled up. Rows
    are aggregated per cell and player, then collected into one array per player, whose size is
    bounded by the number of cells. At each level, only a player's first cell in each group is
    counted. This makes the player count additive, so no task has to hold distinct-count state for
    every group of all eight levels.
    """
    level_bits = {"month": 4, "channel_name": 2, "status_name": 1}

    def roll_up_cell(cell: Column) -> Column:
        grouping_cols = (
            F.when(F.col("level").bitwiseAND(bit) == 0, cell[name]).alias(name)
            for name, bit in level_bits.items()
        )
        measures = (cell[name].alias(name) for name in ("sessions", "minutes"))
        return F.struct(F.struct(*grouping_cols).alias("group"), *measures)

    def flag_first_in_group(cell: Column, index: Column) -> Column:
        previous_cell = F.get("cells", index - 1)
        return cell.withField(
            "is_first", ~cell["group"].eqNullSafe(previous_cell["group"])
        )

    enriched = with_status_names(
        with_channel_names(filter_reportable_sessions(sessions), channels), statuses
    )
    return (
        enriched.withColumn("month", month_start("start_datetime"))
        .groupBy(*level_bits, "user_id")
        .agg(F.count("*").alias("sessions"), sum_valid_minutes().alias("minutes"))
        .groupBy("user_id")
        .agg(
            F.collect_list(F.struct(*level_bits, "sessions", "minutes")).alias("cells")
        )
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(sum(level_bits.values()))))
        )
        .withColumn("cells", F.sort_array(F.transform("cells", roll_up_cell)))
        .select("level", "user_id", F.inline(F.transform("cells", flag_first_in_group)))
        .groupBy("level", *(F.col("group")[name].alias(name) for name in level_bits))
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count(F.when(F.col("is_first"), F.col("user_id"))).alias("players"),
            F.sum("minutes").alias("minutes"),
        )
        .withColumn("month", month_label("month"))
    )


def weekday_hour_usage(sessions: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each channel's session count, share and median duration by local weekday and hour."""
    group_cols = ("channel_name", "dow", "hour")
    durations = with_channel_names(
        filter_reportable_sessions(sessions), channels
    ).select(
        "channel_name",
        F.weekday("start_datetime").alias("dow"),
        F.hour("start_datetime").alias("hour"),
        valid_duration_minutes().alias("minutes"),
    )
    channel_total = F.sum("rows").over(Window.partitionBy("channel_name"))
    return exact_median(durations, group_cols, "minutes").select(
        *group_cols,
        F.col("rows").alias("sessions"),
        (F.col("rows") / channel_total).alias("share"),
        F.col("median").alias("median_minutes"),
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per UTC day. Duplicate records count once."""
    start = F.col("start_instant")
    elapsed = F.col("elapsed")
    intervals = (
        prevent_filter_pushdown(filter_reportable_sessions(sessions), "elapsed")
        .filter(elapsed > F.expr("INTERVAL 0 SECONDS"))
        .select("play_session_id", start.alias("start"), (start + elapsed).alias("end"))
    )
    return daily_peak_overlap(intervals.distinct())


def daily_volume_anomalies(
    sessions: DataFrame, channels: DataFrame, year: int
) -> DataFrame:
    """Flag anomalies in each channel's daily session counts against a trailing 28-day baseline.

    A day is anomalous if its absolute z-score exceeds 3, or if it differs from a baseline with
    zero variance.
    """
    year_range = DateRange.year(year)
    session_count = F.col("sessions")
    in_year = year_range.holds(F.col("day"))
    channel_window = Window.partitionBy("channel_name")
    baseline_window = channel_window.orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    baseline = F.avg(session_count).over(baseline_window)
    has_variance = F.min(session_count).over(baseline_window) < F.max(
        session_count
    ).over(baseline_window)
    z_score = F.when(
        has_variance,
        (session_count - baseline) / F.stddev_samp(session_count).over(baseline_window),
    )
    exceeds_threshold = F.abs(F.round("z_score", 6)) > ANOMALY_Z_SCORE
    is_active_channel = F.bool_or(in_year & (session_count > 0)).over(channel_window)
    return (
        count_daily_sessions(
            sessions, channels, year_range.reaching_back(BASELINE_DAYS)
        )
        .withColumns(
            {"baseline": baseline, "z_score": z_score, "_used": is_active_channel}
        )
        .filter(in_year & F.col("_used"))
        .withColumn(
            "is_anomaly",
            F.coalesce(exceeds_threshold, session_count != F.col("baseline")),
        )
        .withColumn("z_score", snap_to_zero(F.col("z_score")))
        .drop("_used")
    )
