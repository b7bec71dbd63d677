"""Streaming jobs that read from a landing folder.

Each job processes the available files, stops, and returns its stored result. Rerunning with the
same `output` processes only new files. Without `output`, it starts over in a new staging path.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse.dimensions import dim_channel, dim_status
from starmart.plans.warehouse.facts import fact_play_session
from starmart.runtime.workspace import new_staging_path
from starmart.sources.extracts import (
    Extracts,
    clean_extract,
    clean_session_dates,
    clean_sessions,
    clean_subscriptions,
)
from starmart.sources.layouts import (
    CHANNELS,
    FREQUENCIES,
    PLANS,
    REGISTRATIONS,
    SESSION_CONTENT_COLUMNS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
)
from starmart.streaming import sessions, subscriptions
from starmart.streaming.load import HourlyLoadSink
from starmart.streaming.repeats import deduplicate_stream
from starmart.streaming.sinks import (
    BatchPartitionSink,
    ParquetAppendSink,
    OverwriteSink,
)
from starmart.streaming.sources import stream_extract
from starmart.streaming.visits import VisitsSink


def _read_session_stream(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sessions(stream_extract(spark, folder, SESSIONS))


def _read_subscription_stream(spark: SparkSession, folder: str) -> DataFrame:
    return clean_subscriptions(stream_extract(spark, folder, SUBSCRIPTIONS))


def stream_fact_play_session(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append incoming sessions to the session fact table with exactly-once semantics."""
    extracts = Extracts.from_parquet(spark, folder)
    channels = dim_channel(extracts.cleaned(CHANNELS))
    statuses = dim_status(extracts.cleaned(STATUSES))
    fact = fact_play_session(_read_session_stream(spark, folder), channels, statuses)
    return ParquetAppendSink(
        fact, output or new_staging_path(spark, "live-session-fact")
    ).catch_up()


def stream_session_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append each distinct session version once, in the micro-batch where it first appears."""
    session_stream = clean_extract(SESSIONS, stream_extract(spark, folder, SESSIONS))
    versions = deduplicate_stream(session_stream.select(*SESSION_CONTENT_COLUMNS))
    return BatchPartitionSink(
        versions, output or new_staging_path(spark, "session-versions")
    ).catch_up()


def stream_sessions_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update session counts by month and channel; late rows count toward their start month."""
    channels = Extracts.from_parquet(spark, folder).cleaned(CHANNELS)
    session_stream = clean_session_dates(stream_extract(spark, folder, SESSIONS))
    report = sessions.monthly_channel_sessions(session_stream, channels)
    return OverwriteSink(
        report, output or new_staging_path(spark, "live-sessions")
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the two session quality checks (95% threshold) for each arrival date."""
    channels = Extracts.from_parquet(spark, folder).cleaned(CHANNELS)
    report = sessions.daily_quality_checks(
        _read_session_stream(spark, folder), channels
    )
    return OverwriteSink(
        report, output or new_staging_path(spark, "live-quality")
    ).catch_up()


def stream_hourly_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the load per one-hour sliding window; rows over a day late go to `set_aside`."""
    output = output or new_staging_path(spark, "live-load")
    return HourlyLoadSink(stream_extract(spark, folder, SESSIONS), output).catch_up()


def stream_play_visits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each player's visits; a visit ends after 30 minutes of inactivity."""
    output = output or new_staging_path(spark, "visits")
    return VisitsSink(_read_session_stream(spark, folder), output).catch_up()


def stream_monthly_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the revenue proxy by month and plan type, counting each period once."""
    extracts = Extracts.from_parquet(spark, folder)
    output = output or new_staging_path(spark, "live-revenue")
    return subscriptions.RevenueSink(
        _read_subscription_stream(spark, folder),
        extracts.cleaned(PLANS),
        extracts.cleaned(FREQUENCIES),
        output,
    ).catch_up()


def stream_signup_conversions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append subscriptions that start within a week of registration, in any arrival order."""
    registrations = clean_extract(
        REGISTRATIONS, stream_extract(spark, folder, REGISTRATIONS)
    )
    subscription_stream = _read_subscription_stream(spark, folder)
    output = output or new_staging_path(spark, "conversions")
    return subscriptions.ConversionsSink(
        registrations, subscription_stream, output
    ).catch_up()
