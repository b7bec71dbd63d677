"""Tests that streams match batch results across micro-batch boundaries, arrival orders and restarts."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from starmart.catalog import QUERIES
from starmart.sources.extracts import clean_sessions
from starmart.sources.layouts import REGISTRATIONS, SESSIONS, SUBSCRIPTIONS
from starmart.sources.stored_table import VersionedTable
from starmart.streaming import queries
from starmart.streaming.sources import stream_extract
from starmart.streaming.visits import VisitsSink
from tests.support.compare import assert_same_table, sorted_rows
from tests.support.frames import settings
from tests.support.landing import select, write_landing
from tests.support.odd_rows import generate_edge_case_extracts

STREAMED_EXTRACTS = (SESSIONS, REGISTRATIONS, SUBSCRIPTIONS)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(output_dir) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_deduplicates_replayed_sessions(spark, tmp_path):
    sessions = {SESSIONS: generate_edge_case_extracts(seed=3)[SESSIONS]}
    results = []
    for part in ("first", "again"):
        folder = write_landing(tmp_path / "in", sessions, part)
        results.append(
            sorted_rows(queries.stream_session_dedup(spark, folder, f"{tmp_path}/out"))
        )
    assert results[0] == results[1]


def test_every_session_is_counted_in_four_windows_or_quarantined(spark, odd, tmp_path):
    windows = queries.stream_hourly_load(spark, odd, str(tmp_path))
    quarantined_count = spark.read.parquet(f"{tmp_path}/set_aside").count()
    windowed_count = (
        sum(session_count for _, session_count, _ in sorted_rows(windows)) / 4
    )
    assert [(windowed_count + quarantined_count,)] == select(
        odd, "SELECT count(*) FROM sessions"
    )


def test_late_session_merges_visits_across_month_boundary_in_running_stream(
    spark, tmp_path
):
    def land_sessions(part: str, *start_times: str) -> str:
        sessions = [{"user_id": 1, "start_datetime": start} for start in start_times]
        write_landing(tmp_path / "draft", {SESSIONS: sessions}, part)
        relative_path = f"{SESSIONS}.parquet/{part}.parquet"
        (tmp_path / "in" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "draft" / relative_path).rename(tmp_path / "in" / relative_path)
        return str(tmp_path / "in")

    folder = land_sessions("early", "2024-01-31 23:30:00", "2024-02-01 00:30:00")
    sessions = clean_sessions(stream_extract(spark, folder, SESSIONS))
    sink = VisitsSink(sessions, f"{tmp_path}/out")
    query = sink.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert sink.read().count() == 2
        land_sessions("late", "2024-02-01 00:00:00")
        query.processAllAvailable()
    finally:
        query.stop()
    expected_visit = (1, datetime(2024, 1, 31, 23, 30), datetime(2024, 2, 1, 0, 30), 3)
    assert sorted_rows(sink.read()) == [expected_visit]


def test_visits_batch_skips_unaffected_month_partitions(spark, tmp_path):
    def ingest_sessions(part: str, *start_times: str) -> None:
        sessions = [{"user_id": 1, "start_datetime": start} for start in start_times]
        folder = write_landing(tmp_path / "in", {SESSIONS: sessions}, part)
        queries.stream_play_visits(spark, folder, f"{tmp_path}/out")

    ingest_sessions("first", "2024-01-15", "2024-03-15", "2024-05-15")
    (march_file,) = tmp_path.glob("out/table/data/*/part=2024-03/*.parquet")
    original_bytes = march_file.read_bytes()
    march_file.write_text(
        "deliberately unreadable, so that opening it would fail the batch"
    )
    ingest_sessions("second", "2024-01-15 00:10:00", "2024-05-15 00:30:00")
    march_file.write_bytes(original_bytes)
    visits = VersionedTable(spark, f"{tmp_path}/out/table").read()
    assert [row[-1] for row in sorted_rows(visits)] == [2, 1, 2]


def test_streaming_fact_accepts_same_column_aliases_as_batch(spark, tmp_path):
    folder = write_landing(tmp_path, generate_edge_case_extracts(seed=4))
    path = tmp_path / f"{SESSIONS}.parquet" / "part-0.parquet"
    aliases = {"status_code": "play_session_status_code", "user_id": "User Id"}
    pq.write_table(pq.read_table(path).rename_columns(aliases), path)
    streamed_df = queries.stream_fact_play_session(spark, folder)
    assert_same_table(streamed_df, QUERIES["fact_play_session"](spark, folder))
    assert not streamed_df.dropna(subset="status_key").isEmpty()
