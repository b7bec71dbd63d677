"""Test that an incremental refresh matches a full rebuild from the latest record versions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.cli import main
from starmart.plans.incremental import queries, warehouse
from starmart.plans.incremental.warehouse import IncrementalWarehouse
from starmart.plans.warehouse.build import build_warehouse
from starmart.plans.warehouse.receipts import control_totals
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import CHANNELS, EXTRACT_SCHEMAS, SESSIONS, SUBSCRIPTIONS
from tests.support.compare import assert_same_rows, rows, sorted_rows
from tests.support.frames import make_extracts


def test_final_refresh_matches_full_rebuild_from_latest_records(spark, odd, tmp_path):
    extracts = Extracts.from_parquet(spark, odd)
    sessions = queries.fact_play_session_upsert(spark, odd, cutoffs=[])
    periods = queries.fact_subscription_upsert(spark, odd, cutoffs=[])
    latest_tables = {name: extracts.raw(name) for name in EXTRACT_SCHEMAS} | {
        SESSIONS: sessions.withColumnRenamed("play_session_key", "play_session_id"),
        SUBSCRIPTIONS: periods.withColumnRenamed(
            "user_registration_key", "user_registration_id"
        ),
    }
    rebuilt = build_warehouse(
        Extracts.from_tables(spark, latest_tables), str(tmp_path)
    ).outputs
    expected = control_totals(
        spark, rebuilt | {"dim_user": queries.dim_user_upsert(spark, odd)}
    )

    refreshed = queries.warehouse_refresh(spark, odd).filter(F.col("delivery") == 3)
    assert_same_rows(sorted_rows(refreshed.drop("delivery")), sorted_rows(expected))


def make_session_extracts(spark, *sessions: tuple) -> Extracts:
    columns = ("play_session_id", "start_datetime", "channel_code", "received_at")
    channels = [
        {"play_session_channel_code": code, "english_description": code}
        for code in "AB"
    ]
    records = {
        SESSIONS: [dict(zip(columns, row)) for row in sessions],
        CHANNELS: channels,
    }
    return make_extracts(
        spark, **{name: records.get(name, []) for name in EXTRACT_SCHEMAS}
    )


def test_correction_is_applied_atomically_despite_interruption(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def read_snapshot() -> tuple:
        outputs = IncrementalWarehouse(spark, str(tmp_path)).read().outputs
        return (
            rows(outputs["dim_date"].select("date_key")),
            rows(outputs["fact_play_session"].select("channel_key")),
            rows(outputs["sessions_by_channel_2024"]),
        )

    sent_at = datetime(2024, 6, 1)
    updated_at = datetime(2024, 6, 2)
    first = make_session_extracts(
        spark, (1, "2024-01-05", "A", sent_at), (None, "2024-02-02", "A", sent_at)
    )
    second = make_session_extracts(spark, (1, "2024-05-01", "B", updated_at))
    store = IncrementalWarehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="delivery 1"):
        store.refresh(second, 2)

    store.refresh(first, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "publish_csv", interrupt)
        store.refresh(second, 2)
    assert read_snapshot() == ([(20240105,)], [(1,)], [("A", 1)])

    store.refresh(second, 2)
    files = set(tmp_path.rglob("*"))
    store.refresh(first, 1)
    assert (
        read_snapshot() == ([(20240501,)], [(2,)], [("B", 1)])
        and set(tmp_path.rglob("*")) == files
    )
    assert spark.read.parquet(f"{tmp_path}/fact_play_session/quarantine").count() == 1


def test_control_totals_match_session_fact_without_rescanning_it(spark, tmp_path):
    sent_at = datetime(2024, 6, 1)
    updated_at = datetime(2024, 6, 2)
    first = (
        (1, "2024-01-05", "A", sent_at),
        (2, None, "B", sent_at),
        (3, "2024-01-05", None, sent_at),
    )
    second = (
        (1, None, "B", updated_at),
        (4, "soon", "X", updated_at),
        (None, None, "A", updated_at),
    )
    store = IncrementalWarehouse(spark, str(tmp_path))
    store.refresh(make_session_extracts(spark, *first), 1)
    store.refresh(make_session_extracts(spark, *second, *second), 2)

    for delivery, expected in ((1, (3, 3)), (2, (4, 4))):
        snapshot = store.read(delivery)
        fact = {"fact_play_session": snapshot.tables["fact_play_session"]}
        totals = control_totals(spark, fact, snapshot.tally)
        assert rows(totals) == rows(control_totals(spark, fact)) == [(*fact, *expected)]
        assert not any("/fact_play_session/" in path for path in totals.inputFiles())


def test_cli_refresh_applies_delivery(spark, empty, tmp_path, capsys):
    main(["refresh", empty, str(tmp_path), "1", "--format", "parquet"])
    assert "dim_date not empty" in capsys.readouterr().out
    assert IncrementalWarehouse(spark, str(tmp_path)).last_delivery() == 1
