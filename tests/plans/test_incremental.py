"""Incremental loads converge however batches are split, ordered, replayed or interrupted."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart.plain_sql import plain_sql
from starmart.plans.incremental import backfill, queries
from starmart.plans.incremental.facts import SessionFact, SubscriptionFact
from starmart.plans.incremental.users import UserDimension
from starmart.runtime import filesystem
from starmart.sources.extracts import Extracts, clean_extract
from starmart.sources.layouts import ACCOUNTS, REGISTRATIONS, SESSIONS, SUBSCRIPTIONS
from tests.support.compare import assert_same_table, sorted_rows
from tests.support.frames import make_landing_df
from tests.support.landing import run_sql, select


@pytest.mark.parametrize(
    ("kind", "extract", "query"),
    [
        (SessionFact, SESSIONS, queries.fact_play_session_upsert),
        (SubscriptionFact, SUBSCRIPTIONS, queries.fact_subscription_upsert),
    ],
)
def test_fact_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd, tmp_path, kind, extract, query
):
    raw_df = Extracts.from_parquet(spark, odd).raw(extract)
    fact = kind(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1):
        fact.apply(raw_df.filter(F.pmod(F.hash("*"), 3) == batch_id), batch_id)
    expected = run_sql(odd, plain_sql(query))
    assert_same_table(fact.read().select(*expected.column_names), expected)


def test_null_key_rows_are_quarantined_once_with_raw_values(spark, tmp_path):
    base_record = {"user_registration_id": 1, "plan_id": 1}
    start_dates = ["2024-01-01", "next week"]
    batch_df = make_landing_df(
        spark,
        SUBSCRIPTIONS,
        [base_record | {"start_date": start} for start in start_dates],
    )
    fact = SubscriptionFact(spark, str(tmp_path))
    for _ in range(2):
        fact.apply(batch_df, 1)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted_rows(quarantine_df.select("start_date", "delivery")) == [
        ("next week", 1)
    ]
    assert fact.read().count() == 1


def test_merge_deduplicates_by_key_and_quarantines_all_null_key_rows(spark, tmp_path):
    def make_batch(*sessions: tuple):
        columns = ("play_session_id", "total_score", "start_datetime")
        return make_landing_df(
            spark, SESSIONS, [dict(zip(columns, row)) for row in sessions]
        )

    fact = SessionFact(
        spark, str(tmp_path), lambda df: df.withColumn("neg", -df.total_score)
    )
    fact.apply(make_batch((1, 5), (2, 5), (4, None)), 1)
    initial_columns = fact.read().columns
    updates_df = make_batch(
        (1, 6), (1, 7), (1, 7), (2, 4), (3, 1), (3, 2), *[(None, 9, "soon")] * 2, ()
    )
    fact.apply(updates_df.withColumn("device.name", F.lit("pad")), 2)
    fact.apply(make_batch(), 3)

    assert fact.read().columns == [*initial_columns, "device.name"]
    assert sorted_rows(
        fact.read().select("play_session_key", "neg", "`device.name`")
    ) == [
        (1, -7, "pad"),
        (2, -5, None),
        (3, -2, "pad"),
        (4, None, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        quarantine_df.count() == 3
        and quarantine_df.filter("start_datetime = 'soon'").count() == 2
    )


def test_correction_can_move_session_to_another_month(spark, tmp_path):
    fact = SessionFact(spark, str(tmp_path))
    for day, start in enumerate(["1970-01-01", None, "2024-05-01"], start=1):
        row = {
            "play_session_id": 1,
            "start_datetime": start,
            "received_at": datetime(2024, 6, day),
        }
        fact.apply(make_landing_df(spark, SESSIONS, [row]), day)
    assert sorted_rows(fact.read().select("start_datetime")) == [
        (datetime(2024, 5, 1),)
    ]


def test_user_keys_are_stable_across_early_profiles_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    def apply_batch(
        batch_id: int, user_ids: list[int], usernames: dict[int, str]
    ) -> None:
        metadata = {"received_at": datetime(2024, batch_id, 1)}
        accounts_df = make_landing_df(
            spark, ACCOUNTS, [{"user_id": user_id} for user_id in user_ids]
        )
        records = [
            {"user_id": user_id, "username": name} | metadata
            for user_id, name in usernames.items()
        ]
        registrations_df = clean_extract(
            REGISTRATIONS, make_landing_df(spark, REGISTRATIONS, records)
        )
        UserDimension(spark, str(tmp_path)).apply(
            accounts_df, registrations_df, batch_id
        )

    def raise_interrupted(*_):
        raise InterruptedError

    first_batch = (1, [30, None, 10, 30], {10: "before", 20: "early", 99: "no account"})
    second_batch = (2, [10, 20, 5], {10: "after"})
    apply_batch(*first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_text", raise_interrupted)
        apply_batch(*second_batch)
    for batch in (second_batch, second_batch, first_batch):
        apply_batch(*batch)
    dim_user_df = UserDimension(spark, str(tmp_path)).read()
    assert [row[:4] for row in sorted_rows(dim_user_df)] == [
        (1, 30, 1, None),
        (2, 10, 1, "after"),
        (3, 20, 2, "early"),
        (4, 5, 2, None),
    ]


def test_backfill_is_idempotent_and_preserves_existing_files(spark, odd, tmp_path):
    def get_file_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    sessions_df = Extracts.from_parquet(spark, odd).cleaned(SESSIONS)
    is_late = F.col("received_at") >= F.lit(date(2025, 1, 1))
    backfill.write_session_batch(sessions_df.filter(~is_late), str(tmp_path), 1)
    mtimes_before = get_file_mtimes()
    for _ in range(2):
        result_df = backfill.write_session_batch(
            sessions_df.filter(is_late), str(tmp_path), 2
        )
    assert mtimes_before.items() < get_file_mtimes().items()
    assert_same_table(result_df.select(*sessions_df.columns), sessions_df)
    late_months = select(
        odd, "SELECT DISTINCT month FROM sessions WHERE received_at >= '2025-01-01'"
    )
    assert len(list(tmp_path.glob("month=*/delivery=2"))) == len(late_months)


@pytest.mark.parametrize(
    "query",
    [
        queries.fact_play_session_upsert,
        queries.fact_subscription_upsert,
        queries.dim_user_upsert,
    ],
)
def test_replayed_batches_do_not_rewrite_data_files(spark, odd, tmp_path, query):
    data_files = []
    for _ in range(2):
        query(spark, odd, str(tmp_path), cutoffs=[queries.YEAR_END_CUTOFF])
        data_files.append(set(tmp_path.rglob("data/**/*.parquet")))
    assert data_files[0] and data_files[0] == data_files[1]
