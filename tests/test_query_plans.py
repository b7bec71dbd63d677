"""Tests for query plan properties that only matter at scale: pushdown, scans, shuffles and skew."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.catalog import QUERIES
from starmart.operators import skew
from starmart.operators.joins import left_enrich, semi_join_on_key
from starmart.plans.conformed import with_owners, with_payment_methods
from starmart.plans.incremental.facts import SessionFact, SubscriptionFact
from starmart.plans.intake.screening import flag_user_found
from starmart.plans.warehouse.build import build_warehouse
from starmart.plans.warehouse.receipts import control_totals
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import CHANNELS, PLANS, SESSIONS, STATUSES, SUBSCRIPTIONS
from starmart.streaming.load import hourly_load
from tests.support.compare import sorted_rows
from tests.support.frames import settings
from tests.support.plans import LARGE_DATA_CONF, get_physical_plan, find_scans

ID_COLUMNS = ("user_id", "user_registration_id", "payment_detail_id")


@pytest.mark.parametrize(
    ("name", "extract", "start", "other"),
    [
        ("monthly_sessions", SESSIONS, "start_datetime", "play_session_id"),
        ("monthly_revenue", SUBSCRIPTIONS, "start_date", "plan_id"),
    ],
)
def test_yearly_report_pushes_down_year_and_prunes_columns(
    spark, odd, name, extract, start, other
):
    (scan,) = find_scans(QUERIES[name](spark, odd), extract)
    assert f"GreaterThanOrEqual({start},2024-01-01)" in scan
    assert f"ReadSchema: struct<{other}:bigint,{start}:string>" in scan


@pytest.fixture
def computed(spark, monkeypatch):
    """Capture every DataFrame that a query materializes by checkpointing or writing files."""
    dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    return dfs


def test_insights_pushes_down_year_filter_to_every_large_scan(spark, odd, computed):
    QUERIES["insights"](spark, odd)
    for extract, start in ((SESSIONS, "start_datetime"), (SUBSCRIPTIONS, "start_date")):
        scans = [scan for df in computed for scan in find_scans(df, extract)]
        assert scans and all(
            f"GreaterThanOrEqual({start},2024-01-01)" in scan for scan in scans
        )


@pytest.mark.parametrize("name", ["quality_report", "run_summary"])
def test_quality_checks_scan_sessions_once_and_skip_user_dimension(
    spark, odd, computed, name
):
    computed.append(QUERIES[name](spark, odd))
    unexecuted_dfs = [df.select("*") for df in computed]
    assert sum(len(find_scans(df, SESSIONS)) for df in unexecuted_dfs) == 1
    assert not any(
        "rangepartitioning(line_no" in get_physical_plan(df) for df in unexecuted_dfs
    )


def count_scans(dfs, name: str) -> int:
    return sum(len(find_scans(df.select("*"), name)) for df in dfs)


def test_build_scans_session_fact_once_to_aggregate_and_once_to_copy(
    spark, odd, computed, tmp_path
):
    build_warehouse(Extracts.from_parquet(spark, odd), str(tmp_path))
    assert count_scans(computed, "fact_play_session") == 2


def test_build_computes_each_table_and_total_once(
    spark, odd, computed, tmp_path, monkeypatch
):
    checked_dfs, df_class = [], type(spark.range(0))
    is_empty = df_class.isEmpty
    monkeypatch.setattr(
        df_class, "isEmpty", lambda df: checked_dfs.append(df) or is_empty(df)
    )
    result = build_warehouse(Extracts.from_parquet(spark, odd), str(tmp_path))
    assert [count_scans(computed, name) for name in (CHANNELS, STATUSES, PLANS)] == [
        1,
        1,
        1,
    ]
    fact_dfs = [
        df
        for df in checked_dfs
        if find_scans(df, SESSIONS) or find_scans(df, SUBSCRIPTIONS)
    ]
    assert fact_dfs and not any("Join" in get_physical_plan(df) for df in fact_dfs)

    totals_df = control_totals(spark, result.outputs, result.tally)
    assert not find_scans(totals_df, "fact_play_session")
    assert sorted_rows(totals_df) == sorted_rows(control_totals(spark, result.outputs))


@pytest.mark.parametrize(
    ("kind", "extract"), [(SessionFact, SESSIONS), (SubscriptionFact, SUBSCRIPTIONS)]
)
def test_merge_scans_incoming_batch_once(spark, odd, computed, tmp_path, kind, extract):
    fact = kind(spark, str(tmp_path))
    batch_df = Extracts.from_parquet(spark, odd).raw(extract)
    fact.apply(batch_df.limit(5), 1)
    computed.clear()
    fact.apply(batch_df, 2)
    assert count_scans(computed, extract) == 1


@pytest.mark.parametrize(
    "name", ["fact_play_session", "fact_subscription", "fact_payments"]
)
def test_facts_are_built_without_a_shuffle(spark, odd, name):
    with settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            r"\bExchange", get_physical_plan(QUERIES[name](spark, odd))
        )


@pytest.mark.parametrize(
    ("name", "time_columns"),
    [
        ("monthly_sessions", 1),
        ("rolling_active_users", 1),
        ("arrival_delay_profile", 1),
        ("session_cube", 2),
        ("peak_concurrent_sessions", 2),
        ("approx_duration_quantiles", 2),
    ],
)
def test_each_timestamp_column_is_parsed_once(spark, odd, name, time_columns):
    plan = get_physical_plan(QUERIES[name](spark, odd))
    assert len(re.findall("RLIKE|regexp_extract", plan)) == time_columns


def test_streaming_load_parses_each_timestamp_column_once(spark, odd):
    plan = get_physical_plan(hourly_load(Extracts.from_parquet(spark, odd).sessions()))
    assert plan.count("regexp_extract") == 2


def test_user_history_shuffles_non_skewed_users_once(spark, odd):
    assert (
        get_physical_plan(QUERIES["dim_user_history"](spark, odd)).count("Exchange")
        == 1
    )


def test_cube_does_not_group_by_user_at_each_level(spark, odd):
    plan = get_physical_plan(QUERIES["session_cube"](spark, odd))
    by_level = [
        keys
        for keys in re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
        if "level" in keys
    ]
    assert by_level and not any("user_id" in keys for keys in by_level)


def test_leaderboard_applies_top_n_limit_before_shuffle(spark, odd):
    plan = get_physical_plan(QUERIES["monthly_leaderboard"](spark, odd))
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.fixture(scope="module")
def lines(spark):
    """Return a lookup table with one row per ID and every column the lookup joins need."""
    columns = (*ID_COLUMNS, "line_no", "payment_method_code")
    return spark.range(30_000).select(*(F.col("id").alias(name) for name in columns))


@pytest.mark.parametrize(
    ("key", "lookup"),
    [
        ("user_registration_id", with_owners),
        (
            "payment_detail_id",
            lambda *dfs: with_payment_methods(*dfs, "payment_method_code"),
        ),
        ("user_id", lambda *dfs: semi_join_on_key(*dfs, "user_id")),
    ],
)
def test_lookup_uses_skew_join_for_hot_key(spark, lines, key, lookup):
    hot_key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        hot_key.alias(key), F.xxhash64("id")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup(skewed_df, lines)
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)


def test_unmatchable_null_join_keys_do_not_skew_partitions(spark, lines):
    user_id = F.when(F.col("id") % 3 != 0, F.col("id")).alias("user_id")
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        input_df = spark.range(60_000, numPartitions=16).select(user_id)
        joined_df = left_enrich(input_df, lines, "user_id", nulls_match=False)
        result = (
            joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    assert (len(result), result.line_no.count()) == (60_000, 20_000)
    assert result.task.value_counts().max() < 60_000 / 8


def test_user_check_distributes_hot_key_when_many_users_are_unknown(
    spark, lines, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    user_id = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("user_id")
    with settings(spark, LARGE_DATA_CONF):
        flagged_df = flag_user_found(
            spark.range(60_000, numPartitions=16).select(user_id), lines
        )
        result = (
            flagged_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    assert result.user_found.sum() == 40_000
    assert result.task.value_counts().max() < 60_000 / 5


def test_user_check_avoids_shuffle_when_few_users_are_unknown(spark, lines):
    flagged_df = flag_user_found(spark.range(30_010).toDF("user_id"), lines)
    assert not re.search(r"\bExchange", get_physical_plan(flagged_df))
    assert flagged_df.where(~F.col("user_found")).count() == 10
