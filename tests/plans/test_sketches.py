"""Test that sketch estimates stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from starmart.plans.sketches import estimates, queries
from tests.support.compare import rows
from tests.support.landing import select


@pytest.fixture(params=["large_sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(records) -> dict:
    indexed = {row[:2]: row[2:] for row in records}
    assert len(indexed) == len(records)
    return indexed


def test_active_users(spark, folder, tmp_path):
    exact = index_by_first_two_columns(
        select(
            folder,
            """SELECT grain, left(day::TEXT, width), count(DISTINCT user_id)
               FROM sessions, (VALUES ('day', 10), ('month', 7), ('year', 4)) grains(grain, width)
               WHERE day IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""",
        )
    )
    approx = index_by_first_two_columns(
        rows(queries.approx_active_users(spark, folder, str(tmp_path)))
    )
    assert approx.keys() == exact.keys()
    for period, user_count in exact.items():
        assert approx[period] == pytest.approx(user_count, rel=0.05, abs=2)
    sketches_df = spark.read.parquet(f"{tmp_path}/daily_players")
    assert (
        index_by_first_two_columns(rows(estimates.estimate_active_users(sketches_df)))
        == approx
    )


def test_duration_quantiles(spark, folder):
    exact = index_by_first_two_columns(
        select(
            folder,
            """SELECT month, channel_name, list(played ORDER BY played)
               FROM named_sessions WHERE played IS NOT NULL GROUP BY ALL""",
        )
    )
    approx = index_by_first_two_columns(
        rows(queries.approx_duration_quantiles(spark, folder))
    )
    assert approx.keys() == exact.keys()
    for group, (durations,) in exact.items():
        count, *quantiles = approx[group]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for level, value in zip(estimates.QUANTILES.values(), quantiles, strict=True):
            lower_bound = durations[max(math.floor((level - 0.005) * count), 1) - 1]
            upper_bound = durations[min(math.ceil((level + 0.005) * count), count) - 1]
            assert lower_bound - 1e-9 <= value <= upper_bound + 1e-9


def test_frequent_values(spark, folder):
    exact = index_by_first_two_columns(
        select(
            folder,
            """SELECT name, value, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT FROM (
                   SELECT 'user_account.ip_address' AS name, ip_address AS value FROM accounts
                   UNION ALL SELECT 'user_play_session.user_id', user_id FROM user_play_session
                   UNION ALL SELECT 'user_plan.plan_id', plan_id FROM user_plan
                   UNION ALL SELECT 'user_plan.user_registration_id', user_registration_id
                   FROM user_plan)
               WHERE value IS NOT NULL GROUP BY 1, 2""",
        )
    )
    approx = index_by_first_two_columns(
        rows(queries.approx_frequent_values(spark, folder))
    )
    assert {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    } <= approx.keys()
    for key, (estimate, total) in approx.items():
        count, exact_total = exact[key]
        assert total == exact_total
        assert count >= 0.001 * total >= abs(estimate - count)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value = F.when(id_col % 500 == 0, -1).when(id_col % 1001 == 1, -2).otherwise(id_col)
    values_df = spark.range(0, 1_000_000, numPartitions=5).select(value)
    assert rows(estimates.estimate_frequent_values({"ids": values_df})) == [
        ("ids", "-1", pytest.approx(2000, abs=300), 1_000_000)
    ]


def test_channel_overlap(spark, folder):
    channel_rows = select(
        folder,
        """SELECT channel_name, list(DISTINCT user_id) FROM named_sessions
           WHERE channel_name IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""",
    )
    players = {channel: set(user_ids) for channel, user_ids in channel_rows}
    approx = index_by_first_two_columns(
        rows(queries.approx_channel_overlap(spark, folder))
    )
    assert approx.keys() == {(a, b) for a in players for b in players if a < b}
    for (a, b), (union_size, intersection_size) in approx.items():
        exact = len(players[a] | players[b]), len(players[a] & players[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert 0 <= intersection_size <= union_size
