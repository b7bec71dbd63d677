import random

import pytest

from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.versions import deduplicate_keep_first, get_latest_versions
from tests.support.compare import sorted_rows
from tests.support.frames import make_df, settings
from tests.support.plans import get_physical_plan


@pytest.mark.parametrize("small", [True, False])
def test_surrogate_keys_follow_first_occurrence_order(spark, small):
    df = make_df(
        spark, "line_no int, code string", [(9, "M"), (1, "Z"), (5, "Z"), (2, "A")]
    )
    keyed_df = assign_surrogate_keys(
        deduplicate_keep_first(df, ["code"]), "key", ["line_no"], small=small
    )
    assert sorted_rows(keyed_df.drop("line_no")) == [(1, "Z"), (2, "A"), (3, "M")]
    assert keyed_df.dtypes[0] == ("key", "bigint")


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_surrogate_keys_are_consecutive_regardless_of_partitioning(spark, ranges):
    rng = random.Random(0)
    data = [
        (rng.choice([None, 5, 5, rng.randrange(99)]), row_id) for row_id in range(2000)
    ]
    expected = sorted(data, key=lambda row: (row[0] is None, row))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(ranges),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        df = make_df(spark, "a int, b int", data).repartition(5)
        keyed_df = assign_surrogate_keys(df, "key", ["a", "b"])
        assert sorted_rows(keyed_df) == [
            (key, *row) for key, row in enumerate(expected, start=1)
        ]


def test_row_count_scan_is_pruned_when_key_is_not_selected(spark):
    keyed_df = assign_surrogate_keys(
        make_df(spark, "a int", [(7,), (None,), (3,)]), "key", ["a"]
    )
    assert get_physical_plan(keyed_df.select("a")).count("FileScan") == 1
    assert keyed_df.count() == 3 and sorted_rows(keyed_df) == [
        (1, 3),
        (2, 7),
        (3, None),
    ]


def test_get_latest_versions_keeps_whole_row_and_ranks_nulls_lowest(spark):
    versions = [
        (1, 1, 9, "early"),
        (1, 2, None, "open"),
        (1, 2, 0, None),
        (2, None, None, "only"),
    ]
    df = make_df(spark, "id int, received int, closed int, note string", versions)
    latest_df = get_latest_versions(df, ["id"], ["received", "closed"])
    assert sorted_rows(latest_df) == [(1, 2, 0, None), (2, None, None, "only")]
