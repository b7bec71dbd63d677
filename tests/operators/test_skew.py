import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators.skew import apply_per_key, salted_lookup, tiled_left_join
from tests.support.compare import sort_nulls_first, rows, sorted_rows
from tests.support.frames import make_df, settings
from tests.support.plans import LARGE_DATA_CONF


@pytest.mark.parametrize(
    ("tile_rows", "partitions"), [(1, 2), (1, 40), (4, 8), (1000, 8)]
)
def test_tiled_join_matches_nested_loop_join(spark, tile_rows, partitions):
    rng = random.Random(tile_rows)
    left = [
        (row_id, rng.choice([None, 1, 1, 1, 2, row_id])) for row_id in range(10, 70)
    ] + [(1, 3)]
    right = [(row_id, rng.choice([None, 1, 3, 3, row_id])) for row_id in range(10, 70)]
    expected = [
        (left_id, key, match)
        for left_id, key in left
        for match in [right_id for right_id, right_key in right if right_key == key]
        or [None]
    ]
    input_dfs = make_df(spark, "a int, key int", left), make_df(
        spark, "b int, key int", right
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        joined_df = tiled_left_join(*input_dfs, "key", ("a", "b"), tile_rows)
        assert sorted_rows(joined_df) == sort_nulls_first(expected)


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(3, 4000), (4000, 3), (300, 300)]
)
def test_tiled_join_spreads_hot_key_across_partitions(spark, left_rows, right_rows):
    left_df = spark.range(left_rows).select(
        F.col("id").alias("a"), F.lit(1).alias("key")
    )
    right_df = spark.range(right_rows).select(
        F.col("id").alias("b"), F.lit(1).alias("key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = tiled_left_join(left_df, right_df, "key", ("a", "b"), tile_rows=50)
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == left_rows * right_rows
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_salted_lookup_matches_dict_lookup(spark, how, hot_rows):
    rng = random.Random(0)
    keys = [rng.choice([None, 1, 99, rng.randrange(20)]) for _ in range(200)]
    labels = {key: f"label {key}" for key in range(10)}
    expected = [
        (key, labels.get(key)) for key in keys if how == "left" or key in labels
    ]
    lookup_df = make_df(
        spark, "key int, label string", [*labels.items(), (None, "never found")]
    )
    result_df = salted_lookup(
        make_df(spark, "key int", zip(keys)), lookup_df, "key", how, hot_rows
    )
    assert sorted_rows(result_df) == sort_nulls_first(expected)


@pytest.mark.parametrize("copied_key", [7, None])
def test_salted_lookup_spreads_duplicate_rows_across_partitions(spark, copied_key):
    skewed_key = F.when(F.col("id") % 3 == 0, copied_key).otherwise(F.col("id"))
    skewed_df = spark.range(30_000, numPartitions=16).select(skewed_key.alias("key"))
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}):
        result_df = salted_lookup(
            skewed_df, spark.range(99).withColumn("key", F.col("id")), "key"
        )
        partition_ids = [
            partition_id
            for *_, partition_id in rows(
                result_df.withColumn("task", F.spark_partition_id())
            )
        ]
    assert len(partition_ids) == 30_000
    assert max(Counter(partition_ids).values()) < 30_000 / 8


@pytest.mark.parametrize("hot_rows", [0, 30, 1000])
def test_apply_per_key_result_is_independent_of_hot_key_threshold(spark, hot_rows):
    def get_max_daily_count(df):
        return df.groupBy("key", "day").count().groupBy("key").max("count")

    rng = random.Random(0)
    data = [
        (rng.choice([None, 1, rng.randrange(40)]), rng.randrange(5)) for _ in range(300)
    ]
    input_df = make_df(spark, "key int, day int", data)
    result_df = apply_per_key(input_df, "key", get_max_daily_count, hot_rows)
    assert sorted_rows(result_df) == sorted_rows(get_max_daily_count(input_df))
