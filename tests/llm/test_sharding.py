import re
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.llm.prefix_sums import running_totals
from starmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import sort_nulls_first, rows, sorted_rows
from tests.support.frames import make_df
from tests.support.plans import get_physical_plan


def test_running_totals_follow_sort_keys_with_nulls_and_ties(spark):
    data = [([None, "", 'é"', "b"][n % 4], n % 7, n % 5 or None) for n in range(500)]
    df = make_df(spark, "name string, rank int, weight int", data)
    totals_df = running_totals(df, [F.col("name"), F.col("rank")], F.col("weight"))
    actual = sorted_rows(
        totals_df["rows_before", "weight", "weight_before", "row.name", "row.rank"]
    )
    row_indices, weights, prefix_sums, *_ = zip(*actual)
    assert row_indices == tuple(range(500)) and prefix_sums == tuple(
        accumulate(weights[:-1], initial=0)
    )
    assert [row[3:] for row in actual] == sort_nulls_first(row[:2] for row in data)


def test_duplicate_rows_are_distributed_across_shards_and_partitions(spark):
    skewed_id = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id")
    sharded_df = assign_shards(
        spark.range(24_000).select(skewed_id, F.lit("same").alias("text")), 12
    )
    shard_stats_df = sharded_df.groupBy("shard").agg(
        F.count_distinct("slot"), F.max("slot")
    )
    assert sorted_rows(shard_stats_df) == [(shard, 2000, 1999) for shard in range(12)]
    assert (
        max(
            size for _, size in rows(sharded_df.groupBy(F.spark_partition_id()).count())
        )
        < 5000
    )
    assert not re.search("SinglePartition|Python|Arrow", get_physical_plan(sharded_df))


def test_written_shards_round_trip_in_order(spark, tmp_path):
    texts = [generate_prose(n, n % 50) or None for n in range(600)]
    sharded_df = assign_shards(
        with_clashing_columns(documents(spark, texts)).repartition(5), 3
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert preserves_clashing_columns(sharded_df)

    shard_files = [
        sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")) for shard in range(3)
    ]
    shard_rows = [
        [row for file in files for row in pq.read_table(file).to_pylist()]
        for files in shard_files
    ]
    assert [row["text"] for shard in shard_rows for row in shard] == texts
    sizes = [[row["size"] for row in shard] for shard in shard_rows]
    assert max(map(sum, sizes)) - min(map(sum, sizes)) <= 2 * max(map(max, sizes))


def test_document_larger_than_shard_is_not_split(spark):
    sharded_df = assign_shards(documents(spark, ["a", "é" * 500, None]), 4)
    actual = sorted_rows(sharded_df["doc_id", "size", "shard", "slot"])
    assert actual == [(0, 9, 0, 0), (1, 1008, 2, 0), (2, 8, 3, 0)]
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(sharded_df, 0)
