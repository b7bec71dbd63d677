from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starmart.runtime import filesystem, sizing
from starmart.runtime.parallel import map_concurrently, run_concurrently
from starmart.runtime.workspace import (
    RollingStagingTable,
    new_staging_path,
    materialize,
    shared_folder,
    stage_as_table,
)


def test_staging_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_staging_path(spark, "job")
    second = new_staging_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir") + "/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    filesystem.create_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, path, "second")
    assert filesystem.read_text(spark, path) == "première"


def test_overlaps_any_matches_nested_files_but_not_name_prefixes(spark, tmp_path):
    folder = str(tmp_path / "sales 100%")
    spark.range(1).write.parquet(f"{folder}/part")
    files = spark.read.parquet(f"{folder}/part").inputFiles()
    assert filesystem.overlaps_any(spark, folder, files)
    assert filesystem.overlaps_any(spark, f"file://{folder}/", files)
    assert not filesystem.overlaps_any(spark, str(tmp_path / "sales"), files)


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert filesystem.overlaps_any(
        spark, checkpoint_dir, stage_as_table(spark.range(3), "job").inputFiles()
    )
    materialized_df = materialize(spark.range(3))
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_rolling_staging_deletes_previous_table_only_after_successful_write(spark):
    staging = RollingStagingTable()
    source_df = stage_as_table(spark.range(3), "step")
    first_df = staging.stage(source_df, "step")
    with pytest.raises(PySparkException, match="stopped"):
        staging.stage(
            first_df.selectExpr("bigint(raise_error('stopped')) AS id"), "step"
        )
    first_files = first_df.inputFiles()

    second_df = staging.stage(first_df.filter("id > 0"), "step")
    assert first_files and not any(
        filesystem.exists(spark, path) for path in first_files
    )
    assert (source_df.count(), second_df.count()) == (3, 2)


def test_is_small_requires_input_files_below_size_threshold(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path / "code list 100%")
    spark.range(100).write.parquet(folder)
    assert sizing.is_small(spark.read.parquet(folder))
    assert not sizing.is_small(spark.range(1))
    monkeypatch.setattr(sizing, "SMALL_BYTES", 10)
    df = spark.read.parquet(folder)
    assert sizing.broadcast_if_small(df) is df


def test_map_concurrently_preserves_order_and_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = map_concurrently(
            spark, lambda _: context.getLocalProperty("spark.jobGroup.id"), "cab"
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert list(job_groups.items()) == [(item, "nightly") for item in "cab"]


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_is_small_rejects_high_row_count_despite_small_files(spark, tmp_path):
    spark.range(20_000_000).selectExpr("0 AS id").write.parquet(f"{tmp_path}/many")
    spark.range(3).write.parquet(f"{tmp_path}/few")
    large_df, small_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("many", "few")
    )
    assert filesystem.total_bytes(spark, f"{tmp_path}/many") < sizing.SMALL_BYTES
    assert sizing.is_small(small_df) and not sizing.is_small(large_df)
    assert not sizing.is_small(small_df.union(spark.range(10**10)))
    assert not sizing.is_small(small_df.selectExpr("explode(sequence(1, 10000000))"))


@pytest.mark.parametrize("records_sizes", [True, False])
@pytest.mark.parametrize(
    "value",
    ["repeat('x', 2000)", "array_repeat(0, 500)", "array_repeat(repeat('x', 100), 20)"],
)
def test_size_estimate_counts_repeated_values_per_row(
    spark, tmp_path, value, records_sizes
):
    def write_and_read(num_rows: int):
        writer = (
            spark.range(num_rows, numPartitions=1).selectExpr(f"{value} AS value").write
        )
        writer.option("parquet.size.statistics.enabled", records_sizes)
        writer.parquet(f"{tmp_path}/{num_rows}")
        return spark.read.parquet(f"{tmp_path}/{num_rows}")

    assert sizing.is_small(write_and_read(10)) and not sizing.is_small(
        write_and_read(1000)
    )
