"""Helpers for inspecting Spark physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from tests.support.frames import settings

# Without these, Spark broadcasts test-sized tables, coalesces their partitions and detects no skew.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE decisions once `df` has been collected."""
    metadata_conf = settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    with metadata_conf, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_scans(df: DataFrame, extract: str) -> list[str]:
    """Return the FileScan lines of the physical plan that read the given extract."""
    lines = get_physical_plan(df).splitlines()
    return [
        line for line in lines if "FileScan" in line and f"/{extract}.parquet" in line
    ]
