"""Prepared copies of the extracts, cleaned once and reused by downstream reports.

Timestamp parsing is a large share of the cost of a report on raw extracts. A prepared folder has
the same layout as a landing folder, so every report and model runs on it unchanged, skips parsing
and reads only the month partitions it needs. Audits, incremental loads and streaming jobs depend
on the raw strings, so they still read the landing folder.
"""

from pyspark.sql import DataFrame

from starmart.functions.dates import month_start
from starmart.runtime.parallel import map_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.formats import write_parquet
from starmart.sources.layouts import SESSIONS, START_COLUMNS, START_MONTH


def write_prepared(extracts: Extracts, folder: str) -> dict[str, DataFrame]:
    """Clean and write each delivered extract, and return the written tables keyed by name."""

    def write_extract(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        df = extracts.sessions() if name == SESSIONS else extracts.cleaned(name)
        if name not in START_COLUMNS:
            return write_parquet(df, path)
        df = df.withColumn(START_MONTH, month_start(START_COLUMNS[name]))
        # An empty partitioned write produces no files, leaving no schema to read back.
        if extracts.raw(name).isEmpty():
            return write_parquet(df, path)
        return write_parquet(df.hint("rebalance", START_MONTH), path, START_MONTH)

    return map_concurrently(extracts.spark, write_extract, extracts.delivered())
