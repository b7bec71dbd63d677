"""Size checks for tables that are usually small but are not guaranteed to be."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime.filesystem import estimate_uncompressed_size
from starmart.runtime.lineage import input_size_bytes

SMALL_FILE_COUNT = 32
SMALL_BYTES = 1 << 20
# Minimum in-memory size of a row, regardless of how well it compresses on disk.
MIN_ROW_BYTES = 16


def is_small(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a table's input files decode to at most `max_bytes` (default 1 MiB).

    Upper bounds on bytes and rows come from file metadata, so no Spark job runs. Returns False if
    the table has a non-file source, generates rows, or reads files in an unrecognized format.
    """
    max_bytes = SMALL_BYTES if max_bytes is None else max_bytes
    disk_bytes = input_size_bytes(table)
    if disk_bytes is None or disk_bytes > max_bytes:
        return False
    files = table.inputFiles()
    if not 0 < len(files) <= SMALL_FILE_COUNT:
        return False
    estimates = [
        estimate_uncompressed_size(table.sparkSession, unquote(uri)) for uri in files
    ]
    if None in estimates:
        return False
    return (
        sum(
            max(size_bytes, row_count * MIN_ROW_BYTES)
            for row_count, size_bytes in estimates
        )
        <= max_bytes
    )


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce the table to one partition if `is_small`, so that aggregations avoid a shuffle."""
    return table.coalesce(1) if is_small(table) else table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `is_small`; otherwise leave the join strategy to Spark."""
    return F.broadcast(table) if is_small(table) else table
