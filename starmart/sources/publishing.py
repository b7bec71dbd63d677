"""Publishing tables and reports to an output folder."""

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import filesystem
from starmart.runtime.parallel import map_concurrently
from starmart.sources.formats import write_csv, write_parquet

log = logging.getLogger(__name__)

LEDGER_DIR = "_ledger"
RETIRED_DIR = "_retired"


class PublishedTable(NamedTuple):
    """The Parquet and CSV copies of a table, each read back as a typed DataFrame."""

    parquet: DataFrame
    csv: DataFrame


def store_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    source: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite `<name>.parquet` for each non-empty table, and return the written tables.

    If given, `source` is checked for emptiness instead, so the tables' joins run only once. It
    must be empty exactly when the tables are.
    """

    def write_if_nonempty(name: str) -> DataFrame | None:
        df = tables[name]
        is_empty = (df if source is None else source).isEmpty()
        return None if is_empty else write_parquet(df, f"{folder}/{name}.parquet")

    stored = map_concurrently(spark, write_if_nonempty, tables)
    return {name: df for name, df in stored.items() if df is not None}


def publish_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite `<name>.csv` for each table, even if empty, and return the written tables."""
    return map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}.csv"), tables
    )


def add_csv_copies(
    spark: SparkSession, stored: Mapping[str, DataFrame], folder: str
) -> dict[str, PublishedTable]:
    """Copy the output of `store_tables` to CSV. Nothing is recomputed, so both copies match."""
    csv_tables = publish_csv(spark, stored, folder)
    return {name: PublishedTable(stored[name], csv_tables[name]) for name in stored}


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, PublishedTable]:
    """Write each non-empty table as both Parquet and CSV, overwriting existing output."""
    return add_csv_copies(spark, store_tables(spark, tables, folder), folder)


def output_files(tables: Iterable[str] = (), reports: Iterable[str] = ()) -> set[str]:
    """Return the output file names for the given tables and reports."""
    table_files = {
        f"{name}.{extension}" for name in tables for extension in PublishedTable._fields
    }
    return table_files | {f"{name}.csv" for name in reports}


def _list_ledger_entries(spark: SparkSession, folder: str) -> list[str]:
    names = filesystem.list_names(spark, f"{folder}/{LEDGER_DIR}")
    return [f"{folder}/{LEDGER_DIR}/{name}" for name in names if name.endswith(".json")]


def _write_ledger_entry(
    spark: SparkSession, folder: str, managed_files: set[str]
) -> None:
    path = f"{folder}/{LEDGER_DIR}/{len(_list_ledger_entries(spark, folder)):08d}.json"
    filesystem.create_text(spark, path, json.dumps(sorted(managed_files)))


@contextmanager
def replacing_outputs(
    spark: SparkSession, folder: str, possible: set[str], *, whole_folder: bool = False
) -> Iterator[set[str]]:
    """Wrap a run that writes some of the `possible` files and adds their names to the yielded set.

    On exit, `possible` files written only by an earlier run are archived under `_retired/`, which
    clears stale outputs without deleting data. With `whole_folder`, an earlier run's other outputs
    are archived too. A write-ahead ledger tracks the managed files, so this also works after an
    interrupted run, and files that no run wrote are never touched.
    """
    ledger_entries = _list_ledger_entries(spark, folder)
    managed_files = (
        set(json.loads(filesystem.read_text(spark, ledger_entries[-1])))
        if ledger_entries
        else set()
    )
    managed_files |= possible.difference(filesystem.list_names(spark, folder))
    _write_ledger_entry(spark, folder, managed_files)

    written_files: set[str] = set()
    yield written_files

    stale_files = (
        managed_files if whole_folder else managed_files & possible
    ) - written_files
    archive_dir = f"{folder}/{RETIRED_DIR}/{uuid.uuid4().hex}"
    for name in sorted(stale_files.intersection(filesystem.list_names(spark, folder))):
        log.warning(
            "Moving %s, which only an earlier run wrote, to %s", name, archive_dir
        )
        filesystem.move(spark, f"{folder}/{name}", f"{archive_dir}/{name}")
    _write_ledger_entry(spark, folder, (managed_files - stale_files) | written_files)
