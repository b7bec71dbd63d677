"""A versioned Parquet table that persists between runs, with file-level copy-on-write updates."""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.text import named
from starmart.operators.columns import existing_columns
from starmart.runtime import filesystem
from starmart.runtime.workspace import materialize

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
_MAX_BROADCAST_ROWS = 1_000_000
_PARTITION_COLUMN = "part"

# A function of the stored rows and the incoming changes.
MergeStep = Callable[[DataFrame, DataFrame], DataFrame]


class Bounds(NamedTuple):
    """Non-null integer or string bounds, used for file skipping.

    A change can match a stored row only if their bounds overlap.
    """

    low: Column
    high: Column

    @classmethod
    def of(cls, key: Column) -> "Bounds":
        """Return the bounds for rows that match only on key equality."""
        return cls(key, key)


def match_on_key(*key_columns: str) -> MergeStep:
    """Return a merge step that selects the stored rows whose key matches a change (null-safe)."""

    def find_matches(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        keys_df = changes_df.select(F.struct(*key_columns).alias("_wanted"))
        return stored_df.join(
            keys_df, F.struct(*key_columns) == F.col("_wanted"), "left_semi"
        )

    return find_matches


@dataclass(frozen=True)
class _TableVersion:
    """A manifest mapping each file path to its partition and bounds. Version 0 precedes any write."""

    number: int = 0
    batch: int | None = None
    files: dict[str, list] = field(default_factory=dict)
    schema: dict | None = None


def _relative_file_path() -> Column:
    return F.substring_index("_metadata.file_path", "/", -4)


def _broadcast_if_under_limit(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df


def _align_column_order(stored_df: DataFrame, df: DataFrame) -> DataFrame:
    """Reorder the columns of `df` to match `stored_df`, with new columns last."""
    return df.select(
        *map(
            named,
            dict.fromkeys([*existing_columns(df, stored_df.columns), *df.columns]),
        )
    )


class VersionedTable:
    """A table of distinct rows, partitioned by a low-cardinality expression such as a month.

    Spark cannot safely overwrite data it is reading, and an interrupted overwrite loses rows. Each
    commit therefore writes its files to a new folder under `data/`, and only then writes a numbered
    manifest of the active files under `versions/`. A failure before that leaves the previous version
    intact. Only one writer at a time is supported. Files are never deleted; see `unused_files`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition: Column | None = None,
        bounds: Bounds | None = None,
    ):
        self.spark = spark
        self.folder = folder
        partition_value = (
            F.lit("all") if partition is None else partition.cast("string")
        )
        self._label = F.coalesce(partition_value, F.lit("none")).alias(
            _PARTITION_COLUMN
        )
        self._bounds = bounds or Bounds.of(self._label)
        file_names = filesystem.list_names(spark, f"{folder}/versions")
        version_numbers = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        self._last_seen = self._load(max(version_numbers, default=0))

    @property
    def version(self) -> int:
        """The current version number."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch = self._current().batch
        return last_batch is not None and last_batch >= batch

    def partitions(self, version: int | None = None) -> set[str]:
        """Return the non-empty partitions, optionally as of a version. Null appears as `none`."""
        return {partition for partition, _, _ in self._as_of(version).files.values()}

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as of an earlier version."""
        manifest = self._as_of(version)
        files = manifest.files
        paths = [
            path for path in files if partitions is None or files[path][0] in partitions
        ]
        return self._read(paths, manifest.schema)

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed since a version, and the rows of the files added."""
        old_paths = self._load(version).files.keys()
        current = self._current()
        removed_paths = old_paths - current.files.keys()
        added_paths = current.files.keys() - old_paths
        return self._read(removed_paths, current.schema), self._read(
            added_paths, current.schema
        )

    def rows_met(self, changes_df: DataFrame, match_fn: MergeStep) -> DataFrame:
        """Return the stored rows that `match_fn` matches to the changes, with a `_file` column.

        `changes_df` must be materialized. Files outside its bounds are skipped, and a small change
        set is broadcast to avoid shuffling the stored rows.
        """
        low, high = self._bounds
        change_stats = (
            changes_df.groupBy(self._label)
            .agg(F.min(low), F.max(high), F.count("*"))
            .collect()
        )
        current = self._current()
        candidate_paths = [
            path
            for path, (_, file_min, file_max) in current.files.items()
            if any(
                change_min <= file_max and file_min <= change_max
                for _, change_min, change_max, _ in change_stats
            )
        ]
        stored_df = self._read(candidate_paths, current.schema).withColumn(
            "_file", _relative_file_path()
        )
        return match_fn(
            stored_df,
            _broadcast_if_under_limit(changes_df, sum(row[-1] for row in change_stats)),
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with `df`. Use `replace(read())` to compact small files."""
        self._commit({}, self._gathered(df), batch)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows, which must not already be in the table."""
        self._commit(self._current().files, self._gathered(df), batch)

    def merge(
        self,
        changes_df: DataFrame,
        match_fn: MergeStep,
        combine_fn: MergeStep,
        batch: int | None = None,
        *,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
        materialized: bool = False,
    ) -> None:
        """Upsert changes, replacing the rows `match_fn` selects with `combine_fn(matched, changes)`.

        Only files containing a changed row are rewritten, and their other rows are copied without
        a shuffle. A no-op merge writes no data. If the table does not exist yet, the changes are
        appended without being combined. Set `materialized` to avoid materializing them again.

        `enrich` adds columns derived from each row's own values. Rows are combined and compared
        without these columns, which are added on write.
        """
        enrich = enrich or (lambda df: df)
        if not self.exists():
            self.append(enrich(changes_df), batch)
            return
        changes_df = changes_df if materialized else materialize(changes_df)
        stored_df = self.rows_met(changes_df, match_fn)
        derived_columns = [
            name
            for name in enrich(changes_df).columns
            if name not in changes_df.columns
        ]
        matched_df = materialize(stored_df.drop(*derived_columns))
        merged_df = combine_fn(matched_df.drop("_file"), changes_df)
        union_df = merged_df.unionByName(matched_df, allowMissingColumns=True)
        row_struct = F.struct(*map(named, merged_df.columns))
        # Symmetric difference: a row on only one side is either an insert or a delete from its file.
        occurrences_df = union_df.groupBy(row_struct.alias("_row")).agg(
            F.max("_file").alias("_file"), F.count("*")
        )
        diff_df = materialize(
            occurrences_df.toDF("_row", "_file", "_sides").filter(F.col("_sides") == 1)
        )

        current = self._current()
        diff_counts = dict(diff_df.groupBy("_file").count().collect())
        if not diff_counts:
            if batch is not None:
                self._record(current.files, current.schema, batch)
            return
        deletes_by_file = {
            unquote(path): count
            for path, count in diff_counts.items()
            if path is not None
        }
        deletes_df = diff_df.filter(F.col("_file").isNotNull()).select("_row")
        inserts_df = diff_df.filter(F.col("_file").isNull()).select("_row.*")
        enriched_df = _align_column_order(stored_df, enrich(inserts_df))
        copied_df = self._read(deletes_by_file, enriched_df.schema.jsonValue()).join(
            _broadcast_if_under_limit(deletes_df, sum(deletes_by_file.values())),
            row_struct == F.col("_row"),
            "left_anti",
        )
        retained_files = {
            path: entry
            for path, entry in current.files.items()
            if path not in deletes_by_file
        }
        self._commit(
            retained_files,
            self._gathered(enriched_df).union(copied_df.select("*", self._label)),
            batch,
        )

    def unused_files(self) -> list[str]:
        """List superseded and orphaned data files for a retention job to delete."""
        paths = ["data"]
        for _ in ("write", "partition", "file"):
            listings = (
                (p, filesystem.list_names(self.spark, f"{self.folder}/{p}"))
                for p in paths
            )
            paths = [
                f"{p}/{name}"
                for p, names in listings
                for name in names
                if name != "_SUCCESS"
            ]
        active_files = self._current().files
        return [f"{self.folder}/{path}" for path in paths if path not in active_files]

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it, to avoid small files and skewed tasks."""
        return df.select("*", self._label).hint("rebalance", _PARTITION_COLUMN)

    def _commit(
        self, retained_files: dict[str, list], df: DataFrame, batch: int | None
    ) -> None:
        data_dir = f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"
        low, high = self._bounds
        writer = df.sortWithinPartitions(_PARTITION_COLUMN, low).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            f"{self.folder}/{data_dir}"
        )

        schema = df.drop(_PARTITION_COLUMN).schema.jsonValue()
        grouped_by_file = self._read([data_dir], schema).groupBy(_relative_file_path())
        file_stats = grouped_by_file.agg(
            F.first(self._label), F.min(low), F.max(high)
        ).collect()
        self._record(
            retained_files | {unquote(path): entry for path, *entry in file_stats},
            schema,
            batch,
        )
        log.info(
            "Version %d of %s has %d new files",
            self.version,
            self.folder,
            len(file_stats),
        )

    def _record(
        self, files: dict[str, list], schema: dict | None, batch: int | None
    ) -> None:
        previous = self._current()
        batch = previous.batch if batch is None else batch
        manifest = _TableVersion(previous.number + 1, batch, files, schema)
        manifest_json = json.dumps(asdict(manifest))
        filesystem.create_text(
            self.spark, self._version_file(manifest.number), manifest_json
        )

    def _read(self, paths: Iterable[str], schema: dict | None) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        reader = self.spark.read.schema(StructType.fromJson(schema))
        full_paths = (f"{self.folder}/{path}" for path in paths)
        return reader.parquet(*full_paths, recursiveFileLookup=True)

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/versions/{version:08d}.json"

    def _load(self, version: int) -> _TableVersion:
        if version == 0:
            return _TableVersion()
        return _TableVersion(
            **json.loads(filesystem.read_text(self.spark, self._version_file(version)))
        )

    def _as_of(self, version: int | None) -> _TableVersion:
        return self._current() if version is None else self._load(version)

    def _current(self) -> _TableVersion:
        """Return the latest manifest, checking only for newer versions to avoid a history scan."""
        while filesystem.exists(
            self.spark, self._version_file(self._last_seen.number + 1)
        ):
            self._last_seen = self._load(self._last_seen.number + 1)
        return self._last_seen
