"""Streaming sources for the extracts in a landing folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import named, quoted
from starmart.operators.columns import normalize_names
from starmart.runtime import filesystem
from starmart.sources.extracts import find_extract_path
from starmart.sources.layouts import EXTRACT_SCHEMAS, ExtractSchema

FILES_PER_BATCH = 10_000


def _discover_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the existing files, or an empty list if there are no files yet."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []


def _resolve_source_columns(
    schema: ExtractSchema, file_columns: list[str]
) -> dict[str, list[str]]:
    """Map each column to its candidate source names, ignoring its alias if the files have both."""
    raw_names = dict(zip(normalize_names(file_columns), file_columns))
    sources = {column: [raw_names.get(column, column)] for column in schema.columns}
    for column, alias in schema.aliases.items():
        if not {column, alias} <= raw_names.keys():
            sources[column].append(raw_names.get(alias, alias))
    return sources


def stream_extract(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream an extract's existing and new Parquet files using its declared schema.

    Columns are resolved by the same names and aliases as in batch jobs.
    A backlog is processed in micro-batches of limited size, so an interruption loses little work.
    """
    path = find_extract_path(spark, folder, name, "parquet")
    if path is None:
        raise FileNotFoundError(f"the extract {name} was not delivered")
    if not filesystem.is_folder(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent, _, file_name = path.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    schema = EXTRACT_SCHEMAS[name]
    sources = _resolve_source_columns(schema, _discover_columns(spark, path))
    fields = [
        f"{quoted(s)} {schema.landed_type(column)}"
        for column in sources
        for s in sources[column]
    ]
    reader = spark.readStream.schema(", ".join(fields))
    stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return stream.select(
        *(F.coalesce(*map(named, sources[column])).alias(column) for column in sources)
    )
