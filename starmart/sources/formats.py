"""CSV and Parquet I/O. Tables written by this module round-trip without loss."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.text import named
from starmart.operators.keys import number_in_file_order
from starmart.operators.versions import LINE_NO
from starmart.runtime import filesystem
from starmart.runtime.lineage import input_paths
from starmart.runtime.sizing import is_small

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

# Escape quotes by doubling, treat backslashes as literals, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Prepend `line_no`, each row's position across the scanned files in file name order."""
    return number_in_file_order(scan_df, LINE_NO, small=is_small(scan_df))


def _overwrite_writer(table: DataFrame, path: str) -> DataFrameWriter:
    """A writer that overwrites. Spark would empty the folder first even if it holds the input."""
    spark = table.sparkSession
    if filesystem.exists(spark, path) and filesystem.overlaps_any(
        spark, path, input_paths(table)
    ):
        raise ValueError(f"{path} holds the input of the table that would replace it")
    return table.write.mode("overwrite").option("partitionOverwriteMode", "static")


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, which has uniform line endings and one file per write task."""
    reader = spark.read.options(**_CSV_OPTIONS, header=True, multiLine=True)
    return reader.schema(schema).csv(path, mode="FAILFAST")


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with CSV files with headers, and read them back with the original types."""
    # Casting to string preserves microseconds, which the writer's timestamp format would truncate.
    timestamp_types = {
        name: dtype for name, dtype in table.dtypes if dtype.startswith("timestamp")
    }
    output_df = table.withColumns(
        {name: named(name).cast("string") for name in timestamp_types}
    )
    _overwrite_writer(output_df, path).options(**_CSV_OPTIONS, header=True).csv(path)

    written_df = read_written_csv(table.sparkSession, path, output_df.schema)
    return written_df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in timestamp_types.items()}
    )


def write_parquet(table: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a folder with Parquet files and read them back."""
    _overwrite_writer(table, path).partitionBy(*partition_by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_with_quarantine(df: DataFrame, is_valid: Column, folder: str) -> DataFrame:
    """Split rows between `outcome=accepted` and `outcome=quarantine`, and return a read of both.

    One job fills both folders, so the input is read once and each row lands in exactly one.
    """
    outcome_df = df.withColumn(
        "outcome", F.when(is_valid, ACCEPTED).otherwise(QUARANTINE)
    )
    return write_parquet(outcome_df, folder, "outcome")
