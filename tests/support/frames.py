"""Helpers for building small DataFrames from literal rows."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.extracts import Extracts
from tests.support.compare import rows
from tests.support.landing import make_landing_table


def make_df(spark: SparkSession, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows(df.select("value", function(F.col("value")).alias("result"))))


def make_landing_df(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with an extract's landing schema from records that may omit columns."""
    table = make_landing_table(name, records)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_extracts(spark: SparkSession, **records_by_name: list[dict]) -> Extracts:
    """Create an Extracts instance containing only the named extracts."""
    tables = {
        name: make_landing_df(spark, name, records)
        for name, records in records_by_name.items()
    }
    return Extracts.from_tables(spark, tables)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
