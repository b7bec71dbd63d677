"""Column name normalization, validation and schema conformance."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has duplicate column names."""


def normalize_names(names: Iterable[str]) -> list[str]:
    """Trim and lowercase names and replace spaces with underscores; raise on duplicates."""
    normalized = [name.strip().lower().replace(" ", "_") for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise SchemaError(f"column names collide: {', '.join(duplicates)}")
    return normalized


def normalize_columns(df: DataFrame) -> DataFrame:
    """Apply `normalize_names` to the DataFrame's column names."""
    names = normalize_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that are columns of the DataFrame, in the order given."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a `SchemaError` listing the missing required columns, if there are any."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )


def select_available(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns, skipping any that do not exist."""
    return df.select(*map(named, existing_columns(df, names)))


def conform_columns(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    fallbacks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename columns to their canonical names.

    `aliases` maps each canonical name to its accepted names in priority order; the first one found
    is renamed. A column that is still missing is copied from its `fallbacks` column as a string.
    """
    sources = {
        name: next(iter(existing_columns(df, names)), None)
        for name, names in aliases.items()
    }
    for name, fallback in (fallbacks or {}).items():
        if sources.get(name) is None and name not in df.columns:
            df = df.withColumn(
                name, named(sources.get(fallback) or fallback).cast("string")
            )
    for name, source in sources.items():
        if source not in (None, name):
            df = df.drop(name).withColumnRenamed(source, name)
    return df


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating an expensive computed column.

    Spark pushes a filter below a projection by inlining the column's expression into each of its
    comparisons. It does not inline generator output, so the value is passed through `explode`.
    """
    return df.withColumn(column, F.explode(F.array(column)))
