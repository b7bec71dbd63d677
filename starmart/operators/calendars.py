"""Date filters, observed dates and gap-free daily series."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange, date_key, date_sequence, is_weekend
from starmart.operators.columns import existing_columns


def filter_year(table: DataFrame, column: str, year: int) -> DataFrame:
    """Keep rows whose date or local timestamp falls in `year`; nulls are dropped."""
    return table.filter(DateRange.year(year).holds(F.col(column)))


def drop_null_dates(table: DataFrame, column: str) -> DataFrame:
    """Drop rows where the date column is null."""
    return table.filter(F.col(column).isNotNull())


def union_observed_dates(
    spark: SparkSession, sources: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Return the distinct dates in the given columns as `full_date`, skipping missing columns.

    Each table is scanned once, regardless of how many date columns it has.
    """
    date_dfs = [
        table.select(
            F.explode(F.array(*map(F.to_date, date_columns))).alias("full_date")
        )
        for table, columns in sources
        if (date_columns := existing_columns(table, columns))
    ]
    if not date_dfs:
        return spark.range(0).select(F.lit(None).cast("date").alias("full_date"))
    return drop_null_dates(
        reduce(DataFrame.unionByName, date_dfs), "full_date"
    ).distinct()


def add_calendar_attributes(table: DataFrame, column: str) -> DataFrame:
    """Prepend `date_key` and append the date's calendar attributes; `dow` is 0 for Monday."""
    return table.select(
        date_key(column).alias("date_key"),
        "*",
        F.year(column).alias("year"),
        F.quarter(column).alias("quarter"),
        F.month(column).alias("month"),
        F.dayofmonth(column).alias("day"),
        F.weekday(column).alias("dow"),
        is_weekend(column).cast("int").alias("is_weekend"),
    )


def add_date_keys(table: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Add a yyyyMMdd key for each date column present; `keys` maps columns to key names."""
    return table.select(
        "*",
        *(date_key(name).alias(keys[name]) for name in existing_columns(table, keys)),
    )


def fill_missing_days(
    counts: DataFrame, by: Sequence[str], value: str, date_range: DateRange
) -> DataFrame:
    """Return one row per series and `day` in the range, filling missing days with 0.

    `counts` must have at most one row per series and day, so the range length bounds the number of
    entries collected per series.
    """
    return (
        counts.filter(date_range.holds(F.col("day")))
        .groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(F.struct("day", value))).alias("_known"))
        .select(*by, "_known", F.explode(date_sequence(date_range)).alias("day"))
        .select(
            *by,
            "day",
            F.coalesce(F.try_element_at("_known", "day"), F.lit(0)).alias(value),
        )
    )
