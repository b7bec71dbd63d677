"""Lenient type coercion for raw columns: invalid values become null, missing columns are skipped."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import times
from starmart.functions.numbers import parse_integer, parse_money, parse_whole_number
from starmart.functions.plan_types import PLAN_TYPE_KEYWORDS, plan_type
from starmart.functions.text import MISSING_MARKERS, mask_email, named, quoted
from starmart.functions.value_types import compatible_type_mask, narrowest_type
from starmart.operators.columns import prevent_filter_pushdown, existing_columns


def _convert_columns(
    table: DataFrame, columns: Iterable[str], convert: Callable[[Column], Column]
) -> DataFrame:
    converted = {
        name: convert(named(name)) for name in existing_columns(table, columns)
    }
    return table.withColumns(converted) if converted else table


def text_columns(table: DataFrame) -> list[str]:
    """Return the names of the table's string columns."""
    return [name for name, data_type in table.dtypes if data_type == "string"]


def nullify_missing_markers(
    table: DataFrame,
    columns: Iterable[str] | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers with null in `columns` (default: all string columns)."""
    columns = (
        text_columns(table) if columns is None else existing_columns(table, columns)
    )
    return (
        table.replace(list(markers), None, list(map(quoted, columns)))
        if columns
        else table
    )


def nullify_sentinel_dates(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace sentinel values such as 9999-01-01 with null in date or timestamp columns."""
    min_date = F.lit(times.EARLIEST_DATE)
    max_date = F.lit(times.LATEST_DATE)
    return _convert_columns(
        table,
        columns,
        lambda col: F.when(F.to_date(col).between(min_date, max_date), col),
    )


def _coerce_times(
    table: DataFrame,
    columns: Sequence[str],
    data_type: str,
    parse: Callable[[Column], Column],
) -> DataFrame:
    string_cols = [name for name in columns if name in text_columns(table)]
    typed_cols = [name for name in columns if name not in string_cols]
    table = _convert_columns(table, typed_cols, lambda col: col.try_cast(data_type))
    return _convert_columns(
        nullify_sentinel_dates(table, typed_cols), string_cols, parse
    )


def coerce_timestamps(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert string or typed columns to local `timestamp_ntz`, replacing sentinels with null."""
    return _coerce_times(table, columns, "timestamp_ntz", times.parse_wall_clock)


def coerce_dates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns like `coerce_timestamps`, but keep only the local date."""
    return _coerce_times(table, columns, "date", times.parse_date)


def normalize_timestamp_formats(
    table: DataFrame, columns: Iterable[str], formats: Sequence[str]
) -> DataFrame:
    """Rewrite local timestamp strings in `formats` to the standard format other steps expect."""
    string_cols = [name for name in columns if formats and name in text_columns(table)]
    return _convert_columns(
        table, string_cols, lambda col: times.normalize_timestamp_text(col, formats)
    )


def coerce_expiry(
    table: DataFrame, columns: Iterable[str], century_pivot: int = times.CENTURY_PIVOT
) -> DataFrame:
    """Parse `MM/yy` strings as the first day of that month."""
    string_cols = [name for name in columns if name in text_columns(table)]
    return _convert_columns(
        table, string_cols, lambda col: times.parse_expiry(col, century_pivot)
    )


def coerce_numeric(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert amounts to decimals with scale 2, so that sums do not depend on row order."""
    return _convert_columns(
        table, columns, lambda amount: parse_money(amount.cast("string"))
    )


def coerce_integers(
    table: DataFrame,
    columns: Iterable[str],
    parse: Callable[[Column], Column] = parse_integer,
) -> DataFrame:
    """Parse string id and count columns as 64-bit integers."""
    return _convert_columns(
        table, [name for name in columns if name in text_columns(table)], parse
    )


def coerce_key(table: DataFrame, column: str, table_name: str) -> DataFrame:
    """Parse a string id column as an integer, raising an error on non-numeric values.

    Use this for null-safe join keys, where coercing an invalid id to null would cause a false match.
    """
    if column not in text_columns(table):
        return table
    raw_id = named(column)
    error_message = F.format_string(
        f"{table_name}.{column} holds '%s'; declare it as a text id", raw_id
    )
    raise_if_invalid = F.when(
        ~raw_id.isin(*MISSING_MARKERS), F.raise_error(error_message)
    )
    return table.withColumn(
        column, F.coalesce(parse_whole_number(raw_id), raise_if_invalid)
    )


def infer_types(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, using one scan."""
    string_cols = [name for name in columns if name in text_columns(table)]
    if not string_cols:
        return table
    table = nullify_missing_markers(table, string_cols)
    types = table.agg(
        *(
            narrowest_type(F.bit_and(compatible_type_mask(named(n))))
            for n in string_cols
        )
    ).first()
    return table.withColumns(
        {n: named(n).cast(dtype or "string") for n, dtype in zip(string_cols, types)}
    )


def mask_emails(
    table: DataFrame, email_col: str = "email", output_col: str = "email_masked"
) -> DataFrame:
    """Add a masked copy of the email column, if it exists."""
    return (
        table.withColumn(output_col, mask_email(named(email_col)))
        if email_col in table.columns
        else table
    )


def classify_plans(
    table: DataFrame,
    label_col: str = "payment_frequency_desc",
    code_col: str = "payment_frequency_code",
    keywords: Mapping[str, Sequence[str]] = PLAN_TYPE_KEYWORDS,
) -> DataFrame:
    """Add `plan_type`, falling back to the code alone if the label column is missing."""
    label = named(label_col if label_col in table.columns else code_col)
    return table.withColumn("plan_type", plan_type(label, named(code_col), keywords))


def add_durations(table: DataFrame, start: str, end: str) -> DataFrame:
    """Parse `start` and `end` as local timestamps and add columns that account for UTC offsets.

    `start_instant` is the start time in UTC; strings without an offset are treated as UTC.
    `elapsed` is the difference in UTC if both strings have an offset, otherwise in local time, and
    may be negative. `duration_minutes` is the same interval in fractional minutes.
    """
    offsets = {
        "_start_offset": times.offset_minutes(named(start).cast("string")),
        "_end_offset": times.offset_minutes(named(end).cast("string")),
    }
    start_offset, end_offset = map(F.col, offsets)
    offset_delta = times.minutes_interval(
        F.coalesce(end_offset - start_offset, F.lit(0))
    )
    start_offset_interval = times.minutes_interval(F.coalesce(start_offset, F.lit(0)))
    return (
        prevent_filter_pushdown(
            coerce_timestamps(table.withColumns(offsets), [start, end]), start
        )
        .withColumn("start_instant", named(start) - start_offset_interval)
        .withColumn("elapsed", named(end) - named(start) - offset_delta)
        .withColumn("duration_minutes", times.interval_minutes(F.col("elapsed")))
        .drop(*offsets)
    )
