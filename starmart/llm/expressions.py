"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starmart.functions.text import named


def text_or_empty(column: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(named(column), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Cast `text_or_empty` to binary, so that invalid UTF-8 cannot fail the tasks reading it."""
    return text_or_empty(column).cast("binary")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride at each step."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(value, acc[i - stride])
            ),
        )

    def scan(items: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), items, step)

    return bind_once(values, scan)


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Build a nested constant of any size from a single JSON literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def unpack_row(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `new_columns`, replacing fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def to_hex64(value: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
