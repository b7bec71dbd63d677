"""Helpers for comparing DataFrames and Arrow tables."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving order."""
    return list(zip(*(column.to_pylist() for column in to_arrow(table).columns)))


def sort_nulls_first(records) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return sort_nulls_first(rows(table))


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal and in the same order, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
        assert len(actual_row) == len(expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual, expected, ordered: bool = False) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual, expected = to_arrow(actual), to_arrow(expected)
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    collect_rows = rows if ordered else sorted_rows
    assert_same_rows(collect_rows(actual), collect_rows(expected))
