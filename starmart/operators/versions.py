"""Deduplication and latest-version selection.

These functions use aggregates rather than windows: each task partially aggregates its rows before
the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named

LINE_NO = "line_no"


def deduplicate_keep_first(
    df: DataFrame, columns: Sequence[str], order: str = LINE_NO
) -> DataFrame:
    """Return each distinct combination of `columns` with its first occurrence's `order` value."""
    return df.groupBy(*map(named, columns)).agg(F.min(order).alias(order))


def get_latest_versions(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return each key's highest-ranking row by the `precedence` columns, with nulls lowest.

    The remaining columns break ties, so the result never depends on row order.
    """
    tiebreakers = [name for name in df.columns if name not in (*key, *precedence)]
    latest_row = F.max(F.struct(*map(named, [*precedence, *tiebreakers]))).alias(
        "_winner"
    )
    latest_df = df.groupBy(*key).agg(latest_row).select(*key, "_winner.*")
    return latest_df.select(*map(named, df.columns))


def deduplicate_keep_last(
    df: DataFrame, key: str, columns: Sequence[str], order: str = LINE_NO
) -> DataFrame:
    """Return `columns` from each key's last row by `order`, which must be unique within a key."""
    return df.groupBy(key).agg(
        *(F.max_by(named(name), order).alias(name) for name in columns)
    )
