"""Ordered per-key window operations that avoid sending all rows of a hot key to one task.

Each key's rows are split into time blocks, and windows run within each block. Only the first row
of a block, its head, is shuffled together with the key's other heads to carry state across block
boundaries. A window partition therefore holds one block or one row per block, not a whole key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.dates import hour_number


def _block_heads_window(key: Sequence[str]) -> WindowSpec:
    """Return a window that groups each key's block heads and partitions all other rows by block."""
    return Window.partitionBy(*key, F.when(~F.col("_head"), F.col("_block")))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value: str,
) -> DataFrame:
    """Add `previous`: the value from the key's preceding row, or null for its first row.

    `block` must be non-null and non-decreasing in `order_by` order.
    """
    block_window = Window.partitionBy(*key, "_block").orderBy(*order_by)
    previous_block_last = F.lag("_block_last").over(
        _block_heads_window(key).orderBy("_block")
    )
    previous = F.when(F.col("_head"), previous_block_last).otherwise(
        F.col("_inner_previous")
    )
    block_cols = {
        "_head": F.row_number().over(block_window) == 1,
        "_inner_previous": F.lag(value).over(block_window),
        "_block_last": F.last(value).over(_unbounded_frame(block_window)),
    }
    with_blocks = df.withColumn("_block", block).withColumns(block_cols)
    return with_blocks.withColumn("previous", previous).drop("_block", *block_cols)


def forward_fill(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value: str,
) -> DataFrame:
    """Fill each null `value` with the key's last preceding non-null value, if any.

    `block` has the same requirements as in `with_previous`.
    """
    block_window = Window.partitionBy(*key, "_block").orderBy(*order_by)
    preceding_heads = _preceding_frame(_block_heads_window(key).orderBy("_block"))
    block_cols = {
        "_head": F.row_number().over(block_window) == 1,
        "_inner_last": F.last(value, ignorenulls=True).over(block_window),
        "_block_last": F.last(value, ignorenulls=True).over(
            _unbounded_frame(block_window)
        ),
    }
    carryover = F.when(
        F.col("_head"), F.last("_block_last", ignorenulls=True).over(preceding_heads)
    )
    block_carryover = F.first("_carried", ignorenulls=True).over(
        _unbounded_frame(block_window)
    )
    with_blocks = (
        df.withColumn("_block", block)
        .withColumns(block_cols)
        .withColumn("_carried", carryover)
    )
    filled = with_blocks.withColumn(value, F.coalesce("_inner_last", block_carryover))
    return filled.drop("_block", "_carried", *block_cols)


def collapse_runs(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Collapse runs of equal values into SCD type 2 rows with `version`, `valid_from`, `valid_to`.

    The input must have one row per key and time. Reverting to earlier values starts a new version,
    and each key's latest version has a null `valid_to`.
    """
    states = df.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*columns).alias("_state")
    )
    block = hour_number("valid_from")
    changes = with_previous(states, [key], block, ["valid_from"], "_state").filter(
        ~F.col("_state").eqNullSafe(F.col("previous"))
    )

    block_window = Window.partitionBy(key, "_block").orderBy("valid_from")
    heads_window = _block_heads_window([key]).orderBy("_block")
    block_cols = {
        "_head": F.row_number().over(block_window) == 1,
        "_place": F.row_number().over(block_window),
        "_block_rows": F.count("*").over(_unbounded_frame(block_window)),
        "_inner_next": F.lead("valid_from").over(block_window),
    }
    cross_block_cols = {
        "_rows_before": F.coalesce(
            F.sum("_block_rows").over(_preceding_frame(heads_window)), F.lit(0)
        ),
        "_next_head": F.lead("valid_from").over(heads_window),
    }
    return (
        changes.withColumn("_block", block)
        .withColumns(block_cols)
        .withColumns(cross_block_cols)
        .select(
            key,
            (F.first("_rows_before").over(block_window) + F.col("_place"))
            .cast("int")
            .alias("version"),
            "_state.*",
            "valid_from",
            F.coalesce("_inner_next", F.first("_next_head").over(block_window)).alias(
                "valid_to"
            ),
        )
    )
