"""Data quality checks: named conditions whose failures are reported rather than raised."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import meets_min_ratio
from starmart.operators.joins import add_membership_flag

MIN_MATCH_RATIO = 0.95


def _has_rows() -> Column:
    return F.count("*") > 0


@dataclass(frozen=True, eq=False)
class Check:
    """A table-level data quality check.

    `passed` and `applies` are aggregate expressions over `table`. By default, a check on an empty
    table is omitted from the report. `reads_values` is false if the check only needs to know
    whether the table has any rows.
    """

    name: str
    table: DataFrame
    passed: Column
    applies: Column = field(default_factory=_has_rows)
    reads_values: bool = True


def check_not_empty(name: str, table: DataFrame) -> Check:
    """Check that the table has at least one row."""
    return Check(name, table, _has_rows(), applies=F.lit(True), reads_values=False)


def check_column_present(name: str, table: DataFrame, column: str) -> Check:
    """Check that the column exists in the table's schema."""
    return Check(name, table, F.lit(column in table.columns), reads_values=False)


def check_unique(name: str, table: DataFrame, column: str) -> Check:
    """Check that the column has no duplicates. Null counts as a value, so two nulls fail."""
    if column not in table.columns:
        return check_column_present(name, table, column)
    return Check(name, table, F.count("*") == F.count_distinct(F.struct(column)))


def _row_weight(weight: str | None) -> Column:
    return F.lit(1) if weight is None else F.col(weight)


def check_coverage(
    name: str,
    table: DataFrame,
    column: str,
    share: float = MIN_MATCH_RATIO,
    weight: str | None = None,
) -> Check:
    """Check that the column is non-null in at least `share` of the rows, weighted by `weight`."""
    if column not in table.columns:
        return check_column_present(name, table, column)
    non_null_count = F.sum(
        F.when(F.col(column).isNotNull(), _row_weight(weight)).otherwise(0)
    )
    return Check(
        name, table, meets_min_ratio(non_null_count, F.sum(_row_weight(weight)), share)
    )


def check_foreign_key(
    name: str,
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    share: float = MIN_MATCH_RATIO,
    weight: str | None = None,
) -> Check:
    """Check that at least `share` of the fact rows match a dimension key; null keys never match.

    Fact rows are pre-aggregated by key before the join, weighted by `weight`. The check is omitted
    if either table is empty.
    """
    if key not in fact.columns or key not in dim.columns:
        return Check(name, fact, F.lit(False), reads_values=False)
    key_counts = fact.groupBy(key).agg(F.sum(_row_weight(weight)).alias("rows"))
    flagged = add_membership_flag(
        key_counts, key, dim.select(key), "found", nulls_match=False
    )
    matched_count = F.sum(F.col("rows") * F.col("found").cast("int"))
    applies = _has_rows() & dim.exists()
    return Check(
        name, flagged, meets_min_ratio(matched_count, F.sum("rows"), share), applies
    )


def _evaluate_table_checks(table: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Evaluate a table's checks, keyed by report position, and return one row per check."""
    results = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(check.name).alias("check"),
            F.coalesce(check.passed, F.lit(False)).alias("passed"),
            check.applies.alias("applies"),
        )
        for position, check in checks.items()
    ]
    input_df = (
        table
        if any(check.reads_values for check in checks.values())
        else table.limit(1)
    )
    return input_df.agg(F.array(*results).alias("outcomes")).select(
        F.inline("outcomes")
    )


def run_checks(checks: Sequence[Check | None]) -> DataFrame:
    """Return a report of `position`, `check` and `passed`; a null result counts as a failure.

    Checks on the same DataFrame share one scan. `None` is a placeholder for a check whose table is
    missing, so the other checks keep their positions.
    """
    checks_by_table: dict[DataFrame, dict[int, Check]] = defaultdict(dict)
    for position, check in enumerate(checks, start=1):
        if check is not None:
            checks_by_table[check.table][position] = check
    if not checks_by_table:
        raise ValueError("there are no checks to run")
    report = reduce(
        DataFrame.union,
        map(_evaluate_table_checks, checks_by_table, checks_by_table.values()),
    )
    # There is only one row per check, so sort in a single partition to avoid another shuffle.
    return report.filter("applies").drop("applies").coalesce(1).orderBy("position")


def quality_summary(report: DataFrame) -> DataFrame:
    """Aggregate a report into one row with `checks_passed` and `checks_run`."""
    return report.agg(
        F.count_if("passed").alias("checks_passed"), F.count("*").alias("checks_run")
    )
