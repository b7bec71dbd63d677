"""Row counts and control totals for reconciling loaded or published tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.operators.cleaning import text_columns
from starmart.operators.columns import existing_columns
from starmart.plans.warehouse.quality import QUALITY_REPORT
from starmart.sources.publishing import PublishedTable

# The column summed for each output's control total. Unlisted outputs (reports) use their last column.
CONTROL_COLUMNS = {
    "dim_date": "date_key",
    "dim_channel": "channel_key",
    "dim_status": "status_key",
    "dim_plan": "plan_key",
    "dim_user": "user_key",
    "fact_play_session": "channel_key",
    "fact_subscription": "plan_key",
    "fact_payments": "cost_amount",
    QUALITY_REPORT: "passed",
}
# Summing billions of sequential keys would overflow a 64-bit integer.
_SUM_CAST_TYPES = {"boolean": "int", "bigint": "decimal(20,0)"}
_TOTALS_SCHEMA = "output string, row_count bigint, control_total double"


def _union_with_schema(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union the DataFrames by position using the schema's column names. `dfs` may be empty."""
    empty_df = spark.range(0).select(
        F.inline(F.lit(None).cast(f"array<struct<{schema}>>"))
    )
    return reduce(DataFrame.union, dfs, empty_df)


def _sum_across_columns(exprs: Iterable[Column]) -> Column:
    return F.coalesce(F.sum(sum(exprs, F.lit(0).cast("bigint"))), F.lit(0))


def _count_null_cells(df: DataFrame) -> Column:
    return _sum_across_columns(
        named(column).isNull().cast("int") for column in df.columns
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = (df.agg(F.lit(name), F.count("*")) for name, df in tables.items())
    return _union_with_schema(spark, counts, "source string, row_count bigint")


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type, row count and null count, scanning each table once."""

    def profile_table(source: str, df: DataFrame) -> DataFrame:
        row_count = F.count("*")
        column_stats = [
            F.struct(
                F.lit(source),
                F.lit(name),
                F.lit(dtype),
                row_count,
                row_count - F.count(named(name)),
            )
            for name, dtype in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return _union_with_schema(
        spark,
        map(profile_table, tables, tables.values()),
        "source string, column_name string, data_type string, row_count bigint, null_count bigint",
    )


def reconciliation_totals(
    spark: SparkSession, published: Mapping[str, PublishedTable]
) -> DataFrame:
    """Count rows, null cells and characters per table and format. A table's two formats must match."""

    def compute_totals(name: str, file_format: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name),
            F.lit(file_format),
            F.count("*"),
            _count_null_cells(df),
            _sum_across_columns(
                F.zeroifnull(F.length(named(column))) for column in text_columns(df)
            ),
        )

    return _union_with_schema(
        spark,
        (
            compute_totals(name, file_format, df)
            for name, table in published.items()
            for file_format, df in table._asdict().items()
        ),
        "table_name string, format string, row_count bigint, null_cells bigint, text_chars bigint",
    )


def _control_total(name: str, df: DataFrame, weight: str | None = None) -> Column:
    control_column = CONTROL_COLUMNS.get(name, df.columns[-1])
    amounts = [
        named(control_column).cast(_SUM_CAST_TYPES.get(dtype, dtype))
        for column, dtype in df.dtypes
        if column == control_column
    ]
    if weight is not None:
        amounts = [amount * F.col(weight) for amount in amounts]
    return _sum_across_columns(amounts).cast("double")


def control_totals(
    spark: SparkSession,
    outputs: Mapping[str, DataFrame],
    session_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each output's row count and control column sum (0 if the column is missing).

    Pass `session_counts`, aggregated from the session fact's files, to avoid rescanning them.
    """

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        if name == "fact_play_session" and session_counts is not None:
            row_count = _sum_across_columns([F.col("rows")])
            return session_counts.agg(
                F.lit(name),
                row_count,
                _control_total(name, session_counts, weight="rows"),
            )
        return df.agg(F.lit(name), F.count("*"), _control_total(name, df))

    return _union_with_schema(
        spark, map(compute_totals, outputs, outputs.values()), _TOTALS_SCHEMA
    )


def detailed_totals(spark: SparkSession, outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return `control_totals` plus each output's counts of null cells and distinct user or plan ids.

    The extra counts show whether the ids, timestamps and null markers in another system's export
    were parsed correctly.
    """

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        id_columns = existing_columns(df, ("user_id", "plan_id", "plan_id_x"))
        distinct_ids = F.count_distinct(id_columns[0]) if id_columns else F.lit(0)
        control_total = _control_total(name, df)
        return df.agg(
            F.lit(name),
            F.count("*"),
            control_total,
            _count_null_cells(df),
            distinct_ids,
        )

    schema = f"{_TOTALS_SCHEMA}, null_cells bigint, text_ids bigint"
    return _union_with_schema(
        spark, map(compute_totals, outputs, outputs.values()), schema
    )
