"""Left joins, and lookups that preserve the row count.

Null keys match each other unless `nulls_match` is False, so that a code table can provide a label
for its "not recorded" entry.

The join condition is null-safe in both cases. This also forces a separate shuffle of the right
side, even if it was just grouped by the same key, which adaptive query execution (AQE) needs in
order to split the left side's hot keys across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.operators.columns import existing_columns
from starmart.operators.versions import LINE_NO, deduplicate_keep_last

DEFAULT_SUFFIXES = ("_x", "_y")


def left_enrich(
    left: DataFrame, right: DataFrame, on: str, *, nulls_match: bool = True
) -> DataFrame:
    """Left join the right table's non-key columns; a left row is repeated for each match."""
    right = right.withColumnRenamed(on, "_match")
    if nulls_match:
        return left.join(right, named(on).eqNullSafe(F.col("_match")), "left").drop(
            "_match"
        )

    # Null keys cannot match, so salt them with their input partition id to avoid skew.
    left = left.withColumn(
        "_part", F.when(named(on).isNull(), F.spark_partition_id()).otherwise(0)
    )
    left_key = F.struct(named(on).alias("key"), F.col("_part").alias("part"))
    right_key = F.struct(F.col("_match").alias("key"), F.lit(0).alias("part"))
    non_null_right = right.filter(F.col("_match").isNotNull())
    return left.join(non_null_right, left_key == right_key, "left").drop(
        "_match", "_part"
    )


def suffix_conflicting_columns(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = DEFAULT_SUFFIXES,
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the non-key columns that appear in both tables."""
    conflicts = [name for name in existing_columns(left, right.columns) if name != on]
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in conflicts}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in conflicts}),
    )


def left_join_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = DEFAULT_SUFFIXES,
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Apply `left_enrich` after suffixing conflicting column names."""
    return left_enrich(
        *suffix_conflicting_columns(left, right, on, suffixes),
        on,
        nulls_match=nulls_match,
    )


def lookup_surrogate_key(
    fact: DataFrame, dim: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add the highest surrogate key for each row's natural key, or null if unmatched."""
    return left_enrich(
        fact,
        dim.groupBy(natural_key).agg(F.max(surrogate_key).alias(surrogate_key)),
        natural_key,
    )


def lookup_label(
    fact: DataFrame, codes: DataFrame, code: str, label: str, order: str = LINE_NO
) -> DataFrame:
    """Add the label from each code's last record by `order`, or null if unmatched."""
    return left_enrich(fact, deduplicate_keep_last(codes, code, [label], order), code)


def lookup_date_keys(
    fact: DataFrame, calendar: DataFrame, key_names: Mapping[str, str]
) -> DataFrame:
    """Add the calendar's date key for each date column present, or null if unmatched.

    `key_names` maps date columns to output key column names.
    """
    by_date = calendar.groupBy(F.col("full_date").alias("_date"))
    for column in existing_columns(fact, key_names):
        date_keys = by_date.agg(F.max("date_key").alias(key_names[column]))
        fact_with_date = fact.withColumn("_date", F.to_date(column))
        fact = left_enrich(fact_with_date, date_keys, "_date", nulls_match=False).drop(
            "_date"
        )
    return fact


def add_membership_flag(
    df: DataFrame,
    column: str,
    reference: DataFrame,
    flag: str,
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """Add a non-null flag for whether the value is in the single-column table `reference`."""
    flagged_values = reference.toDF(column).distinct().withColumn(flag, F.lit(True))
    joined = left_enrich(df, flagged_values, column, nulls_match=nulls_match)
    return joined.withColumn(flag, F.col(flag).isNotNull())


def semi_join_on_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is non-null and present in `other`."""
    other_keys = (
        other.select(F.col(key).alias("_match"))
        .filter(F.col("_match").isNotNull())
        .distinct()
    )
    return df.join(other_keys, F.col(key).eqNullSafe(F.col("_match")), "left_semi")
