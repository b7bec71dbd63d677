"""Audits of natural keys, foreign keys and dates. They only report and never raise or drop rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import meets_min_ratio
from starmart.functions.text import null_if_missing
from starmart.functions.times import has_date_in_range, parse_any_date
from starmart.operators.checks import MIN_MATCH_RATIO
from starmart.operators.joins import add_membership_flag
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import (
    ACCOUNTS,
    CHANNELS,
    LOOKUP_EXTRACTS,
    FREQUENCIES,
    EXTRACT_SCHEMAS,
    PAYMENT_DETAILS,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
    STATUSES,
    SUBSCRIPTIONS,
    ColumnKind,
)

NATURAL_KEYS = {
    SESSIONS: "play_session_id",
    ACCOUNTS: "user_id",
    REGISTRATIONS: "user_registration_id",
    PAYMENT_DETAILS: "payment_detail_id",
    PLANS: "plan_id",
    FREQUENCIES: "payment_frequency_code",
    CHANNELS: "play_session_channel_code",
    STATUSES: "play_session_status_code",
}


class ForeignKey(NamedTuple):
    """A column that references the natural key of another extract."""

    source: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey(SESSIONS, "user_id", ACCOUNTS),
    ForeignKey(SESSIONS, "channel_code", CHANNELS),
    ForeignKey(SESSIONS, "status_code", STATUSES),
    ForeignKey(REGISTRATIONS, "user_id", ACCOUNTS),
    ForeignKey(SUBSCRIPTIONS, "user_registration_id", REGISTRATIONS),
    ForeignKey(SUBSCRIPTIONS, "payment_detail_id", PAYMENT_DETAILS),
    ForeignKey(SUBSCRIPTIONS, "plan_id", PLANS),
    ForeignKey(PLANS, "payment_frequency_code", FREQUENCIES),
)


def _count_rows_per_value(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("rows"))


def _sum_rows_where(condition: Column | None = None) -> Column:
    row_count = F.col("rows") if condition is None else F.when(condition, F.col("rows"))
    return F.coalesce(F.sum(row_count), F.lit(0))


def audit_keys(extracts: Extracts, keys: Mapping[str, str] = NATURAL_KEYS) -> DataFrame:
    """Report uniqueness and duplicate counts for each key. Null counts as a single value."""

    def audit_key(source: str, key: str) -> DataFrame:
        return _count_rows_per_value(extracts.values(source, key)).agg(
            F.lit(f"{source}.{key}").alias("key_name"),
            _sum_rows_where().alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.count_if(F.col("rows") > 1).alias("repeated_values"),
            F.coalesce(F.max("rows"), F.lit(0)).alias("max_repeats"),
        )

    audits = reduce(DataFrame.union, map(audit_key, keys, keys.values()))
    return audits.withColumn("passed", F.col("row_count") == F.col("distinct_values"))


def audit_foreign_keys(
    extracts: Extracts,
    foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS,
    min_ratio: float = MIN_MATCH_RATIO,
) -> DataFrame:
    """Report whether at least `min_ratio` of the rows have a match for each foreign key.

    Rows are pre-aggregated by key value, so a hot key does not skew the join.
    """

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        key_counts = _count_rows_per_value(extracts.values(fk.source, fk.column))
        target_keys = extracts.values(fk.target, NATURAL_KEYS[fk.target])
        nulls_match = fk.target in LOOKUP_EXTRACTS
        return add_membership_flag(
            key_counts, fk.column, target_keys, "found", nulls_match=nulls_match
        ).agg(
            F.lit(f"{fk.source}.{fk.column}").alias("link"),
            _sum_rows_where().alias("row_count"),
            _sum_rows_where(F.col(fk.column).isNull()).alias("null_rows"),
            _sum_rows_where(F.col("found")).alias("matched_rows"),
        )

    passed = meets_min_ratio(F.col("matched_rows"), F.col("row_count"), min_ratio)
    return reduce(DataFrame.union, map(audit_foreign_key, foreign_keys)).withColumn(
        "passed", passed
    )


def _date_quality_counts(source: str, column: str, min_ratio: float) -> Column:
    text = F.col(column)
    parsed_date = F.col(f"written_{column}")
    valid_date = F.when(has_date_in_range(text), parsed_date)
    total, non_missing, well_formed, usable = map(
        F.count, ("*", null_if_missing(text), parsed_date, valid_date)
    )
    return F.struct(
        F.lit(f"{source}.{column}").alias("column_name"),
        (total - non_missing).alias("missing"),
        (non_missing - well_formed).alias("malformed"),
        (well_formed - usable).alias("out_of_range"),
        usable.alias("usable"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
        meets_min_ratio(usable, total, min_ratio).alias("passed"),
    )


def audit_dates(extracts: Extracts, min_ratio: float = MIN_MATCH_RATIO) -> DataFrame:
    """Count missing, malformed, out-of-range and usable values in each date or time column."""

    def audit_source(source: str, columns: Sequence[str]) -> DataFrame:
        raw_strings = extracts.raw(source).select(
            *(F.col(name).cast("string") for name in columns)
        )
        parsed_dates = {
            f"written_{name}": parse_any_date(F.col(name)) for name in columns
        }
        counts = F.array(
            *(_date_quality_counts(source, name, min_ratio) for name in columns)
        )
        return (
            raw_strings.withColumns(parsed_dates)
            .agg(counts.alias("counts"))
            .select(F.inline("counts"))
        )

    audits = [
        audit_source(source, columns)
        for source, schema in EXTRACT_SCHEMAS.items()
        if (columns := schema.of_kind(ColumnKind.TIME, ColumnKind.DATE))
    ]
    return reduce(DataFrame.union, audits)
