"""Parsing of timestamp strings from players' devices, and duration helpers.

The format is `yyyy-MM-dd`, optionally followed by `T` or a space, `HH:mm:ss`, up to six fractional
digits and a UTC offset. Values are parsed as local (wall-clock) time, so 23:30 on 31 December stays
in December regardless of the offset.
"""

import re
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date range of a nanosecond timestamp. Dates outside it, such as 9999-01-01 for "no end", are
# treated as sentinel values.
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

# Two-digit expiry years up to and including the pivot map to the 2000s, later ones to the 1900s.
CENTURY_PIVOT = 68

_DATE_PATTERN = r"\A *+(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6}+)?+"
_OFFSET_PATTERN = r"(?:[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00|Z)?+"
# Validates the whole string, but excludes the UTC offset from the match.
_LOCAL_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:{_TIME_PATTERN}(?={_OFFSET_PATTERN} *+\z)|(?= *+\z))"
)
_EXPIRY_PATTERN = r"\A *(?:0[1-9]|1[0-2])/\d\d *\z"


def is_date_text_between(text: Column, start: date, end: date) -> Column:
    """Check whether a timestamp string is in [start, end). ISO dates sort lexicographically."""
    return (text >= start.isoformat()) & (text < end.isoformat())


def has_date_in_range(text: Column) -> Column:
    """Check whether a well-formed timestamp string has an in-range date rather than a sentinel."""
    return is_date_text_between(
        F.ltrim(text), EARLIEST_DATE, LATEST_DATE + timedelta(days=1)
    )


def parse_any_date(text: Column) -> Column:
    """Parse the date of a timestamp string, including sentinel dates. Return null if malformed."""
    return F.when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Return the date part of `parse_wall_clock`, at about half the cost."""
    return F.when(has_date_in_range(text), parse_any_date(text))


def parse_wall_clock(text: Column) -> Column:
    """Parse a local timestamp, returning null for malformed, invalid or sentinel values."""
    in_range_text = F.when(has_date_in_range(text), text)
    return F.regexp_substr(in_range_text, F.lit(_LOCAL_TIMESTAMP_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def _may_match_format(text: Column, fmt: str) -> Column:
    """Check whether `text` contains the separators before any optional or quoted part of `fmt`.

    This is a cheap prefilter: Spark throws and catches an exception for every failed parse, which
    is far more expensive.
    """
    separators = re.findall("[-/.:,]", re.split(r"[\[']", fmt)[0])
    return reduce(and_, map(text.contains, sorted(set(separators))), F.lit(True))


def normalize_timestamp_text(text: Column, formats: Sequence[str]) -> Column:
    """Convert strings matching any Spark datetime pattern in `formats` to the standard format.

    Other strings are returned unchanged.
    """
    # Parse as UTC so that the session time zone cannot shift the local time.
    utc_text = F.concat(F.trim(text), F.lit(" Z"))
    parse_attempts = (
        F.when(
            _may_match_format(text, fmt),
            F.try_to_timestamp(utc_text, F.lit(f"{fmt} X")),
        )
        for fmt in formats
    )
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        F.coalesce(*parse_attempts)
    )
    return F.coalesce(
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).cast("string"), text
    )


def offset_minutes(text: Column) -> Column:
    """Return the UTC offset of a well-formed timestamp string in minutes, or null if absent."""
    suffix = F.substring(F.rtrim(text), -6, 6)
    hours, minutes = (F.substring(suffix, start, 2).try_cast("int") for start in (2, 5))
    abs_offset = F.when(F.substring(suffix, 4, 1) == ":", hours * 60 + minutes)
    return (
        F.when(suffix.startswith("-"), -abs_offset)
        .when(suffix.startswith("+"), abs_offset)
        .when(suffix.endswith("Z"), 0)
    )


def parse_expiry(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse an `MM/yy` expiry as the first day of that month. Return null for any other input."""
    month, year = (
        F.substring_index(text, "/", side).try_cast("int") for side in (1, -1)
    )
    century = F.when(year <= pivot, 2000).otherwise(1900)
    return F.when(
        text.rlike(_EXPIRY_PATTERN), F.make_date(century + year, month, F.lit(1))
    )


def minutes_interval(minutes: Column | int) -> Column:
    """Convert minutes to an interval that can be added to a timestamp."""
    return F.expr("INTERVAL 1 MINUTE") * minutes


def interval_minutes(interval: Column) -> Column:
    """Convert an interval to fractional minutes with a single division of whole microseconds."""
    return F.rint(interval.cast("decimal(18,6)").cast("double") * 1e6) / 60e6


def valid_duration_minutes(duration_col: str = "duration_minutes") -> Column:
    """Return the duration if it is non-null and non-negative, otherwise null."""
    return F.when(F.col(duration_col) >= 0, F.col(duration_col))


def sum_valid_minutes(duration_col: str = "duration_minutes") -> Column:
    """Sum a group's non-negative durations, returning 0 if it has none."""
    return F.sum(F.greatest(duration_col, F.lit(0.0)))
