"""Calendar arithmetic on dates and local timestamps."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class DateRange(NamedTuple):
    """A half-open date range from `first` (inclusive) to `until` (exclusive)."""

    first: date
    until: date

    @classmethod
    def year(cls, year: int) -> "DateRange":
        """Return the range covering one calendar year."""
        return cls(date(year, 1, 1), date(year + 1, 1, 1))

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.until - self.first).days

    def reaching_back(self, days: int) -> "DateRange":
        """Return the range extended backward by a lookback of `days` days."""
        return DateRange(self.first - timedelta(days=days), self.until)

    def from_month_start(self) -> "DateRange":
        """Return the range with its start truncated to the first day of the month."""
        return DateRange(self.first.replace(day=1), self.until)

    def holds(self, moment: Column) -> Column:
        """Check whether a date or local timestamp is in the range. Supports predicate pushdown."""
        return (moment >= F.lit(self.first)) & (moment < F.lit(self.until))


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month `offset` months after `month` (before it, if negative)."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def date_key(moment: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return F.year(moment) * 10_000 + F.month(moment) * 100 + F.dayofmonth(moment)


def is_weekend(moment: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(moment) >= 5


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def month_label(moment: Column | str) -> Column:
    """Format the month as `yyyy-MM`. Avoids `date_format`, which uses the session time zone."""
    return F.substring(F.to_date(moment).cast("string"), 1, 7)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_number(moment: Column | str) -> Column:
    """Return the whole hours since 1970-01-01 in the timestamp's local time."""
    return F.unix_date(F.to_date(moment)) * 24 + F.hour(moment)


def date_sequence(date_range: DateRange) -> Column:
    """Return an array of all dates in the range."""
    offsets = F.sequence(F.lit(0), F.lit(date_range.days - 1))
    return F.transform(
        offsets, lambda offset: F.date_add(F.lit(date_range.first), offset)
    )


def month_sequence(start_month: date, count: int) -> Column:
    """Return an array of the start dates of `count` consecutive months."""
    return F.array(
        *(F.lit(shift_month(start_month, offset)) for offset in range(count))
    )


def period_contains(
    day: Column, start_col: str = "start_date", end_col: str = "end_date"
) -> Column:
    """Check whether `day` is in the half-open period [start, end). A null end is unbounded."""
    return (F.col(start_col) <= day) & (
        F.col(end_col).isNull() | (F.col(end_col) > day)
    )
