"""Standard sort orders for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def descending_sort_keys(measure: str, label: str) -> list[Column]:
    """Return sort keys for measure descending, then label ascending with nulls last."""
    return [F.desc(measure), F.asc_nulls_last(label)]


def sort_by_measure(report: DataFrame, measure: str, label: str) -> DataFrame:
    """Sort a report by `descending_sort_keys`."""
    return report.orderBy(*descending_sort_keys(measure, label))


def sort_chronological(report: DataFrame, period: str) -> DataFrame:
    """Sort a report by a date or `yyyy-MM` column, earliest first."""
    return report.orderBy(F.asc_nulls_last(period))
