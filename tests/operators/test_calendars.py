from datetime import date, datetime

from starmart.functions.dates import DateRange
from starmart.operators.calendars import (
    add_calendar_attributes,
    fill_missing_days,
    filter_year,
    union_observed_dates,
)
from starmart.operators.ordering import sort_by_measure
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df

MONDAY = date(2024, 1, 1)
SUNDAY = date(2024, 1, 7)


def test_filter_year_respects_year_boundaries(spark):
    in_range = [(datetime(2024, 1, 1),), (datetime(2024, 12, 31, 23, 59, 59, 999999),)]
    out_of_range = [
        (datetime(2023, 12, 31, 23, 59, 59, 999999),),
        (datetime(2025, 1, 1),),
        (None,),
    ]
    df = make_df(spark, "at timestamp_ntz", in_range + out_of_range)
    assert rows(filter_year(df, "at", 2024)) == in_range


def test_union_observed_dates_deduplicates_without_filling_gaps(spark):
    first_df = make_df(
        spark, "a timestamp_ntz, b date", [(datetime(2024, 1, 1, 23), None)]
    )
    second_df = make_df(spark, "c date", [(MONDAY,), (SUNDAY,)])
    dates_df = union_observed_dates(
        spark, [(first_df, ["a", "b"]), (second_df, ["c", "absent"])]
    )
    assert sorted_rows(add_calendar_attributes(dates_df, "full_date")) == [
        (20240101, MONDAY, 2024, 1, 1, 1, 0, 0),
        (20240107, SUNDAY, 2024, 1, 1, 7, 6, 1),
    ]


def test_fill_missing_days_zero_fills_series_with_null_key(spark):
    counts_df = make_df(
        spark, "name string, day date, n bigint", [(None, MONDAY, 4), ("a", SUNDAY, 1)]
    )
    filled_df = fill_missing_days(
        counts_df, ["name"], "n", DateRange(MONDAY, date(2024, 1, 3))
    )
    assert sorted_rows(filled_df) == [(None, MONDAY, 4), (None, date(2024, 1, 2), 0)]


def test_sort_by_measure_breaks_ties_by_label_with_nulls_last(spark):
    report_df = make_df(
        spark, "label string, n int", [(None, 2), ("b", 2), ("c", 3), ("a", 2)]
    )
    assert rows(sort_by_measure(report_df, "n", "label")) == [
        ("c", 3),
        ("a", 2),
        ("b", 2),
        (None, 2),
    ]
