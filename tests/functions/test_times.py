from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import (
    DateRange,
    date_key,
    hour_number,
    month_label,
    shift_month,
)
from starmart.functions.times import (
    offset_minutes,
    parse_date,
    parse_expiry,
    parse_wall_clock,
    normalize_timestamp_text,
)
from tests.support.frames import evaluate_column_function, settings
from tests.support.plans import get_physical_plan


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_timestamps_parse_as_wall_clock_in_any_session_time_zone(spark, zone):
    expected = {
        "2024-12-31T23:30:00.000-06:00": datetime(2024, 12, 31, 23, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2011-12-30T01:02:03.000004Z ": datetime(2011, 12, 30, 1, 2, 3, 4),
        "2024-02-29T00:00:00.5+18:00": datetime(2024, 2, 29, 0, 0, 0, 500000),
        "1677-09-22": datetime(1677, 9, 22),
        "2262-04-11T23:59:59": datetime(2262, 4, 11, 23, 59, 59),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_column_function(spark, parse_wall_clock, expected) == expected
        dates = evaluate_column_function(spark, parse_date, expected)
    assert dates == {text: timestamp.date() for text, timestamp in expected.items()}


def test_malformed_invalid_and_sentinel_timestamps_parse_to_null(spark):
    # Synthetic invalid timestamps.
    expected = dict.fromkeys(
        [
            None,
            "junk",
            "2024",
            "2024-3-2",
            "2024-03-02Tjunk",
            "2024-03-02Z",
            "2024-03-02T10:00",
            "2024-03-02  10:00:00",
            "2024-03-02T10:00:00.1234567",
            "2024-03-02T10:00:00 Z",
            "2024-03-02T10:00:00+0100",
            "2024-03-02T10:00:00+18:01",
            "2024-03-02T10:00:00\n",
            "2024-02-30",
            "2100-02-29",
            "2024-03-02T24:00:00",
            "2024-03-02T23:59:60",
            "1677-09-21T23:59:59",
            "2262-04-12",
            "9999-01-01T00:00:00.000-06:00",
        ]
    )
    assert evaluate_column_function(spark, parse_wall_clock, expected) == expected
    assert evaluate_column_function(spark, parse_date, expected) == expected


def test_offset_minutes_returns_utc_offset_or_null_if_absent(spark):
    expected = {
        "2024-03-02T10:00:00Z": 0,
        "2024-03-02T10:00:00.25+05:30 ": 330,
        "2024-03-02 10:00:00-00:30": -30,
        "2024-03-02T10:00:00": None,
        "2024-03-02T10:00:00.12": None,
        "2024-03-02": None,
    }
    assert evaluate_column_function(spark, offset_minutes, expected) == expected


def test_parse_expiry_returns_month_start_on_both_sides_of_pivot_year(spark):
    expected = {
        "12/26": date(2026, 12, 1),
        " 01/68 ": date(2068, 1, 1),
        "10/69": date(1969, 10, 1),
    }
    expected |= dict.fromkeys(["13/26", "00/26", "4/27", "05/2027", "05-27", "", None])
    assert evaluate_column_function(spark, parse_expiry, expected) == expected


def test_calendar_fields_are_correct_on_day_skipped_by_session_time_zone(spark):
    timestamp = datetime(1994, 12, 31, 12)
    expected = {month_label: "1994-12", date_key: 19941231, hour_number: 9130 * 24 + 12}
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        for function, value in expected.items():
            assert evaluate_column_function(
                spark, function, [timestamp], "timestamp_ntz"
            ) == {timestamp: value}


def test_date_range_and_shift_month_cross_year_boundaries():
    assert DateRange.year(2024).days == 366
    assert DateRange.year(2024).reaching_back(1).first == date(2023, 12, 31)
    assert shift_month(date(2024, 12, 31), 3) == date(2025, 3, 1)
    assert shift_month(date(2024, 1, 15), -1) == date(2023, 12, 1)


@pytest.mark.parametrize(
    ("form", "text", "clock"),
    [
        ("dd/MM/yyyy HH:mm", " 02/03/2024 10:15 ", "10:15:00"),
        ("dd.MM.yyyy[ HH:mm]", "02.03.2024", "00:00:00"),
        ("dd/MM/yyyy 'at:' HH", "02/03/2024 at: 10", "10:00:00"),
        ("yyyyMMdd", "20240302", "00:00:00"),
        ("yyyy-dd-MM", "2024-02-03", "00:00:00"),
    ],
)
def test_normalize_timestamp_text_reformats_only_matching_values(
    spark, form, text, clock
):
    # Synthetic invalid timestamps, plus one that is already in the standard format.
    unchanged = [
        None,
        "",
        "soon",
        "//.:-",
        "30/02/2024 10:15",
        "2024-12-31T23:30:00-06:00",
    ]
    expected = {text: f"2024-03-02 {clock}"} | dict(zip(unchanged, unchanged))
    assert (
        evaluate_column_function(
            spark, lambda value: normalize_timestamp_text(value, [form]), expected
        )
        == expected
    )


def test_normalize_timestamp_text_checks_separators_before_parsing(spark):
    normalized = normalize_timestamp_text(
        F.col("id").cast("string"), ["dd/MM/yyyy HH:mm"]
    )
    before_parsing, _, _ = get_physical_plan(
        spark.range(1).select(normalized)
    ).partition("gettimestamp")
    assert before_parsing.count("Contains(") == 2
