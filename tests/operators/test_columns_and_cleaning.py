from datetime import date, datetime

import pytest

from starmart.operators import cleaning
from starmart.operators.columns import (
    SchemaError,
    conform_columns,
    normalize_columns,
    require_columns,
    select_available,
)
from tests.support.compare import rows
from tests.support.frames import make_df


def test_column_names_are_normalized(spark):
    df = make_df(spark, "` User Id ` int, `A.b  C` int", [(1, 2)])
    assert normalize_columns(df).columns == ["user_id", "a.b__c"]


def test_normalize_columns_rejects_name_collisions(spark):
    with pytest.raises(SchemaError, match="user_id"):
        normalize_columns(make_df(spark, "`User Id` int, user_id int", []))


def test_require_columns_error_lists_missing_columns(spark):
    with pytest.raises(SchemaError, match="plans lacks .*: b, c"):
        require_columns(make_df(spark, "a int", []), ["a", "b", "c"], "plans")


def test_select_available_preserves_requested_order(spark):
    df = make_df(spark, "a int, secret int, b int", [])
    assert select_available(df, ["b", "absent", "a"]).columns == ["b", "a"]


def test_conform_columns_renames_first_matching_alias(spark):
    df = make_df(spark, "code string, long_code string", [("short", "long")])
    conformed_df = conform_columns(df, {"code": ("absent", "long_code", "code")})
    assert (conformed_df.columns, rows(conformed_df)) == (["code"], [("long",)])


def test_missing_column_uses_fallback_cast_to_string(spark):
    df = make_df(spark, "id int", [(7,)])
    conformed_df = conform_columns(
        df, {"code": ("id",), "name": ("label",)}, {"name": "code"}
    )
    assert rows(conformed_df.select("code", "name")) == [(7, "7")]


def test_cleaning_skips_missing_columns_and_handles_dotted_names(spark):
    df = make_df(
        spark, "`a.b` string, day string", [("NA", "2024-12-31T23:30:00-06:00")]
    )
    cleaned_df = cleaning.nullify_missing_markers(
        cleaning.coerce_dates(df, ["absent", "day"])
    )
    assert (cleaned_df.columns, rows(cleaned_df)) == (
        ["a.b", "day"],
        [(None, date(2024, 12, 31))],
    )


def test_coerce_dates_nullifies_sentinels_in_date_typed_columns(spark):
    df = make_df(
        spark, "day date", [(date(9999, 1, 1),), (date(2262, 4, 11),), (None,)]
    )
    assert rows(cleaning.coerce_dates(df, ["day"])) == [
        (None,),
        (date(2262, 4, 11),),
        (None,),
    ]


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2024-01-01 10:00:00", "2024-01-01 10:01:30.6", 1.51),
        ("2024-01-01 10:01:00", "2024-01-01 10:00:00", -1.0),
        ("2024-01-01 10:00:00", None, None),
        ("2024-03-10 02:30:00", "2024-03-10 03:10:00", 40.0),
        ("2024-03-10T01:50:00-05:00", "2024-03-10T03:10:00-04:00", 20.0),
        ("2024-03-10T01:50:00-05:00", "2024-03-10T03:10:00", 80.0),
        ("1677-09-22", "2262-04-11", 213502 * 1440.0),
    ],
)
def test_durations_use_utc_only_if_both_timestamps_have_offsets(
    spark, start, end, minutes
):
    durations_df = cleaning.add_durations(
        make_df(spark, "a string, b string", [(start, end)]), "a", "b"
    )
    assert durations_df.first().duration_minutes == pytest.approx(minutes)


def test_start_instant_is_normalized_to_utc(spark):
    data = [("2024-12-31T23:30:00-06:00", None), ("2024-12-31T23:30:00", None)]
    durations_df = cleaning.add_durations(
        make_df(spark, "a string, b string", data), "a", "b"
    )
    local_time = datetime(2024, 12, 31, 23, 30)
    assert rows(durations_df.select("a", "start_instant")) == [
        (local_time, datetime(2025, 1, 1, 5, 30)),
        (local_time, local_time),
    ]
