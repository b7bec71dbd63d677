from datetime import date, datetime

import pytest

from starmart.operators import joins
from tests.support.compare import sorted_rows
from tests.support.frames import make_df


@pytest.fixture
def fact(spark):
    return make_df(spark, "code string", [("A",), ("unknown",), (None,)])


@pytest.fixture
def dim(spark):
    data = [("A", 1, "old"), ("A", 2, None), (None, 3, "not recorded")]
    return make_df(spark, "code string, line_no bigint, label string", data)


def test_left_enrich_fans_out_and_is_null_safe(fact, dim):
    assert sorted_rows(joins.left_enrich(fact, dim, "code").drop("label")) == [
        (None, 3),
        ("A", 1),
        ("A", 2),
        ("unknown", None),
    ]


def test_null_safe_matching_can_be_disabled(fact, dim):
    enriched_df = joins.left_enrich(fact, dim, "code", nulls_match=False)
    assert sorted_rows(enriched_df)[0] == (None, None, None)


def test_overlapping_columns_get_suffixes(dim):
    joined_df = joins.left_join_suffixed(dim.drop("label"), dim, "code", ("", "_other"))
    assert joined_df.columns == ["code", "line_no", "line_no_other", "label"]


def test_lookup_surrogate_key_uses_max_key_without_fan_out(fact, dim):
    keyed_df = joins.lookup_surrogate_key(fact, dim, "code", "line_no")
    assert sorted_rows(keyed_df) == [(None, 3), ("A", 2), ("unknown", None)]


def test_lookup_label_uses_last_row_even_if_label_is_null(fact, dim):
    labelled_df = joins.lookup_label(fact, dim, "code", "label")
    assert sorted_rows(labelled_df) == [
        (None, "not recorded"),
        ("A", None),
        ("unknown", None),
    ]


@pytest.mark.parametrize("nulls_match", [True, False])
def test_membership_flag_is_never_null_and_does_not_fan_out(fact, dim, nulls_match):
    flagged_df = joins.add_membership_flag(
        fact, "code", dim.select("code"), "ok", nulls_match=nulls_match
    )
    assert sorted_rows(flagged_df) == [
        (None, nulls_match),
        ("A", True),
        ("unknown", False),
    ]


def test_semi_join_excludes_null_keys(fact, dim):
    assert sorted_rows(joins.semi_join_on_key(fact, dim, "code")) == [("A",)]


def test_dates_missing_from_calendar_get_null_keys(spark):
    calendar_df = make_df(
        spark, "date_key int, full_date date", [(17, date(2024, 1, 1))]
    )
    fact_df = make_df(
        spark, "a timestamp_ntz, b date", [(datetime(2024, 1, 1, 23), date(2024, 1, 2))]
    )
    keyed_df = joins.lookup_date_keys(
        fact_df, calendar_df, {"a": "a_key", "b": "b_key", "c": "c_key"}
    )
    assert sorted_rows(keyed_df.drop("a", "b")) == [(17, None)]
