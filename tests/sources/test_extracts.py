"""Tests for loading extracts. All personal and payment data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from starmart.functions.dates import DateRange
from starmart.operators.columns import SchemaError
from starmart.plans.warehouse.receipts import profile_columns
from starmart.sources.extracts import Extracts
from starmart.sources.formats import write_csv
from starmart.sources.layouts import (
    EXTRACT_SCHEMAS,
    PAYMENT_DETAILS,
    PLANS,
    REGISTRATIONS,
    SESSIONS,
)
from tests.support.compare import assert_same_table, rows, sorted_rows
from tests.support.frames import make_extracts


def load_csv_extracts(spark, folder, **csv_texts: str) -> Extracts:
    for name, text in csv_texts.items():
        (folder / f"{name}.csv").write_text(text)
    return Extracts.from_csv(spark, str(folder))


def test_csv_and_parquet_inputs_produce_same_cleaned_tables(spark, odd, tmp_path):
    parquet_extracts = Extracts.from_parquet(spark, odd)
    for name in EXTRACT_SCHEMAS:
        raw_df = parquet_extracts.raw(name)
        reordered_df = raw_df.select(*reversed(raw_df.columns))
        headers = [
            f" {column.replace('_', ' ').title()} " for column in reordered_df.columns
        ]
        write_csv(reordered_df.toDF(*headers), f"{tmp_path}/{name}.csv")
    csv_tables = Extracts.from_csv(spark, str(tmp_path)).all_cleaned()
    assert list(csv_tables) == list(EXTRACT_SCHEMAS)
    for name, expected in parquet_extracts.all_cleaned().items():
        assert_same_table(csv_tables[name].select(*expected.columns), expected)


def test_resolves_file_and_column_aliases_and_adds_line_numbers(spark, tmp_path):
    text = "plan_id,frequency_code,cost_amount,extra\n2,M,1.999,NA\nNULL,Y,free,kept\n"
    plans = load_csv_extracts(spark, tmp_path, plan=text).cleaned(PLANS)
    assert plans.columns == [
        "line_no",
        "plan_id",
        "payment_frequency_code",
        "cost_amount",
        "extra",
    ]
    assert sorted_rows(plans) == [
        (1, 2, "M", Decimal("2.00"), None),
        (2, None, "Y", None, "kept"),
    ]


def test_card_digits_are_preserved_as_strings(spark, tmp_path):
    text = "payment_method_value,payment_method_expiry\n0042,10/98\n"
    details = load_csv_extracts(spark, tmp_path, user_payment_detail=text).cleaned(
        PAYMENT_DETAILS
    )
    assert rows(details) == [(1, "0042", date(1998, 10, 1))]


def test_missing_extracts_and_optional_columns_are_skipped(spark, tmp_path):
    extracts = load_csv_extracts(
        spark, tmp_path, user_registration="user_id,email\n1,alice@x\n2,NA\n"
    )
    assert sorted_rows(profile_columns(spark, extracts.all_cleaned())) == [
        (REGISTRATIONS, "email", "string", 2, 1),
        (REGISTRATIONS, "email_masked", "string", 2, 1),
        (REGISTRATIONS, "line_no", "bigint", 2, 0),
        (REGISTRATIONS, "user_id", "bigint", 2, 0),
    ]
    assert extracts.optional(SESSIONS) is None
    with pytest.raises(FileNotFoundError, match=SESSIONS):
        extracts.sessions()


@pytest.mark.parametrize("text", ["play_session_id,start_datetime\n1,2024-01-01\n", ""])
def test_schema_error_names_missing_required_column(spark, tmp_path, text):
    with pytest.raises(SchemaError, match="user_play_session lacks .*channel_code"):
        load_csv_extracts(spark, tmp_path, user_play_session=text)


def test_corrupt_extract_is_not_treated_as_missing(spark, tmp_path):
    (tmp_path / f"{SESSIONS}.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Py4JJavaError):
        Extracts.from_parquet(spark, str(tmp_path)).optional(SESSIONS)


def test_date_range_filter_handles_whitespace_and_ignores_utc_offsets(spark):
    in_range = [
        " 2024-06-01 ",
        "2024-01-01T00:00:00+14:00",
        "2024-12-31T23:30:00-06:00",
    ]
    out_of_range = [" 2023-06-01", "2025-01-01", "2024-02-30", None]
    start_times = in_range + out_of_range
    records = [
        {"play_session_id": i, "start_datetime": start}
        for i, start in enumerate(start_times)
    ]
    sessions = make_extracts(spark, user_play_session=records).sessions(
        DateRange.year(2024)
    )
    assert sorted_rows(sessions.select("play_session_id")) == [(0,), (1,), (2,)]
