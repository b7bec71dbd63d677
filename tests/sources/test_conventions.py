"""Tests for source conventions used to read exports from other systems. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starmart.cli import main
from starmart.operators.columns import SchemaError
from starmart.plans.warehouse.build import build_warehouse_from_csv
from starmart.sources.conventions import SourceConventions
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import PLANS, SESSIONS, SUBSCRIPTIONS
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df

STRING_ID_PLAN_CSVS = {
    "plan": "plan_id,payment_frequency_code,cost_amount\nP1,M,1.00\nP2,M,100.00\n",
    "user_plan": "user_registration_id,plan_id,start_date\n1,P1,2024-03-02\n",
}


def write_input_files(folder, **csv_texts: str) -> str:
    (folder / "in").mkdir()
    for name, text in csv_texts.items():
        (folder / "in" / f"{name}.csv").write_text(text)
    return str(folder / "in")


def cleaned(spark, name: str, columns: str, data, **conventions):
    df = make_df(
        spark, ", ".join(f"{column} string" for column in columns.split()), data
    )
    return Extracts.from_tables(
        spark, {name: df}, SourceConventions(**conventions)
    ).cleaned(name)


def test_undeclared_string_id_fails_build_with_column_name(spark, tmp_path):
    with pytest.raises(PySparkException, match=r"\.plan_id holds 'P\d'"):
        build_warehouse_from_csv(
            spark, write_input_files(tmp_path, **STRING_ID_PLAN_CSVS), f"{tmp_path}/out"
        )


def test_declared_string_ids_are_joined_and_published_unchanged(spark, tmp_path):
    main(
        [
            "build",
            write_input_files(tmp_path, **STRING_ID_PLAN_CSVS),
            f"{tmp_path}/out",
            "--text-id",
            "plan_id",
        ]
    )
    payments = spark.read.parquet(f"{tmp_path}/out/fact_payments.parquet")
    assert rows(payments.select("plan_id_x", "cost_amount")) == [
        ("P1", Decimal("1.00"))
    ]


def test_parses_float_formatted_ids_as_integers(spark):
    data = [("2.0", "7.00"), ("NA", "2.5"), (None, "x")]
    subscriptions = cleaned(spark, SUBSCRIPTIONS, "plan_id payment_detail_id", data)
    assert rows(subscriptions) == [(2, 7), (None, None), (None, None)]


def test_custom_time_formats_parse_as_local_time_with_default_validation(spark):
    expected = {
        " 02/03/2024 10:15 ": datetime(2024, 3, 2, 10, 15),
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "29/02/2024": datetime(2024, 2, 29),
        "2024-12-31T23:30:00-06:00": datetime(2024, 12, 31, 23, 30),
        **dict.fromkeys(
            ["30/02/2024", "2/3/2024", "01/01/9999", "01/01/2024 24:00", "01/01/24"]
        ),
    }
    formats = ("dd/MM/yyyy HH:mm", "dd/MM/yyyy")
    data = [(text,) for text in expected]
    sessions = cleaned(spark, SESSIONS, "start_datetime", data, time_formats=formats)
    assert [start for (start,) in rows(sessions)] == list(expected.values())
    subscriptions = cleaned(
        spark, SUBSCRIPTIONS, "start_date", data[:1], time_formats=formats
    )
    assert rows(subscriptions) == [(date(2024, 3, 2),)]
    assert rows(cleaned(spark, SUBSCRIPTIONS, "start_date", data[:1])) == [(None,)]


def test_custom_missing_markers_extend_defaults(spark):
    data = [("#N/A", "#N/A"), ("1", "NULL")]
    plans = cleaned(spark, PLANS, "line_no plan_id", data, missing_markers=["#N/A"])
    assert sorted_rows(plans) == [(None, None), (1, None)]


def test_infers_types_of_unknown_columns_when_enabled(spark):
    data = [
        ("007", " 1", "1", "TRUE", "1", "NA"),
        ("8", "NA", "2e3", " false", "true", None),
    ]
    columns = "channel_code level ratio flag mixed unused"
    sessions = cleaned(spark, SESSIONS, columns, data, infer_types=True)
    dtypes = [dtype for _, dtype in sessions.dtypes]
    assert dtypes == ["string", "bigint", "double", "boolean", "string", "string"]
    assert rows(sessions.drop("unused")) == [
        ("007", 1, 1.0, True, "1"),
        ("8", None, 2000.0, False, "true"),
    ]


def test_sessions_without_start_column_build_when_allowed_but_fail_checks(
    spark, tmp_path
):
    input_dir = write_input_files(
        tmp_path,
        user_play_session="play_session_id,end_datetime,channel_code\n1,2024-05-01,W\n",
        channel_code="channel_code,english_description\nW,Web\n",
    )
    with pytest.raises(SchemaError, match="start_datetime"):
        build_warehouse_from_csv(spark, input_dir, f"{tmp_path}/out")

    lenient = SourceConventions(sessions_need_start=False)
    result = build_warehouse_from_csv(
        spark, input_dir, f"{tmp_path}/out", conventions=lenient
    )
    assert result.tables["fact_play_session"].count() == 1 and not result.reports
    assert [check for check, passed in rows(result.checks) if not passed] == [
        "fact_play_session.start_date_key >=95% coverage",
        "fact_play_session has duration_minutes",
    ]
