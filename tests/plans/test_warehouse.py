"""Test the star schema and the end-to-end warehouse build. All personal data is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.cli import main
from starmart.operators.checks import Check
from starmart.plans.warehouse import build, dimensions, facts, queries, reports
from starmart.plans.warehouse.build import build_star, build_warehouse_from_csv
from starmart.plans.warehouse.receipts import control_totals
from starmart.sources.conventions import SourceConventions
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import SESSIONS, STATUSES
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_extracts, make_df

INPUT_CSVS = {
    "channel_code": "play_session_channel_code,english_description\nW,Web\nP,Phone\n",
    "status_code": "play_session_status_code,english_description\nZ,Done\nA,Quit\n",
    "plan": "plan_id,payment_frequency_code,cost_amount\n1,M,5.00\n2,Y,40\n2,Y,50\n",
    "plan_payment_frequency": "frequency_code,english_description\nM,Monthly\nY,Yearly\n",
    "user": 'user_id,ip_address,email\n8,192.0.2.1,""\n3,192.0.2.2,kim.lee@x.example\n',
    "user_registration": (
        "user_registration_id,user_id,username,email\n1,3,kim,kim.lee@x.example\n"
    ),
    "user_plan": (
        "user_registration_id,plan_id,start_date,end_date\n"
        "1,1,2023-01-31T00:00:00.000-06:00,2023-06-30T00:00:00.000-06:00\n"
        "1,2,2023-07-01T00:00:00.000-06:00,9999-01-01T00:00:00.000-06:00\n"
    ),
    "user_play_session": (
        "Play Session Id,Start Datetime,End Datetime,Channel Code,Play Session Status Code\n"
        "1,2023-01-31T10:00:00,2023-01-31T10:30:00,W,A\n"
        "2,2023-03-01T10:00:00,,P,Z\n"
        "3,2023-03-01T11:00:00,,P,Z\n"
    ),
}
SESSION_OUTPUTS = {
    "fact_play_session",
    "sessions_by_channel_2023",
    "monthly_sessions_2023",
    "monthly_sessions_forecast_2024",
}
REVENUE_REPORTS = {"monthly_revenue_2023", "monthly_revenue_forecast_2024"}
SUBSCRIPTION_OUTPUTS = REVENUE_REPORTS | {
    "fact_subscription",
    "fact_payments",
    "plan_mix_and_revenue_2023",
}


@pytest.fixture
def deliver(tmp_path):
    def write_inputs(names) -> str:
        (tmp_path / "in").mkdir()
        for name in names:
            (tmp_path / "in" / f"{name}.csv").write_text(INPUT_CSVS[name])
        return str(tmp_path / "in")

    return write_inputs


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_csv_lines(folder, name: str) -> list[str]:
    parts = sorted(folder.glob(f"{name}.csv/part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def test_rerun_after_interruption_does_not_duplicate_outputs(
    spark, deliver, out, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    input_dir = deliver(INPUT_CSVS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "publish_csv", interrupt)
        build_warehouse_from_csv(spark, input_dir, str(out), 2023)
    assert json.loads((out / "_outputs.json").read_text()) == {"complete": False}

    warehouse = build_warehouse_from_csv(spark, input_dir, str(out), 2023)
    assert sorted_rows(control_totals(spark, warehouse.outputs)) == [
        ("data_quality_checks", 11, 10),
        ("dim_channel", 2, 3),
        ("dim_date", 4, 20230131 + 20230301 + 20230630 + 20230701),
        ("dim_plan", 3, 6),
        ("dim_status", 2, 3),
        ("dim_user", 2, 3),
        ("fact_payments", 2, 55),
        ("fact_play_session", 3, 5),
        ("fact_subscription", 2, 4),
        ("monthly_revenue_2023", 2, 55),
        ("monthly_revenue_forecast_2024", 12, pytest.approx(12 * 50 + 45 * 78)),
        ("monthly_sessions_2023", 2, 3),
        ("monthly_sessions_forecast_2024", 12, pytest.approx(12 * 2 + 78)),
        ("plan_mix_and_revenue_2023", 2, 2),
        ("sessions_by_channel_2023", 2, 3),
    ]
    assert sorted_rows(warehouse.tables["dim_user"]) == [
        (1, 8, None, None),
        (2, 3, "kim", "k*****e@x.example"),
    ]
    by_channel = read_csv_lines(out, "sessions_by_channel_2023")
    assert by_channel == ["channel_name,sessions_2023", "Phone,2", "Web,1"]
    checks = read_csv_lines(out, "data_quality_checks")
    assert checks[:2] == ["check,passed", "dim_date not empty,true"]
    assert checks[7] == "dim_plan.plan_id unique,false"
    assert json.loads((out / "_outputs.json").read_text())["outputs"] == list(
        warehouse.outputs
    )


def test_builds_remaining_outputs_when_sessions_are_missing(spark, deliver, out):
    input_dir = deliver(INPUT_CSVS.keys() - {SESSIONS})
    warehouse = build_warehouse_from_csv(spark, input_dir, str(out), 2023)
    assert len(warehouse.outputs) == 11 and warehouse.checks.count() == 8
    assert not SESSION_OUTPUTS & {path.stem for path in out.iterdir()}


@pytest.mark.parametrize(
    ("changed", "gone"),
    [
        ({SESSIONS: None}, SESSION_OUTPUTS),
        (
            {"user_plan": "user_registration_id,plan_id,start_date\n"},
            SUBSCRIPTION_OUTPUTS,
        ),
        (
            {"user_plan": "user_registration_id,plan_id,start_date\n1,1,2023-05-01"},
            REVENUE_REPORTS,
        ),
    ],
)
def test_rerun_with_reduced_input_retires_stale_outputs(
    spark, deliver, out, changed, gone
):
    initial = build_warehouse_from_csv(spark, deliver(INPUT_CSVS), str(out), 2023)
    (out / "notes.txt").write_text("not an output")
    reduced_dir = out.parent / "smaller"
    reduced_dir.mkdir()
    for name, text in (INPUT_CSVS | changed).items():
        if text is not None:
            (reduced_dir / f"{name}.csv").write_text(text)

    build_warehouse_from_csv(spark, str(reduced_dir), str(out), 2023)
    assert {
        path.stem for path in out.glob("[a-z]*")
    } == initial.outputs.keys() - gone | {"notes"}
    assert {path.stem for path in out.glob("_retired/*/*")} == gone


@pytest.mark.parametrize(
    ("columns", "records", "days"),
    [
        (
            "start_datetime,end_datetime,registration_date",
            [
                *["1,W,2023-01-31T23:30:00,2023-02-01T00:10:00,"] * 2,
                ",,2023-03-01,9999-01-01,2020-05-05",
                "2,X,soon,2023-04-02,",
                ",,,,",
            ],
            [20200505, 20230131, 20230201, 20230301, 20230402],
        ),
        ("end_datetime", ["1,W,2023-02-01", "2,W,"], [20230201]),
        ("total_score", ["1,W,5"], []),
    ],
)
def test_dim_date_covers_all_dates_in_edge_case_sessions(
    spark, deliver, out, columns, records, days
):
    input_dir = deliver(["channel_code"])
    header = f"play_session_id,channel_code,{columns}"
    (out.parent / "in" / f"{SESSIONS}.csv").write_text("\n".join([header, *records]))
    lenient = SourceConventions(sessions_need_start=False)
    tables = build_warehouse_from_csv(
        spark, input_dir, str(out), 2023, conventions=lenient
    ).tables
    dim_date_df = tables.get("dim_date", dimensions.dim_date(spark, []))
    assert [key for key, *_ in sorted_rows(dim_date_df)] == days
    assert tables["fact_play_session"].count() == len(records)


@pytest.mark.parametrize("empty_lists", [[], ["channel_code", "plan"]])
def test_facts_keep_rows_with_missing_or_empty_lookup_tables(
    spark, deliver, out, empty_lists
):
    input_dir = deliver([SESSIONS, "user_plan"])
    for name in empty_lists:
        (out.parent / "in" / f"{name}.csv").write_text(INPUT_CSVS[name].splitlines()[0])
    warehouse = build_warehouse_from_csv(
        spark, input_dir, str(out), 2023, validate=False
    )
    totals = sorted_rows(control_totals(spark, warehouse.outputs, warehouse.tally))
    payments = [("fact_payments", 2, 0)] if empty_lists else []
    assert totals[1:] == [
        *payments,
        ("fact_play_session", 3, 0),
        ("fact_subscription", 2, 0),
    ]


def test_empty_input_writes_only_the_failed_dim_date_check(spark, deliver, out):
    warehouse = build_warehouse_from_csv(spark, deliver([]), str(out))
    assert list(warehouse.outputs) == ["data_quality_checks"]
    assert rows(warehouse.checks) == [("dim_date not empty", False)]


def test_cli_builds_without_validation(spark, deliver, out, capsys):
    main(["build", deliver([STATUSES]), str(out), "--no-validate"])
    written = sorted(path.name for path in out.glob("[a-z]*"))
    assert written == ["dim_status.csv", "dim_status.parquet"]
    assert "dim_status" in capsys.readouterr().out


def test_cli_runs_query_for_given_year(spark, odd, out):
    main(["run", "monthly_sessions", odd, "--year", "2023", "--save", str(out)])
    saved_df = spark.read.parquet(str(out))
    assert sorted_rows(saved_df) == rows(queries.monthly_sessions(spark, odd, 2023))
    with pytest.raises(SystemExit, match="takes no --year"):
        main(["run", "dim_date", odd, "--year", "2023"])


@pytest.mark.parametrize("query", [queries.publish_tables, queries.insights])
def test_publishing_empty_input_retires_previous_outputs(spark, odd, empty, out, query):
    for folder in (odd, empty):
        query(spark, folder, output=str(out))
    assert not list(out.glob("[a-z]*")) and list(out.glob("_retired/*/*"))


def test_quality_report_includes_custom_checks(spark, empty, out):
    custom_check = Check("scores are small", spark.range(5), F.max("id") < 3)
    report = queries.quality_report(spark, empty, str(out), lambda _: [custom_check])
    assert rows(report) == [
        (1, "dim_date not empty", False),
        (12, "scores are small", False),
    ]
    assert read_csv_lines(out, "data_quality_checks")[-1] == "scores are small,false"


def test_custom_checks_receive_published_tables(spark, deliver, out, caplog):
    def build_custom_checks(tables):
        return [Check("two statuses", tables["dim_status"], F.max("status_key") == 2)]

    extracts = Extracts.from_csv(spark, deliver([STATUSES]))
    warehouse = build.build_warehouse(
        extracts, str(out), extra_checks=build_custom_checks
    )
    assert rows(warehouse.checks)[-1] == ("two statuses", True)
    assert SESSIONS in caplog.text


def test_single_month_of_data_skips_monthly_reports_and_forecasts(spark):
    star = build_star(
        make_extracts(
            spark,
            user_play_session=[{"start_datetime": "2024-05-01"}],
            channel_code=[{"english_description": "Not recorded"}],
            user_plan=[{"plan_id": 1, "start_date": "2024-05-01"}],
            plan_catalog=[{"plan_id": 1, "cost_amount": "abc"}],
        )
    )
    assert {
        name: rows(report)
        for name, report in reports.build_reports(spark, star, 2024).items()
    } == {
        "sessions_by_channel_2024": [("Not recorded", 0)],
        "plan_mix_and_revenue_2024": [("Other/Unknown", 0)],
    }
    monthly_df = reports.monthly_revenue(star["fact_payments"], 2024)
    assert rows(monthly_df) == [("2024-05", Decimal(0))]
    assert rows(reports.gross_revenue(monthly_df)) == [(None,)]


def test_dim_date_without_date_columns_is_empty_but_keeps_schema(spark, odd):
    dim_date_df = dimensions.dim_date(spark, [spark.range(3)])
    assert (
        dim_date_df.isEmpty()
        and dim_date_df.dtypes == queries.dim_date(spark, odd).dtypes
    )


@pytest.mark.parametrize(
    ("builder", "columns", "expected"),
    [
        (
            dimensions.dim_channel,
            ("channel_name", "channel_code"),
            (1, "second", "first"),
        ),
        (
            dimensions.dim_channel,
            ("title", "play_session_channel_code"),
            (1, "second", "first"),
        ),
        (
            dimensions.dim_channel,
            ("play_session_channel_code", "other"),
            (1, "first", "first"),
        ),
        (dimensions.dim_status, ("other", "status_code"), (1, "second", "second")),
        (
            dimensions.dim_status,
            ("status_code", "play_session_status_code"),
            (1, "second", "second"),
        ),
        (
            dimensions.dim_status,
            ("ending", "english_description"),
            (1, "first", "second"),
        ),
        (dimensions.dim_status, ("ending", "other"), (1, "first", "first")),
    ],
)
def test_dimensions_accept_lookup_schema_variants(spark, builder, columns, expected):
    lookup_df = make_df(spark, "n int, a string, b string", [(1, "first", "second")])
    assert rows(builder(lookup_df.toDF("line_no", *columns))) == [expected]


def test_dim_plan_keeps_extra_columns_and_needs_no_frequency_lookup(spark):
    records = [(9, 1, "b"), (4, 1, "a")]
    plans_df = make_df(spark, "line_no int, plan_id int, `promo.code` string", records)
    assert sorted_rows(dimensions.dim_plan(plans_df)) == [(1, 1, "a"), (2, 1, "b")]


def test_frequency_label_falls_back_to_second_column_without_english_description(spark):
    code_ddl = "payment_frequency_code string"
    frequencies = make_df(
        spark, f"line_no int, {code_ddl}, libelle string", [(1, "M", "Mensuel")]
    )
    labelled = facts.with_frequency_labels(
        make_df(spark, code_ddl, [("M",)]), frequencies
    )
    assert rows(labelled) == [("M", "Mensuel")]


def test_session_fact_keeps_extra_columns_and_uses_supplied_date_dimension(spark):
    schema = "start_datetime string, end_datetime string, play_session_status_code string, x int"
    sessions = make_df(spark, schema, [("2024-01-01", "2024-01-02", "A", 5)])
    fact = facts.fact_play_session(
        Extracts.from_tables(spark, {SESSIONS: sessions}).sessions(),
        dim_status=make_df(spark, "status_key bigint, status_code string", [(4, "A")]),
        calendar=make_df(
            spark, "date_key int, full_date date", [(1, date(2024, 1, 1))]
        ),
    )
    assert rows(fact.drop("start_datetime", "end_datetime")) == [
        ("A", 5, 1, None, 4, 1440.0)
    ]
