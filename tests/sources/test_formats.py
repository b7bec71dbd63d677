from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starmart.sources.formats import write_parquet, write_with_quarantine
from starmart.sources.publishing import publish_csv, publish_tables, replacing_outputs
from tests.support.compare import assert_same_table, sorted_rows
from tests.support.frames import make_df

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    " padded ",
    " ",
    "a,b",
    'a "q" b',
    '"',
    '""',
    '"quoted"',
    "back\\",
    'back\\"quote',
    "two\nlines",
    "two\r\nlines",
    "return\ronly",
    "ends\r",
    "\n",
    "#comment",
    "tab\t",
    "nul\0",
    "\ufeffmark",
    "é名😀",
    "x" * 20_000,
    None,
]


def test_published_table_round_trips_in_both_formats(spark, tmp_path):
    values = (
        datetime(1677, 9, 22, 2, 30, 0, 1),
        date(2024, 2, 29),
        Decimal("-0.10"),
        1 / 3,
        True,
    )
    data = [(text, *values, text) for text in EDGE_CASE_TEXTS] + [(None,) * 7]
    schema = "a string, b timestamp_ntz, c date, d decimal(18,2), e double, f boolean, z string"
    df = make_df(spark, schema, data)
    for _ in range(2):
        published = publish_tables(spark, {"table": df}, str(tmp_path))["table"]
    for published_df in published:
        assert sorted_rows(published_df) == sorted_rows(df)
        assert published_df.dtypes == df.dtypes


def test_empty_tables_are_skipped_but_empty_reports_are_written(spark, tmp_path):
    empty_df = make_df(spark, "label string, n int", [])
    assert publish_tables(spark, {"table": empty_df}, str(tmp_path)) == {}
    assert_same_table(
        publish_csv(spark, {"report": empty_df}, str(tmp_path))["report"], empty_df
    )
    assert [path.name for path in tmp_path.iterdir()] == ["report.csv"]
    assert [part.read_text() for part in tmp_path.glob("report.csv/part-*")] == [
        "label,n\n"
    ]


def test_publish_propagates_write_errors(spark, tmp_path):
    file_path = tmp_path / "file"
    file_path.touch()
    with pytest.raises(Py4JJavaError):
        publish_tables(spark, {"table": spark.range(1)}, str(file_path))


@pytest.mark.parametrize("target", ["", "/table", "/table/part=0"])
def test_write_rejects_path_overlapping_input(spark, tmp_path, target):
    df = write_parquet(
        spark.range(3).withColumn("part", F.lit(0)), f"{tmp_path}/table", "part"
    )
    with pytest.raises(ValueError, match="holds the input"):
        write_parquet(df, f"{tmp_path}{target}")
    assert df.count() == 3


def test_write_with_quarantine_routes_each_row_to_one_partition(spark, tmp_path):
    df = make_df(spark, "id int, ok boolean", [(1, True), (2, False), (3, None)])
    write_with_quarantine(df, F.col("ok"), str(tmp_path))
    for outcome, ids in {"accepted": [(1,)], "quarantine": [(2,), (3,)]}.items():
        assert (
            sorted_rows(
                spark.read.parquet(f"{tmp_path}/outcome={outcome}").select("id")
            )
            == ids
        )


def test_archives_stale_outputs_and_preserves_unmanaged_files(spark, tmp_path):
    def run_job(
        candidate_outputs: set[str], *names: str, interrupt: bool = False
    ) -> None:
        with replacing_outputs(spark, str(tmp_path), candidate_outputs) as written:
            for name in names:
                (tmp_path / name).write_text("output")
            if interrupt:
                raise InterruptedError
            written.update(names)

    (tmp_path / "theirs").write_text("not ours")
    run_job({"report"}, "report")
    with pytest.raises(InterruptedError):
        run_job({"a", "b", "theirs"}, "a", "b", interrupt=True)
    run_job({"a", "b", "theirs"}, "a")
    assert sorted(path.name for path in tmp_path.glob("[a-z]*")) == [
        "a",
        "report",
        "theirs",
    ]
    assert [path.name for path in tmp_path.glob("_retired/*/*")] == ["b"]
