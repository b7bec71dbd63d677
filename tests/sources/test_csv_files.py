"""Tests that CSV parsing is consistent across file sizes and split sizes. All data is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.columns import SchemaError
from starmart.runtime import workspace
from starmart.sources import csv_files
from starmart.sources.csv_files import MalformedCsvError, read_csv
from tests.support.compare import rows, sorted_rows
from tests.support.frames import settings

LONG_TEXT = "x" * 1000
LARGE_FILLER = f"more,{LONG_TEXT}\n" * 1200


def write_csv_file(tmp_path, text: str, name: str = "table.csv") -> str:
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


def override_max_partition_bytes(spark, max_bytes: int):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_header_and_quoted_fields(spark, tmp_path, line_end):
    lines = [
        '\ufeff User Id ,"Note"',
        '1,"a ""q"", b"',
        '2,""',
        '3,"two\nlines"',
        "4, c:\\",
        "5",
    ]
    df = read_csv(spark, write_csv_file(tmp_path, line_end.join(lines)))
    assert df.columns == ["user_id", "note"]
    notes = [note for _, note in sorted_rows(df)]
    assert notes == ['a "q", b', None, "two\nlines", " c:\\", None]


@pytest.mark.parametrize("header", ["id,id", "ID,id", "a b,a_b"])
def test_colliding_header_names_are_rejected(spark, tmp_path, header):
    with pytest.raises(SchemaError, match="collide"):
        read_csv(spark, write_csv_file(tmp_path, f"{header}\n1,2\n"))


def test_unnamed_index_column_gets_default_name(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, ",id\n0,7\n"))
    assert (df.columns, rows(df)) == (["unnamed_0", "id"], [("0", "7")])


def test_rejects_files_with_mismatched_column_order(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "first.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "second.csv")
    with pytest.raises(SchemaError, match="header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("lines_per_file", [50, 40_000])
def test_lines_are_numbered_in_file_order_across_splits(
    spark, tmp_path, lines_per_file
):
    for part in range(3):
        line_numbers = range(part * lines_per_file + 1, (part + 1) * lines_per_file + 1)
        text = "place,filler\n" + "".join(
            f"{line_no},filler\n" for line_no in line_numbers
        )
        write_csv_file(tmp_path, text, f"part-{part}.csv")
    with override_max_partition_bytes(spark, 3 * lines_per_file):
        numbered_df = read_csv(spark, str(tmp_path), numbered=True)
    assert (
        numbered_df.filter(F.col("line_no") == F.col("place")).count()
        == 3 * lines_per_file
    )


@pytest.mark.parametrize("filler_rows", [0, 3000])
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "a,b\r\n1,x\r\n2,y\n3,z\n4,w\n",
            [("1", "x"), ("2", "y"), ("3", "z"), ("4", "w")],
        ),
        ("a,b\n1,x\n2,y\r\n3,z\r\n", [("1", "x"), ("2", "y"), ("3", "z")]),
        ("\r\n\na,b\n  \n\r\n\na,b\n", [("  ", None), ("a", "b")]),
        ('a,b,c\n5" x,"l1\nl2",7" y\n', [('5" x', "l1\nl2", '7" y')]),
        ('"a\nb",c\n"\r\n\n",x\ry\n', [("\r\n\n", "x\ry")]),
    ],
)
def test_edge_case_records_parse_identically_in_small_and_split_files(
    spark, tmp_path, text, expected, filler_rows
):
    with override_max_partition_bytes(spark, 4000):
        df = read_csv(
            spark,
            write_csv_file(tmp_path, text + "more\n" * filler_rows),
            numbered=True,
        )
    actual = [row[1:] for row in sorted_rows(df)]
    assert (
        actual[: len(expected)] == expected
        and len(actual) == len(expected) + filler_rows
    )


@pytest.mark.parametrize("filler_rows", [0, 3000])
@pytest.mark.parametrize(
    ("record", "problem"),
    [
        ("1,2,3", "3 fields under a header of 2"),
        ('1,"open', "never closed"),
        ('"a"b,1', "after"),
    ],
)
def test_malformed_record_raises_instead_of_losing_data(
    spark, tmp_path, record, problem, filler_rows
):
    filler = "more,rows\n" * filler_rows
    with override_max_partition_bytes(spark, 9000), pytest.raises(
        MalformedCsvError, match=f"table.csv .*{problem}"
    ):
        read_csv(spark, write_csv_file(tmp_path, f"a,b\n{filler}{record}\n{filler}"))


@pytest.mark.parametrize("split_bytes", [1500, 7000, 1 << 20])
def test_file_with_multiline_fields_is_split_across_partitions(
    spark, tmp_path, monkeypatch, split_bytes
):
    def spy_store(lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return original_store(lines_df)

    partition_counts = []
    original_store = csv_files._store
    monkeypatch.setattr(csv_files, "_store", spy_store)
    rng = random.Random(split_bytes)
    values = ["x", "a,b", '"', '",\n"', "\n", "\r\n", 'q"\n""', "é😀", " ", "\n,\n"]
    records = [(str(i), *rng.choices(values, k=2)) for i in range(1500)]
    records[700] = ("700", "longer than several splits\n" * 300, "end")
    records += [("plain", "rows", "only")] * 500
    buffer = io.StringIO(newline="")
    for record in [("id", "first", "second"), *records]:
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(record)

    path = write_csv_file(tmp_path, buffer.getvalue())
    with override_max_partition_bytes(spark, split_bytes):
        df = read_csv(spark, path, numbered=True)
    assert sorted_rows(df) == [
        (line_no, *record) for line_no, record in enumerate(records, start=1)
    ]
    assert partition_counts[0] >= len(buffer.getvalue()) / split_bytes


@pytest.mark.parametrize(("numbered", "copies"), [(False, 0), (True, 1)])
def test_large_files_are_staged_only_for_line_numbering(
    spark, tmp_path, monkeypatch, numbered, copies
):
    line_numbers = range(1, 1201)
    input_dir = tmp_path / "delivery"
    staging_dir = tmp_path / "shared"
    input_dir.mkdir()
    for part, chunk in enumerate([line_numbers[:700], line_numbers[700:], []]):
        records = "".join(f'{line_no},"{LONG_TEXT}, ""b"""\r\n\n' for line_no in chunk)
        write_csv_file(input_dir, f"\nplace,note\r\n{records}", f"part-{part}.csv")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(staging_dir))
    with override_max_partition_bytes(spark, 200_000):
        df = read_csv(spark, str(input_dir), numbered=numbered)
    expected = [
        (*[line_no] * numbered, str(line_no), f'{LONG_TEXT}, "b"')
        for line_no in line_numbers
    ]
    assert sorted(rows(df)) == sorted(expected)
    assert len(list(staging_dir.glob("*"))) == copies


@pytest.mark.parametrize(
    ("record", "fields"),
    [("a,b", ("a", "b")), ('1,"x\ny"', ("1", "x\ny")), ("1", ("1", None))],
)
def test_preserves_edge_case_records_in_large_file(spark, tmp_path, record, fields):
    path = write_csv_file(tmp_path, f"\ufeffa,b\n{LARGE_FILLER}{record}\n")
    assert rows(read_csv(spark, path, numbered=True).filter("a != 'more'")) == [
        (1201, *fields)
    ]


@pytest.mark.parametrize(
    ("text", "error"),
    [("a,b\n1,2,3\n", MalformedCsvError), ("b,a\na,b\n", SchemaError)],
)
def test_rejects_invalid_file_alongside_large_file(spark, tmp_path, text, error):
    write_csv_file(tmp_path, f"a,b\n{LARGE_FILLER}", "first.csv")
    write_csv_file(tmp_path, text, "second.csv")
    with pytest.raises(error):
        read_csv(spark, str(tmp_path))
