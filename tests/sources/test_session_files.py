"""Tests for session file parsing, using Python's csv module as the reference implementation."""

import csv
import io
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from starmart.functions.text import MISSING_MARKERS
from starmart.plans.intake.queries import (
    infer_column_types,
    session_files_header_audit,
    session_files_scan,
)
from starmart.sources import session_files
from starmart.sources.layouts import SESSION_CONTENT_COLUMNS, SESSION_FILES, SESSIONS
from tests.support.compare import sort_nulls_first, rows, sorted_rows
from tests.support.frames import make_landing_df
from tests.support.landing import select, write_landing


def parse_session_files(folder: str):
    """Yield the name, normalized header and records of each file."""
    for name, text in select(
        folder, f"SELECT file_name, csv_text FROM {SESSION_FILES}"
    ):
        buffer = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        yield name, [
            field.strip().lower().replace(" ", "_") for field in header
        ], records


def to_session_record(header: list[str], record: list[str]) -> dict:
    values = dict(zip(header, record))
    if "status_code" not in header:
        values["status_code"] = values.get("play_session_status_code")
    for name in ("play_session_id", "user_id", "total_score"):
        int_match = re.fullmatch(r" *[+-]?[0-9]+ *", values.get(name, ""))
        values[name] = (
            int(int_match[0])
            if int_match and -(2**63) <= int(int_match[0]) < 2**63
            else None
        )
    return {name: values.get(name) for name in SESSION_CONTENT_COLUMNS}


@pytest.fixture(scope="module")
def generated(tmp_path_factory):
    """Generate well-formed CSV files with headers and fields sampled from synthetic edge cases."""
    rng = random.Random(0)
    names = [
        *SESSION_CONTENT_COLUMNS,
        "Play Session Status Code",
        " USER ID\t",
        "note, free",
        "É",
        "",
    ]
    values = [
        "",
        " ",
        "7",
        " -8 ",
        "NA",
        '"',
        ",",
        "\r",
        "a\r\nb",
        "\n",
        "c:\\",
        "2024-05-01",
        "😀",
    ]

    def generate_csv_text() -> str:
        buffer = io.StringIO(newline="")
        num_columns = rng.randint(1, 5)
        records = [
            rng.choices(values, k=rng.randint(0, num_columns + 1)) for _ in range(6)
        ]
        for record in [rng.sample(names, num_columns), *records]:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting).writerow(record)
            buffer.write(rng.choice(["", "", "\n"]))
        content = buffer.getvalue().removesuffix(rng.choice(["", "\r\n"]))
        return rng.choice(["", "\N{BYTE ORDER MARK}"]) + content

    files = [
        {"file_name": f"{i}.csv", "csv_text": generate_csv_text()} for i in range(300)
    ]
    return write_landing(tmp_path_factory.mktemp("generated"), {SESSION_FILES: files})


@pytest.fixture(params=["sample", "odd", "generated"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_header_audit_reports_missing_and_duplicate_columns(spark, folder):
    expected = []
    for name, header, _ in parse_session_files(folder):
        canonical_columns = {
            column.replace("play_session_status", "status") for column in header
        }
        missing = ",".join(
            c for c in session_files.EXPECTED_COLUMNS if c not in canonical_columns
        )
        has_duplicates = len(set(header)) < len(header)
        expected.append((name, len(header), ",".join(header), missing, has_duplicates))
    assert sorted_rows(session_files_header_audit(spark, folder)) == sorted(expected)


def test_records_are_parsed_or_quarantined(spark, folder, tmp_path):
    record_keys, sessions, rejected = [], [], []
    for name, header, records in parse_session_files(folder):
        if len(set(header)) < len(header):
            rejected.append((name, None, session_files.REASON_HEADER_COLLISION))
            continue
        for record_no, record in enumerate(records, start=1):
            if len(record) > len(header):
                rejected.append((name, record_no, session_files.REASON_TOO_MANY_FIELDS))
            else:
                record_keys.append((name, record_no))
                metadata = {
                    "received_at": datetime(2024, 1, 1, microsecond=len(record_keys))
                }
                sessions.append(to_session_record(header, record) | metadata)
    cleaned_rows = select(
        write_landing(tmp_path / "expected", {SESSIONS: sessions}),
        f"SELECT {', '.join(SESSION_CONTENT_COLUMNS)} FROM sessions ORDER BY received_at",
    )

    actual_df = session_files_scan(spark, folder, output=str(tmp_path / "out"))
    assert sorted_rows(actual_df) == sort_nulls_first(
        key + row for key, row in zip(record_keys, cleaned_rows)
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "records" / "outcome=quarantine")
    )
    assert sorted_rows(
        quarantine_df.select("file_name", "record_no", "reason")
    ) == sort_nulls_first(rejected)
    assert quarantine_df.filter("raw_text IS NULL").isEmpty()


def test_parser_tolerates_long_fields_and_unbalanced_quotes(spark):
    # The synthetic note values are deliberately oversized or malformed.
    note = '"' + 'say ""hi"",\n' * 50_000 + '"'
    text = f'note,user_id\n{note},1\n5" disk,2\n"never closed,3\n'
    files_df = make_landing_df(
        spark, SESSION_FILES, [{"file_name": "a.csv", "csv_text": text}]
    )
    assert rows(session_files.parse_records(files_df).select("user_id")) == [
        (1,),
        (2,),
        (3,),
    ]


def infer_narrowest_type(values: list[str]) -> str | None:
    def all_match(pattern: str) -> bool:
        return all(re.fullmatch(f"(?ai) *(?:{pattern}) *", value) for value in values)

    if not values:
        return None
    if all_match(r"[+-]?\d+") and all(
        -(2**63) <= int(value) < 2**63 for value in values
    ):
        return "bigint"
    if all_match(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"):
        return "double"
    return "boolean" if all_match("true|false") else "string"


def test_column_types_are_inferred_per_file_and_across_files(spark, folder):
    column_profiles = []
    values_by_column = defaultdict(list)
    for name, header, records in parse_session_files(folder):
        valid_records = [
            record + [""] * len(header)
            for record in records
            if len(record) <= len(header)
        ]
        for index, column in enumerate(
            header if len(set(header)) == len(header) else []
        ):
            values = [
                record[index]
                for record in valid_records
                if record[index] not in MISSING_MARKERS
            ]
            counts = len(values), len(valid_records) - len(values)
            column_profiles.append(
                (name, column, *counts, infer_narrowest_type(values))
            )
            values_by_column[column] += values
    common_types = {
        column: infer_narrowest_type(values)
        for column, values in values_by_column.items()
    }
    expected = sort_nulls_first((*row, common_types[row[1]]) for row in column_profiles)
    assert sorted_rows(infer_column_types(spark, folder)) == expected
