"""Tests for span detection and redaction. All texts, credentials and PII are synthetic."""

import random

from pyspark.sql import functions as F

from starmart.llm import personal_data, spans
from starmart.llm.secret_scan import scan_secrets
from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.support.compare import sorted_rows
from tests.support.frames import evaluate_column_function

PERSONAL_DATA_FRAGMENTS = [
    *"a.@-+ (1é😀\n_",
    "@b.c",
    "4111111111111111",
    "1.2.",
    "256",
    "007",
    "+1 555 123",
]
SECRET_FRAGMENTS = [
    *"=: '\"😀gK",
    "token",
    "Api_Key",
    "paſſwd",
    "AKIA",
    "0123456789",
    "abcdef",
    "=x-",
]


def generate_random_texts(fragments: list[str]) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]


def collect_certain_spans(df) -> list[list[tuple]]:
    return [
        sorted(
            (span["kind"], span["start"], span["end"])
            for span in doc_spans
            if span["certain"]
        )
        for _, doc_spans in sorted_rows(df)
    ]


def compute_expected_spans(texts, formats) -> list[list[tuple]]:
    expected = [sorted(brute_force.find_valid_matches(text, formats)) for text in texts]
    assert {
        kind for doc_spans in expected for kind, _, _ in doc_spans
    } == formats.keys()
    return expected


def test_validated_pii_spans_match_reference_regexes(spark):
    texts = generate_random_texts(PERSONAL_DATA_FRAGMENTS)
    spans_df = documents(spark, texts).select(
        "doc_id", personal_data.find_candidate_spans(F.col("text"))
    )
    assert collect_certain_spans(spans_df) == compute_expected_spans(
        texts, brute_force.PERSONAL_DATA_FORMATS
    )


def test_certain_secret_spans_match_reference_regexes(spark):
    texts = generate_random_texts(SECRET_FRAGMENTS)
    secrets_df = scan_secrets(
        documents(spark, texts), repository="doc_id", owner="doc_id"
    )
    assert collect_certain_spans(secrets_df) == compute_expected_spans(
        texts, brute_force.SECRET_FORMATS
    )


def test_long_inputs_prone_to_regex_backtracking_are_fully_scanned(spark):
    fragments = [
        "a",
        "1",
        "1 ",
        "a.",
        "1,",
        "+1",
        "a@b.",
        "eyJ",
        "f:",
        "a[at]",
        "token ",
        "://a",
    ]
    texts = [
        fragment * 60_000 + "; kim@x.example token=abcdef" for fragment in fragments
    ]
    df = documents(spark, texts).repartition(8)
    pii_spans = collect_certain_spans(
        df.select("doc_id", personal_data.find_candidate_spans(F.col("text")))
    )
    secret_spans = collect_certain_spans(
        scan_secrets(df, repository="doc_id", owner="doc_id")
    )
    for end, addresses, assignments in zip(
        map(len, texts), pii_spans, secret_spans, strict=True
    ):
        assert ("email", end - 26, end - 13) in addresses
        assert ("assign", end - 12, end) in assignments


def test_redaction_merges_overlapping_spans_and_preserves_other_characters(spark):
    formats = {"x": spans.SpanFormat("x+y"), "y": spans.SpanFormat("y+z?", ("y",))}
    expected = {
        "😀 xxyyz é": "😀 [X] é",
        "xy\ufeffy": "[X]\ufeff[Y]",
        "\ufeffyzy😀": "\ufeff[Y][Y]😀",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    redacted = evaluate_column_function(
        spark, lambda t: spans.redact(t, spans.find_matches(t, formats)), expected
    )
    assert redacted == expected
