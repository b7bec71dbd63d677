"""Tests for PII detection by format and context. All numbers and addresses are synthetic."""

import random
import re

import pytest

from starmart.llm.personal_data import fit_span_model, redact_personal_data
from tests.llm.corpora import (
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import rows
from tests.support.frames import make_df
from tests.support.plans import get_physical_plan

ANNOTATED_SCHEMA = "text string, spans array<struct<start:int,end:int>>"
# The same format can be PII or not, depending on the preceding word.
CASES = [
    (True, "call", "###-###-####"),
    (False, "order", "###-###-####"),
    (True, "born", "19##-0#-1#"),
    (False, "published", "19##-0#-1#"),
    (True, "SSN", "#########"),
    (False, "about", "#########"),
    (False, "chapter", "##"),
]


def annotate(seed: int) -> tuple[str, list[dict]]:
    rng = random.Random(seed)
    is_personal, keyword, template = rng.choice(CASES)
    prefix, value = f"{generate_prose(seed, 5)} {keyword} ", re.sub(
        "#", lambda _: str(rng.randrange(10)), template
    )
    span = {"start": len(prefix), "end": len(prefix + value)}
    return f"{prefix}{value} {generate_prose(-seed, 5)}", [span] if is_personal else []


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(None, []), ("", []), ("call 555-010-0000", None)]
    return fit_span_model(
        make_df(spark, ANNOTATED_SCHEMA, [*map(annotate, range(600)), *unusable_rows])
    )


def test_context_distinguishes_pii_from_other_numbers_in_held_out_texts(spark, model):
    held_out_df = make_df(
        spark, ANNOTATED_SCHEMA, list(map(annotate, range(1000, 1300)))
    )
    is_correct = [
        [{"start": span["start"], "end": span["end"]} for span in predicted] == expected
        for expected, predicted in rows(
            redact_personal_data(held_out_df, model)["spans", "personal_data"]
        )
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 < threshold < 1 for threshold in model.thresholds.values())


def test_redacts_spans_in_place_without_python_udf_or_shuffle(spark, model):
    expected = {
        "😀 kim@x.example paid with 4111 1111 1111 1111.": "😀 [EMAIL] paid with [CARD].",
        "order +1 (555) 010-0199 from 192.0.2.7": "order [PHONE] from [IP]",
        "born 1984-02-11 but published 1999-03-12": "born [BIRTH_DATE] but published 1999-03-12",
        generate_prose(1, 50): generate_prose(1, 50),
        "": "",
        None: None,
    }
    redacted_df = redact_personal_data(
        with_clashing_columns(documents(spark, expected)), model
    )
    assert dict(rows(redacted_df.select("text", "redacted"))) == expected
    assert preserves_clashing_columns(redacted_df)
    plan_check_df = redact_personal_data(
        spark.range(3).selectExpr("string(id) AS text"), model
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(plan_check_df))


def test_untrained_model_redacts_only_validated_spans(spark):
    untrained_model = fit_span_model(make_df(spark, ANNOTATED_SCHEMA, []))
    redacted_df = redact_personal_data(
        documents(spark, ["call 555-010-0199, a@b.example"]), untrained_model
    )
    assert rows(redacted_df.select("redacted")) == [("call 555-010-0199, [EMAIL]",)]
    assert redact_personal_data(documents(spark, []), untrained_model).isEmpty()
