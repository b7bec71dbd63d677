"""Detect and redact PII using high-recall regexes and a gradient-boosted tree classifier.

The regexes generate candidate spans, which may overlap. Candidates that pass format validation are
marked `certain`. The rest are scored on format and context features and kept if they reach a
calibrated threshold. Detection is a single projection of built-in functions, with no shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.boosting import CalibratedTrees, fit_calibrated_trees
from starmart.llm.expressions import bind_once, nested_literal, text_or_empty
from starmart.llm.spans import (
    ANY_DIGIT,
    SpanFormat,
    drop_nested_spans,
    find_matches,
    redact,
)
from starmart.runtime.workspace import stage_as_table

# Formats with a validation rule. The lookbehinds and possessive quantifiers do not affect the
# matches; they keep the search linear on long runs of letters or digits.
VALIDATED_FORMATS = {
    "email": SpanFormat(
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", ("@",)
    ),
    "ip": SpanFormat(r"(?<!\d)\d++(?:\.\d++){3}", ANY_DIGIT),
    "card": SpanFormat(r"\d(?:[ -]?\d)++", ANY_DIGIT),
    "phone": SpanFormat(r"\+\d[ ().\d-]+\d", ("+",)),
}
# Formats that need the model to distinguish them from order numbers, dates, versions, etc.
AMBIGUOUS_FORMATS = {
    "spelled_email": SpanFormat(
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        ("]", ")"),
    ),
    "ipv6": SpanFormat(
        r"(?i)(?<![\w:])[0-9a-f]{1,4}+(?:::?[0-9a-f]{1,4}+){2,7}+(?![\w:])", (":",)
    ),
    "local_phone": SpanFormat(
        r"(?<![\w.-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}+(?:[ .-]\d{2,4}+){0,3}+(?!\w)",
        ANY_DIGIT,
    ),
    "national_id": SpanFormat(
        r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])", ANY_DIGIT
    ),
    "bank_account": SpanFormat(
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)", ANY_DIGIT
    ),
    "birth_date": SpanFormat(
        r"(?<![\w./-])(?:\d{1,2}[./]\d{1,2}[./]\d{4}|\d{4}-\d{2}-\d{2})(?!\w)",
        ANY_DIGIT,
    ),
}
FORMATS = VALIDATED_FORMATS | AMBIGUOUS_FORMATS
# Matches that fail validation, such as a mistyped card number, get a separate `<kind>_like` kind.
KINDS = (*FORMATS, *(f"{kind}_like" for kind in VALIDATED_FORMATS))

# Context keywords for each PII category, in English, German, French and Spanish. The last entry
# lists keywords that indicate non-PII numbers.
CONTEXT_CUE_PATTERNS = (
    "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "ip|address|host|client|login|adresse|dirección",
    "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "ssn|social security|tax id|passport|ausweis|passeport|pasaporte",
    "iban|account|bank|konto|compte|cuenta",
    "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "order|invoice|version|build|release|isbn|sku|serial|ticket|tracking|total|published|updated",
)
# Character classes whose match counts are used as format features.
CHARACTER_CLASSES = (r"\d", r"\d+", "[A-Za-z]", " ", "-", r"\.", ":", "[()]", "/")

TREES, TREE_DEPTH = 20, 5
CALIBRATION_FOLDS = 4
THRESHOLD_STEPS = 20


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def _is_valid(span: Column) -> Column:
    kind, value = span["kind"], span["value"]
    digits = _extract_digits(value)
    octets_in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", octets_in_range.eqNullSafe(True))
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(kind == "email")
    )


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans with value and context; `certain` marks validated ones."""

    def apply_validation_result(span: Column, is_valid: Column) -> Column:
        failed_validation = span["kind"].isin(*VALIDATED_FORMATS) & ~is_valid
        kind = F.when(
            failed_validation, F.concat(span["kind"], F.lit("_like"))
        ).otherwise(span["kind"])
        return span.withField("kind", kind).withField("certain", is_valid)

    return F.transform(
        find_matches(text, FORMATS),
        lambda span: bind_once(
            _is_valid(span), lambda is_valid: apply_validation_result(span, is_valid)
        ),
    )


def _span_features(span: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]
    pii_cue_pattern = "|".join(CONTEXT_CUE_PATTERNS[:-1])

    def contains_cue(context: Column, pattern: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{pattern})\b")

    format_features = [
        *(span["kind"] == kind for kind in KINDS),
        *(F.regexp_count(value, F.lit(char_class)) for char_class in CHARACTER_CLASSES),
        F.length(value),
        span["certain"],
    ]
    context_features = [
        *(
            contains_cue(before, pattern)
            for pattern in (*CONTEXT_CUE_PATTERNS, pii_cue_pattern)
        ),
        contains_cue(after, pii_cue_pattern),
        before.rlike(r"[\w#/.-]\z"),
        after.rlike(r"^[\w%/]|^[.,:-]\d"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


@dataclass(frozen=True)
class SpanModel:
    """A calibrated PII classifier for candidate spans, with a redaction threshold per kind."""

    trees: CalibratedTrees
    thresholds: Mapping[str, float]


def _select_min_cost_threshold(bin_counts: Iterable[Row], miss_cost: float) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties toward 0.5."""

    def cost(step: int) -> float:
        errors = (row for row in bin_counts if row["label"] != (row["step"] >= step))
        return sum(row["count"] * (miss_cost if row["label"] else 1) for row in errors)

    steps = range(1, THRESHOLD_STEPS)
    return (
        min(steps, key=lambda s: (cost(s), abs(2 * s - THRESHOLD_STEPS)))
        / THRESHOLD_STEPS
    )


def fit_span_model(
    annotated_df: DataFrame,
    *,
    max_training_spans: int = 20_000,
    miss_cost: float = 2.0,
    text: str = "text",
    spans: str = "spans",
) -> SpanModel:
    """Fit a span classifier on texts annotated with an array of `start`/`end` PII structs.

    A candidate is positive if it exactly matches an annotated span. At most `max_training_spans`
    distinct candidates are sampled by hash. Candidates from a quarter of the texts are used to
    calibrate the trees and select thresholds, with `miss_cost` as the cost of a false negative
    relative to a false positive. Rows with null spans are treated as unlabeled. Without positive
    examples, the model selects only the `certain` spans.
    """
    span = F.col("span")
    candidates_df = annotated_df.filter(named(spans).isNotNull()).select(
        named(spans).alias("truth"),
        F.xxhash64(text_or_empty(text)).alias("text_hash"),
        F.explode(find_candidate_spans(text_or_empty(text))).alias("span"),
    )
    is_positive = F.exists(
        "truth", lambda t: (t["start"] == span["start"]) & (t["end"] == span["end"])
    )
    labeled_df = candidates_df.groupBy("text_hash", "span").agg(
        F.bool_or(is_positive).alias("label")
    )
    sampled_df = labeled_df.orderBy(F.xxhash64("text_hash", "span")).limit(
        max_training_spans
    )
    is_calibration = (F.pmod("text_hash", F.lit(CALIBRATION_FOLDS)) == 0).alias(
        "calibrates"
    )
    examples_df = sampled_df.select(
        "span.kind", _span_features(span).alias("features"), "label", is_calibration
    )
    examples_df = stage_as_table(examples_df, "span-examples")
    trees = fit_calibrated_trees(examples_df, TREES, TREE_DEPTH)

    score_bin = F.floor(trees.probability(F.col("features")) * THRESHOLD_STEPS).alias(
        "step"
    )
    scored_df = examples_df.filter("calibrates").select("kind", "label", score_bin)
    bin_counts = scored_df.groupBy("kind", "label", "step").count().collect()
    thresholds = {
        kind: _select_min_cost_threshold(
            [row for row in bin_counts if row["kind"] == kind], miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(trees, thresholds)


def redact_personal_data(
    documents: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Add `personal_data` (detected spans sorted by start) and `redacted` (the redacted text).

    Each span has `kind`, `start`, `end`, `certain` and `probability`. Spans marked `certain` are
    always kept and have probability 1; other spans are dropped if nested in another selected span.
    Null and empty texts have no spans and are unchanged, and long texts are scanned in full. Rows
    are scored independently, so duplicates get identical results. Empty input returns no rows.
    Existing columns with the output names are overwritten; all other columns are preserved.
    """
    thresholds = nested_literal(dict(model.thresholds), "map<string,double>")

    def score_span(span: Column) -> Column:
        probability = F.when(span["certain"], 1.0).otherwise(
            model.trees.probability(_span_features(span))
        )
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return F.struct(*fields, probability.alias("probability"))

    selected_spans = F.filter(
        F.transform(find_candidate_spans(text_or_empty(text)), score_span),
        lambda span: span["probability"] >= thresholds[span["kind"]],
    )
    detected_df = documents.withColumn(
        "personal_data", drop_nested_spans(selected_spans)
    )
    return detected_df.withColumn(
        "redacted", redact(named(text), F.col("personal_data"))
    )
