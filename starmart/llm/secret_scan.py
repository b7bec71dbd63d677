"""Detect credentials and distinguish widely copied examples from single-owner secrets.

An example key from documentation appears under many unrelated owners, while a leaked key appears
only under the owner who leaked it. Candidates are hashed in the task that reads the text, so
plaintext secrets are never shuffled or stored. Uses built-in functions only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.expressions import text_or_empty
from starmart.llm.spans import ANY_DIGIT, SpanFormat, drop_nested_spans, find_matches
from starmart.operators.skew import salted_lookup
from starmart.runtime.workspace import stage_as_table

_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]+)"""
)
_URL_PASSWORD_PATTERN = r"://[^\s/:@]++:([^\s/@]{6,}+)@"

# Formats that are always reported: credential assignments, cloud access keys and long hex strings.
CERTAIN_FORMATS = {
    "assign": SpanFormat(_ASSIGNMENT_PATTERN, (":", "=")),
    "access": SpanFormat(r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    "hex": SpanFormat(r"[0-9a-f]{24,}"),
}
# Formats that are reported only when not classified as an example or a placeholder.
POSSIBLE_FORMATS = {
    "service_token": SpanFormat(
        r"(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,}",
        ("_", "glpat-", "xox", "AIza"),
    ),
    "web_token": SpanFormat(
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", ("eyJ",)
    ),
    "url_password": SpanFormat(_URL_PASSWORD_PATTERN, ("://",)),
    "private_key": SpanFormat(
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}",
        ("PRIVATE KEY",),
    ),
    # A long base64 string with lowercase letters, uppercase letters and at least three digits.
    "random": SpanFormat(
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[A-Z0-9+/]*+[a-z])(?=[a-z0-9+/]*+[A-Z])"
        r"(?:[A-Za-z+/]*+\d){3}[A-Za-z0-9+/]*",
        ANY_DIGIT,
    ),
}
KINDS = (*CERTAIN_FORMATS, *POSSIBLE_FORMATS)

MIN_ASSIGNED_CHARS = 6
# Matches common placeholder values or a single repeated character.
PLACEHOLDER_PATTERN = (
    r"(?i)changeme|dummy|example|placeholder|redacted|sample|your[_-]|xxxxx|^(.)\1*+$"
)


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans with `certain` and `placeholder` flags and the secret's `digest`."""

    def extract_secret(span: Column) -> Column:
        kind, value = span["kind"], span["value"]
        secret = (
            F.when(kind == "assign", F.regexp_extract(value, _ASSIGNMENT_PATTERN, 1))
            .when(
                kind == "url_password",
                F.regexp_extract(value, _URL_PASSWORD_PATTERN, 1),
            )
            .otherwise(value)
        )
        return span.withField("value", secret)

    def meets_min_length(span: Column) -> Column:
        return (span["kind"] != "assign") | (
            F.length(span["value"]) >= MIN_ASSIGNED_CHARS
        )

    def hash_secret(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            span["kind"].isin(*CERTAIN_FORMATS).alias("certain"),
            span["value"].rlike(PLACEHOLDER_PATTERN).alias("placeholder"),
            F.sha2(span["value"], 256).alias("digest"),
        )

    matches = find_matches(text, CERTAIN_FORMATS | POSSIBLE_FORMATS)
    return F.transform(
        F.filter(F.transform(matches, extract_secret), meets_min_length), hash_secret
    )


def count_repositories_and_owners(occurrences_df: DataFrame) -> DataFrame:
    """Return exact distinct counts of `repositories` and `owners` for each `digest`.

    Each step uses partial aggregation before its shuffle, so a hot digest cannot overload a task.
    """
    distinct_df = occurrences_df.select("digest", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("digest", "owner").count()
    return per_owner_df.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def scan_secrets(
    documents: DataFrame,
    *,
    repository: str = "repository",
    owner: str = "owner",
    example_owners: int = 3,
    example_repositories: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, spans sorted by start for use with `spans.redact`.

    Each span has a `digest`, counts of the `repositories` and `owners` containing it, and the first
    matching `verdict`: `example` if the counts reach both `example_owners` and
    `example_repositories`, `placeholder` if it matches `PLACEHOLDER_PATTERN`, `shared` if it has
    multiple owners, and otherwise `live`. Spans from `CERTAIN_FORMATS` are marked `certain` and
    always kept; others are kept if they are live or shared and not nested in another span.

    Repository names are scoped to their owner, and nulls count as one unknown owner or repository.
    Null and empty texts have no secrets; long texts are scanned in full. Duplicate rows and rows
    with null ids each produce an output row, and duplicates do not inflate owner counts. Other
    columns are ignored. Empty input returns no rows.
    """
    scanned_df = documents.select(
        F.monotonically_increasing_id().alias("serial"),
        named(doc_id).alias("doc_id"),
        named(repository).alias("repository"),
        named(owner).alias("owner"),
        _find_candidate_spans(text_or_empty(text)).alias("candidates"),
    )
    scanned_df = stage_as_table(scanned_df, "secret-candidates")
    occurrences_df = scanned_df.select(
        "serial", "doc_id", "repository", "owner", F.inline("candidates")
    )
    with_counts_df = salted_lookup(
        occurrences_df, count_repositories_and_owners(occurrences_df), "digest", "inner"
    )

    owner_count = F.col("owners")
    repository_count = F.col("repositories")
    verdict = (
        F.when(
            (owner_count >= example_owners)
            & (repository_count >= example_repositories),
            "example",
        )
        .when(F.col("placeholder"), "placeholder")
        .when(owner_count > 1, "shared")
        .otherwise("live")
    )
    finding = F.struct(
        "kind",
        "start",
        "end",
        "certain",
        "digest",
        repository_count,
        owner_count,
        verdict.alias("verdict"),
    )
    reported_finding = F.when(
        F.col("certain") | verdict.isin("live", "shared"), finding
    )
    findings_df = with_counts_df.groupBy("serial", "doc_id").agg(
        F.collect_list(reported_finding).alias("secrets")
    )
    findings_df = findings_df.select(
        "doc_id", drop_nested_spans(F.col("secrets")).alias("secrets")
    )
    return findings_df.union(
        scanned_df.filter(F.size("candidates") == 0).select("doc_id", F.array())
    )
