"""Tests for classifying secrets by ownership. All credentials are fake and grant no access."""

import re

from pyspark.sql import functions as F

from starmart.llm.secret_scan import scan_secrets
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import sorted_rows
from tests.support.frames import make_df, settings
from tests.support.plans import LARGE_DATA_CONF, get_physical_plan

TOKEN = "ghp_" + "madeUp4Tests" * 2


def scan_files(spark, *files: tuple) -> list[list[tuple]]:
    """Scan files given as (owner, repository, text) tuples and return the findings for each."""
    schema = "doc_id int, owner string, repository string, text string"
    files_df = make_df(
        spark, schema, [(doc_id, *file) for doc_id, file in enumerate(files)]
    )
    return [
        [(s["kind"], s["repositories"], s["owners"], s["verdict"]) for s in secrets]
        for _, secrets in sorted_rows(scan_secrets(with_clashing_columns(files_df)))
    ]


def test_classifies_secrets_by_distinct_owner_count(spark):
    widely_copied = [
        (f"owner{n}", "demo", f"password=hunter22 {TOKEN}1") for n in range(5)
    ]
    single_owner = [
        ("kim", f"repo{n % 6}", f"secret: 'k1ms-own' {TOKEN}2") for n in range(12)
    ]
    forked = [(owner, "app", f"{TOKEN}3") for owner in ("lee", None)]
    assert scan_files(spark, *widely_copied, *single_owner, *forked) == [
        *[[("assign", 5, 5, "example")]] * 5,
        *[[("assign", 6, 1, "live"), ("service_token", 6, 1, "live")]] * 12,
        *[[("service_token", 2, 2, "shared")]] * 2,
    ]


def test_reports_additional_formats_unless_placeholder_or_covered_by_another_match(
    spark,
):
    expected = {
        "db://kim:n0t-real@host/": [("url_password", 1, 1, "live")],
        "eyJmadeup123.payload123.signature123": [("web_token", 1, 1, "live")],
        "-----BEGIN PRIVATE KEY-----\n"
        + "MadeUp123" * 5: [("private_key", 1, 1, "live")],
        "key " + "NotReal456" * 4: [("random", 1, 1, "live")],
        f"token={TOKEN}": [("assign", 1, 1, "live")],
        "api_key = changeme": [("assign", 1, 1, "placeholder")],
        **{text: [] for text in ("ghp_" + "x" * 30, "Averyverylongword" * 3, "", None)},
    }
    assert scan_files(spark, *(("kim", "app", text) for text in expected)) == list(
        expected.values()
    )


def test_counts_skewed_secret_value_without_python_udf(spark):
    secret_value = F.when(F.col("id") % 3 == 0, "everywhere").otherwise(
        F.format_string("own-%05d", "id")
    )
    files_df = spark.range(9_000, numPartitions=8).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("token="), secret_value).alias("text"),
        (F.col("id") % 10).alias("owner"),
        (F.col("id") % 100).alias("repository"),
    )
    with settings(spark, LARGE_DATA_CONF):
        secrets_df = scan_secrets(files_df).select(F.inline("secrets"))
        counts = sorted_rows(
            secrets_df.groupBy("verdict", "repositories", "owners").count()
        )
    assert counts == [("example", 100, 10, 3_000), ("live", 1, 1, 6_000)]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(secrets_df))
