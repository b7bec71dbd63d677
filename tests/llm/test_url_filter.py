"""Tests for URL rules and block lists. All URLs are synthetic."""

import posixpath
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.llm.url_filter import (
    UrlRule,
    build_block_list,
    canonical_url,
    classify_urls,
)
from starmart.operators import skew
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns
from tests.support.compare import rows, sorted_rows
from tests.support.frames import evaluate_column_function, make_df, settings
from tests.support.plans import LARGE_DATA_CONF


def make_url_df(spark, *values):
    return make_df(spark, "url string", [(value,) for value in values])


def make_numbered_url_df(ids_df):
    return ids_df.select(
        "id", F.format_string("http://x.example/%d", "id").alias("url")
    )


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        " HTTPS://kim@WWW.A.example.:443/b//c/./d/../?z=1&utm_source=x&y=2#top": (
            "a.example/b/c?y=2&z=1"
        ),
        "http://a.example/%62/c+d": "a.example/b/c+d",
        "http://a.example:8080/B/%zz": "a.example:8080/B/%zz",
        "http://a.example/../..?ref=x": "a.example",
        **dict.fromkeys(["a.example/b", "file:///b", "", None]),
    }
    assert evaluate_column_function(spark, canonical_url, expected) == expected


def test_path_normalization_matches_posix_at_any_length(spark):
    paths = [
        "/".join(segments) for segments in product(["a", "b", ".", ".."], repeat=5)
    ]
    paths.append("a/" * 100_000 + "../" * 99_999 + "b")
    expected = {
        f"http://a.example/{path}": "a.example"
        + posixpath.normpath(f"/{path}").rstrip("/")
        for path in paths
    }
    assert evaluate_column_function(spark, canonical_url, expected) == expected


def test_classify_urls_uses_longest_matching_rule_then_block_list(spark):
    rules = [
        UrlRule("allow", "org"),
        UrlRule("block", "a.org", "/es/"),
        UrlRule("allow", "a.org", "/es/"),
    ]
    expected = {
        "http://M.A.org/es/1?x#y": ("m.a.org", "/es/1", "a.org/es/", "block"),
        "http://ba.org/es/1": ("ba.org", "/es/1", "org/", "allow"),
        "http://a.org/ES/": ("a.org", "/ES/", "org/", "allow"),
        "http://listed.org/": ("listed.org", "/", "org/", "allow"),
        "http://listed.org?ref=/": ("listed.org", "", None, "block"),
        "x://É.net#b://c/d": ("É.net", "", None, "allow"),
        **dict.fromkeys(["listed.org", "", None], ("", "", None, "allow")),
    }
    block_list = build_block_list(
        make_url_df(spark, "https://listed.org", "ftp://listed.org/", None, "")
    )
    classified_df = classify_urls(
        with_clashing_columns(make_url_df(spark, *expected)), block_list, rules
    )
    actual = rows(classified_df.select("url", "host", "path", "rule", "verdict"))
    assert {row[0]: row[1:] for row in actual} == expected and len(actual) == len(
        expected
    )
    assert preserves_clashing_columns(classified_df, "path")


@pytest.mark.parametrize(
    ("max_bytes", "least", "most"), [(1 << 20, 0, 0.01), (256, 0.9, 1)]
)
def test_exact_join_removes_bloom_filter_false_positives(spark, max_bytes, least, most):
    pages_df = make_numbered_url_df(spark.range(20_000))
    is_listed = F.col("id") % 10 == 0
    block_list = build_block_list(
        pages_df.filter(is_listed), max_filter_bytes=max_bytes
    )
    probed_df = block_list.mark_possible(
        pages_df, canonical_url(F.col("url")), "possible"
    )
    hit_rates = dict(
        rows(probed_df.groupBy(is_listed).agg(F.avg(F.col("possible").cast("int"))))
    )
    assert hit_rates[True] == 1 and least <= hit_rates[False] <= most

    verdict_counts_df = (
        classify_urls(pages_df, block_list).groupBy(is_listed, "verdict").count()
    )
    assert sorted_rows(verdict_counts_df) == [
        (False, "allow", 18_000),
        (True, "block", 2_000),
    ]


def test_skewed_url_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    ids_df = spark.range(15_000, numPartitions=16)
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    pages_df = make_numbered_url_df(ids_df.withColumn("id", skewed_id))
    with settings(spark, LARGE_DATA_CONF):
        listed_df = classify_urls(pages_df, build_block_list(pages_df)).filter("listed")
        partition_sizes = [
            size for _, size in rows(listed_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 15_000 and max(partition_sizes) < 3_000


def test_handles_empty_input_and_empty_block_list(spark):
    empty_block_list = build_block_list(make_url_df(spark))
    assert classify_urls(make_url_df(spark), empty_block_list).isEmpty()
    classified_df = classify_urls(
        make_url_df(spark, *["http://a.example/" + "b" * 100_000] * 2), empty_block_list
    )
    assert rows(classified_df.select("verdict")) == [("allow",)] * 2
