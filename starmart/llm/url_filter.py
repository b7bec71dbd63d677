"""Classify URLs using host and path rules and a block list of any size.

A blocked Bloom filter built from the list rules out most URLs map-side. Only candidate matches are
shuffled into an exact join, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import ascii_lower
from starmart.llm.expressions import (
    bind_once,
    prefix_scan,
    text_or_empty,
    unpack_row,
    unique_column_name,
)
from starmart.operators.skew import salted_lookup
from starmart.runtime.workspace import stage_as_table

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each.
BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, with `path` as path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first `://` to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if the URL has no `://`."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def _resolve_parent_segments(segments: Column) -> Column:
    """Remove each `..` segment along with the path segment it cancels.

    Scanning from the end and counting `..` as -1 and other segments as +1, a segment is kept if
    the running sum reaches a new maximum there.
    """

    def filter_new_maxima(depths: Column) -> Column:
        return bind_once(
            prefix_scan(F.array_prepend(depths, 0), F.greatest),
            lambda previous_max: F.filter(
                F.reverse(segments), lambda _, i: depths[i] > previous_max[i]
            ),
        )

    depth_deltas = F.transform(
        F.reverse(segments), lambda segment: F.when(segment == "..", -1).otherwise(1)
    )
    return F.reverse(bind_once(prefix_scan(depth_deltas, add), filter_new_maxima))


def _normalized_path_segments(path: Column) -> Column:
    """Split a path into segments, dropping empty and `.` segments and resolving `..`."""

    def resolve(segments: Column) -> Column:
        return F.when(
            F.array_contains(segments, ".."), _resolve_parent_segments(segments)
        ).otherwise(segments)

    return bind_once(
        F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", ".")), resolve
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form; null if it has no host.

    Strips the scheme, user info, default port, `www.`, fragment and tracking parameters. The path
    is percent-decoded, its empty, `.` and `..` segments are resolved, and the remaining query
    parameters are sorted.
    """
    url = F.trim(url)
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    # Escape `+` before decoding: it only means a space in form encoding, not in a path.
    decoded = F.try_url_decode(F.replace(extract_path(url), F.lit("+"), F.lit("%2B")))
    path = _normalized_path_segments(F.coalesce(decoded, extract_path(url)))
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return bind_once(
        host,
        lambda h: F.when(h != "", F.concat_ws("?", F.concat_ws("/", h, path), query)),
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule; block rules win ties."""
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name:string,verdict:string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            host_matches & path.startswith(rule.path), rule_struct
        )
    return matched_rule


def _bloom_block_index(address: Column, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(num_blocks))


def _bloom_bit_masks(address: Column) -> list[Column]:
    """Return the single-bit mask that an address sets in each word of its block."""
    hash_bits = F.xxhash64(F.lit("bits"), address)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(hash_bits, 6 * word).bitwiseAND(63) for word in range(BLOCK_WORDS)
    )
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]


@dataclass(frozen=True)
class BlockList:
    """Distinct canonical URLs (`address`) and their Bloom filter (`block`, `words`)."""

    addresses: DataFrame
    bloom_filter: DataFrame
    blocks: int

    def mark_possible(
        self, df: DataFrame, address: Column, output_col: str
    ) -> DataFrame:
        """Flag addresses that may be on the block list. There are no false negatives."""
        block = F.col(output_col)
        # Safe to broadcast: the filter has at most `blocks` rows, capped by `build_block_list`.
        packed = F.broadcast(
            self.bloom_filter.select(F.struct("block", "words").alias(output_col))
        )
        probed = df.join(
            packed, _bloom_block_index(address, self.blocks) == block["block"], "left"
        )
        bit_checks = (
            block["words"][i].bitwiseAND(b) != 0
            for i, b in enumerate(_bloom_bit_masks(address))
        )
        has_block = block.isNotNull() & address.isNotNull()
        return probed.withColumn(output_col, reduce(and_, bit_checks, has_block))


def build_block_list(
    blocked_urls: DataFrame,
    url: str = "url",
    *,
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> BlockList:
    """Build a block list for `classify_urls`, ignoring duplicates and URLs without a host.

    The Bloom filter is capped at `max_filter_bytes`. A list that exceeds this capacity only raises
    the false positive rate, which sends more URLs to the exact join.
    """
    addresses = blocked_urls.select(
        canonical_url(text_or_empty(url)).alias("address")
    ).distinct()
    addresses = stage_as_table(addresses, "listed-urls").dropna()
    filter_bytes = min(addresses.count() * bits_per_url // 8, max_filter_bytes)
    num_blocks = max(filter_bytes // BLOCK_BYTES, 1)
    words = F.array(*map(F.bit_or, _bloom_bit_masks(F.col("address")))).alias("words")
    bloom_filter = addresses.groupBy(
        _bloom_block_index(F.col("address"), num_blocks).alias("block")
    ).agg(words)
    return BlockList(
        addresses, stage_as_table(bloom_filter, "bloom-filter"), num_blocks
    )


def classify_urls(
    pages: DataFrame,
    block_list: BlockList,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (allow or block), `canonical_url` and `listed`.

    The longest matching rule determines the verdict. If none matches, `rule` is null and the URL is
    blocked if its canonical form is on the block list. A null or empty URL, or one without `://`,
    has an empty host and path and is allowed. URLs are not truncated, duplicate rows are preserved,
    and empty input returns no rows. Existing columns with the output names are overwritten, and
    all other columns are preserved.
    """
    address_col = unique_column_name(pages, "address")
    candidate_col = unique_column_name(pages, "possible")
    canonicalized = pages.withColumn(address_col, canonical_url(text_or_empty(url)))
    probed = block_list.mark_possible(
        canonicalized, F.col(address_col), candidate_col
    ).select(
        F.struct(pages["*"]).alias("row"),
        extract_host(text_or_empty(url)).alias("host"),
        extract_path(text_or_empty(url)).alias("path"),
        F.col(address_col).alias("address"),
        F.col(candidate_col).alias("possible"),
    )

    unlisted = probed.filter(~F.col("possible")).withColumn("listed", F.lit(False))
    candidates = stage_as_table(probed.filter("possible"), "suspect-urls")
    listed_lookup = block_list.addresses.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    verified = salted_lookup(candidates, listed_lookup, "address").fillna(
        {"listed": False}
    )

    matched_rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    block_list_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": matched_rule["name"],
        "verdict": F.coalesce(matched_rule["verdict"], block_list_verdict),
        "canonical_url": F.col("address"),
        "listed": F.col("listed"),
    }
    return unpack_row(unlisted.unionByName(verified), output_columns)
