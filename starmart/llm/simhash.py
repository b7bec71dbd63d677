"""Near-duplicate detection with SimHash: match texts whose 64-bit fingerprints differ in few bits.

Texts are read once and never shuffled for comparison. Fingerprints are deduplicated before the
search, so any number of exact duplicates costs the same as a single document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.batches import use_small_batches
from starmart.llm.expressions import utf8_bytes
from starmart.llm.pigeonring import RingConfig, find_near_duplicate_edges
from starmart.llm.shingles import shingle_hashes
from starmart.operators.components import connected_components
from starmart.operators.skew import salted_lookup
from starmart.runtime.workspace import stage_as_table

SHINGLE_WORDS = 4
_HASH_BATCH_SIZE = 1 << 15


def _majority_bits(hashes: np.ndarray) -> int:
    """Return a signed 64-bit integer with the bits that are set in more than half of the hashes."""
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column over its word shingles; 0 for a text without words."""

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        hashes = (shingle_hashes(text.as_py(), shingle_words) for text in texts)
        return pa.array(map(_majority_bits, hashes), pa.int64())

    return simhash_udf(utf8_bytes(text))


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, ring: RingConfig
) -> DataFrame:
    """Return each `fingerprint` in a multi-row group, with its lowest `doc_id` and its `group`."""
    has_duplicates = (F.count("*") > 1).alias("is_copied")
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), has_duplicates
    )
    nodes = stage_as_table(nodes, "distinct-fingerprints")
    members = connected_components(find_near_duplicate_edges(nodes, ring)).toDF(
        "fingerprint", "root"
    )
    roots = members.select("root").distinct().withColumn("fingerprint", F.col("root"))
    nodes_with_root = nodes.join(members.unionByName(roots), "fingerprint", "left")
    duplicates = nodes_with_root.filter(F.col("is_copied") | F.col("root").isNotNull())
    return duplicates.select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("group")
    )


def group_fingerprints(
    fingerprints: DataFrame, ring: RingConfig = RingConfig()
) -> DataFrame:
    """Add `component_id` and `leads` to a materialized table of `doc_id` and `fingerprint`."""
    # Most documents have no duplicates, so they need no row in the lookup table.
    duplicates = stage_as_table(
        _find_duplicate_fingerprints(fingerprints, ring), "shared-fingerprints"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "fingerprint")
    leaders = duplicates.groupBy("group").agg(F.min(sort_key).alias("leader"))
    leader_lookup = salted_lookup(duplicates, leaders, "group").select(
        "fingerprint", "leader"
    )
    grouped = salted_lookup(
        fingerprints, stage_as_table(leader_lookup, "groups"), "fingerprint"
    )
    leader = F.coalesce("leader", sort_key)
    group_columns = {"component_id": leader["doc_id"], "leads": leader == sort_key}
    return grouped.withColumns(group_columns).drop("leader")


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    ring: RingConfig = RingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and the `leads` flag for each input row.

    Groups are the connected components of fingerprints that differ in at most `ring.max_distance`
    bits. `component_id` is the group's lowest id, or null if all its ids are null. Among the rows
    with that id, `leads` marks those with the lowest fingerprint as the group's leaders.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are
    not truncated. Duplicate rows are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    use_small_batches(documents)
    fingerprints = documents.select(
        named(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(stage_as_table(fingerprints, "fingerprints"), ring)


def keep_one_per_group(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    ring: RingConfig = RingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, keeping all columns.

    Ties between a group's leaders go to the text that sorts first. Duplicate rows are kept once,
    null and empty texts form one group, and a text without near-duplicates is kept even if its id
    is null or not unique. Empty input returns no rows.
    """
    packed = documents.select(
        named(doc_id).alias("doc_id"),
        named(text).alias("text"),
        F.struct("*").alias("row"),
    )
    groups = near_duplicate_groups(packed, shingle_words=shingle_words, ring=ring)
    has_id = F.col("doc_id").isNotNull()
    is_leader = F.col("leads")
    is_unique = (has_id & (F.count("*") == 1)).alias("is_unique")
    id_flags = groups.groupBy("doc_id").agg(
        F.bool_or(is_leader).alias("leads"), is_unique
    )
    # Join only the excluded ids, so the texts need no shuffle while that set is small.
    excluded_ids = stage_as_table(
        id_flags.filter(~(is_leader & F.col("is_unique"))), "copies"
    )
    resolved = (
        packed.filter(has_id).join(excluded_ids, "doc_id", "anti").select("row.*")
    )
    ambiguous_ids = excluded_ids.filter(is_leader)
    if ambiguous_ids.isEmpty():
        return resolved

    # A null or duplicate id does not identify the leader row, so rehash the rows with such ids.
    duplicate_id_rows = packed.filter(has_id).join(ambiguous_ids, "doc_id", "semi")
    unresolved = duplicate_id_rows.unionByName(packed.filter(~has_id))
    rehashed = unresolved.withColumn("fingerprint", simhash("text", shingle_words))
    version_key = F.struct("doc_id", "fingerprint").alias("version")
    candidates = rehashed.groupBy(version_key).agg(
        F.min_by("row", F.struct("text")).alias("row")
    )
    leaders = candidates.join(
        groups.filter(is_leader).select(version_key).distinct(), "version", "semi"
    )
    return resolved.union(leaders.select("row.*"))
