"""Hamming-distance similarity search over 64-bit fingerprints using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search",
2018).

Several segments of such a chain must match exactly, so they serve as a bucket key. Within a bucket,
the chain budgets prune candidate pairs before the full Hamming distance check.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import nested_literal
from starmart.operators.skew import salted_lookup
from starmart.runtime.workspace import stage_as_table

MAX_BUCKET_ROWS = 1024


@dataclass(frozen=True)
class RingConfig:
    """Maximum Hamming distance and bit segmentation. Segmentation affects speed, not results.

    The default generates 35 keys of 27 bits per fingerprint. Eight segments with a chain length of
    seven generate 70 keys of 32 bits, which pays off above about ten billion distinct fingerprints.
    """

    max_distance: int = 4
    segments: int = 7
    chain_length: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= 64:
            raise ValueError(
                "a ring needs more segments than differing bits, and at most 64"
            )
        if not 0 < self.chain_length <= self.segments:
            raise ValueError("a chain must fit the ring")

    def budgets(self) -> list[int]:
        """Return the maximum Hamming distance allowed for each chain prefix length, from 1."""
        lengths = range(1, self.chain_length + 1)
        return [length * self.max_distance // self.segments for length in lengths]

    def chains(self) -> list[list[int]]:
        """Return the segment bitmasks of the chain starting at each segment."""
        bounds = [64 * i // self.segments for i in range(self.segments + 1)]
        wrapped_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)] * 2
        return [
            wrapped_masks[start:][: self.chain_length] for start in range(self.segments)
        ]

    def key_masks(self) -> list[int]:
        """Return the bitmask of matching segments for each mismatch pattern within the budgets."""
        budgets = self.budgets()
        mismatch_patterns = [
            indices
            for indices in combinations(range(self.chain_length), budgets[-1])
            if all(
                mismatches <= budgets[i]
                for mismatches, i in enumerate(indices, start=1)
            )
        ]
        masks = {
            sum(chain) - sum(chain[i] for i in indices)
            for chain in self.chains()
            for indices in mismatch_patterns
        }
        return sorted(masks)

    def has_viable_chain(self, differences: np.ndarray) -> np.ndarray:
        """Return, for each XOR of two fingerprints, whether any chain is within all its budgets."""
        prefix_masks = np.array(
            [list(accumulate(chain)) for chain in self.chains()], np.uint64
        )
        distances = np.bitwise_count(prefix_masks[:, :, None] & differences)
        return (
            (distances <= np.array(self.budgets(), np.uint8)[:, None])
            .all(axis=1)
            .any(axis=0)
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, pointing every row at its component's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        pair_roots = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_spanning_edges(ring: RingConfig, table: pa.Table) -> pa.RecordBatch:
    """Connect near duplicates within complete, sorted buckets, using at most one edge per row."""
    buckets = table["bucket"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    roots = np.arange(len(table))
    left = np.arange(len(table))
    offset = 1
    while len(left := left[left + offset < bucket_ends[left]]):
        candidates = left[roots[left] != roots[left + offset]]
        differences = fingerprints[candidates] ^ fingerprints[candidates + offset]
        is_viable = ring.has_viable_chain(differences)
        matches = candidates[is_viable][
            np.bitwise_count(differences[is_viable]) <= ring.max_distance
        ]
        _union_components(roots, matches, matches + offset)
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(table)))
    nodes = fingerprints.view(np.int64)
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _find_partition_edges(
    ring: RingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a bucket-sorted partition, buffering one batch and one incomplete bucket."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending_batches = table.slice(last_bucket_start).to_batches()
        yield _find_spanning_edges(ring, table.slice(0, last_bucket_start))
    if pending_batches:
        yield _find_spanning_edges(ring, pa.Table.from_batches(pending_batches))


def _mask_array(masks: Iterable[int]) -> Column:
    return nested_literal(
        np.fromiter(masks, np.uint64).view(np.int64).tolist(), "array<bigint>"
    )


def _rebucket(df: DataFrame, masks: Column) -> DataFrame:
    """Assign each row to one sub-bucket per mask, keyed by its masked fingerprint bits."""
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return df.withColumn("mask", F.explode(masks)).select(
        "fingerprint", F.xxhash64("bucket", "mask", masked_bits).alias("bucket")
    )


def _split_into_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a 64-bit value round-robin across `num_masks` masks."""
    powers = _mask_array(1 << i for i in range(64))
    set_bits = F.filter(powers, lambda power: bits.bitwiseAND(power) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(num_masks))), build_mask)


def _split_oversized_buckets(
    df: DataFrame, ring: RingConfig, max_bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield rows in buckets of at most `max_bucket_rows`; near duplicates still share a bucket.

    An oversized bucket is split on the bits that vary within it: given d + 1 disjoint sets of bits,
    near duplicates must match on at least one. Each split fixes more bits and the fingerprints are
    distinct, so the loop terminates.
    """
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    masks = _split_into_masks(F.col("varying"), ring.max_distance + 1)
    while True:
        bucket_stats_df = df.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_df = bucket_stats_df.filter(F.col("size") > max_bucket_rows).select(
            "bucket", masks.alias("masks")
        )
        oversized_df = stage_as_table(oversized_df, "crowded-buckets")
        if oversized_df.isEmpty():
            yield df
            return
        joined_df = salted_lookup(df, oversized_df, "bucket")
        yield joined_df.filter(F.col("masks").isNull()).drop("masks")
        rebucketed_df = _rebucket(
            joined_df.filter(F.col("masks").isNotNull()), F.col("masks")
        )
        df = stage_as_table(rebucketed_df, "sub-buckets")


def find_near_duplicate_edges(
    nodes: DataFrame,
    ring: RingConfig = RingConfig(),
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return `(node, other)` edges spanning the connected components of the near-duplicate graph.

    `nodes` must have one row per distinct `fingerprint`. Each bucket emits fewer edges than it has
    rows, rather than all pairs, and no bucket exceeds `bucket_rows` rows.
    """
    if bucket_rows < 1 << ring.max_distance:
        raise ValueError("bucket_rows must be at least 2 ** max_distance")
    keyed_df = _rebucket(
        nodes.withColumn("bucket", F.lit(0)), _mask_array(ring.key_masks())
    )
    bucketed_df = reduce(
        DataFrame.unionByName, _split_oversized_buckets(keyed_df, ring, bucket_rows)
    )
    partitioned_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(
        partial(_find_partition_edges, ring), "node bigint, other bigint"
    )
