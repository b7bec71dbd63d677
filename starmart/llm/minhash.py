"""Compact document fingerprints using densified, b-bit, one-permutation MinHash.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (2017), and Li and König, "b-Bit Minwise
Hashing" (2010). Each fingerprint depends only on its own text, so computing it needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import use_small_batches
from starmart.llm.expressions import utf8_bytes
from starmart.llm.shingles import shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_probe_ranks(bins: int) -> np.ndarray:
    """Build a matrix where [i, j] is the rank of bin j in bin i's own random probe sequence."""
    sort_keys = _splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return sort_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)


def densified_minima(hashes: np.ndarray, probe_ranks: np.ndarray) -> np.ndarray:
    """Return the minimum hash per bin. An empty bin copies the first non-empty bin it probes."""
    bins = len(probe_ranks)
    minima = np.full(bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(minima, (hashes % bins).astype(np.intp), hashes)
    is_empty = minima == _EMPTY_BIN
    filled = np.flatnonzero(~is_empty)
    if 0 < len(filled) < bins:
        minima[is_empty] = minima[
            filled[probe_ranks[is_empty][:, filled].argmin(axis=1)]
        ]
    return minima


def _pack_low_bits(minima: np.ndarray, bits: int) -> np.ndarray:
    """Pack the low-order bits of every bin into 64-bit words.

    Each value is first rehashed with its bin index. Otherwise one chance collision would repeat in
    every densified copy of a value, making two unrelated short texts look identical.
    """
    low_bits = _splitmix64(minima + np.arange(len(minima), dtype=np.uint64)) & (
        (1 << bits) - 1
    )
    shifted = low_bits.reshape(-1, 64 // bits) << np.arange(
        0, 64, bits, dtype=np.uint64
    )
    return np.bitwise_or.reduce(shifted, axis=1).view(np.int64)


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters. The defaults give 128-byte fingerprints with a standard error of 0.04."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and the bins fill 64-bit words"
            )

    def fingerprint(self, text: str) -> Column:
        """Compute the fingerprint of a text column as an array of 64-bit words."""
        probe_ranks = build_probe_ranks(self.bins)
        bits = self.bits
        shingle_size = self.shingle_words

        @F.arrow_udf("array<bigint>")
        def minhash(texts: pa.Array) -> pa.Array:
            minima = (
                densified_minima(shingle_hashes(t.as_py(), shingle_size), probe_ranks)
                for t in texts
            )
            return pa.array(
                [_pack_low_bits(row, bits) for row in minima], pa.list_(pa.int64())
            )

        return minhash(utf8_bytes(text))

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        Bins with different minima collide with probability 2^-bits; the estimate corrects for this.
        """
        lsb_mask = sum(1 << offset for offset in range(0, 64, self.bits))
        lsb_mask = np.uint64(lsb_mask).view(np.int64).item()

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            diff = left.bitwiseXOR(right)
            for exponent in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(F.shiftrightunsigned(diff, 1 << exponent))
            return F.bit_count(diff.bitwiseAND(lsb_mask))

        mismatches_per_word = F.zip_with(first, second, count_mismatched_bins)
        mismatches = F.aggregate(mismatches_per_word, F.lit(0), lambda acc, x: acc + x)
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_documents(
    documents: DataFrame,
    scheme: MinHash = MinHash(),
    *,
    text: str = "text",
    into: str = "fingerprint",
) -> DataFrame:
    """Add a fixed-size MinHash fingerprint of each text.

    Identical texts, including duplicate rows, get identical fingerprints. Null, empty and blank
    texts share a fingerprint that is dissimilar to all others. A text shorter than a shingle is
    treated as one shingle. Empty input gives empty output. An input column with the output name is
    replaced; all others are kept.
    """
    use_small_batches(documents)
    return documents.withColumn(into, scheme.fingerprint(text))
