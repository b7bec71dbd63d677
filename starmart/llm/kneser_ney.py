"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Counts, totals and discounts are computed on the cluster from all n-grams.
The most frequent contexts are held in memory, each with all its n-grams in all languages. N-grams
that need a pruned context are scored with a join, so the in-memory limit does not affect results.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.expressions import nested_literal
from starmart.runtime.workspace import RollingStagingTable

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_DEFAULT_DISCOUNT = 0.75
_BANDS_PER_DOUBLING = 64
_ENTRY_DTYPE = np.dtype([("hash", "<u8"), ("value", "<f8")])


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to 64 bits. Each row holds code points, with the predicted one last."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_FACTOR
    return hashes


@dataclass(frozen=True)
class HashArray:
    """A lookup table from n-grams to values, using binary search on sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def lookup(self, ngrams: np.ndarray, missing: float) -> np.ndarray:
        """Return the value of each n-gram, or `missing` if it is not in the table."""
        if not len(self.hashes):
            return np.full(len(ngrams), missing)
        query_hashes = hash_ngrams(ngrams)
        indices = np.minimum(
            self.hashes.searchsorted(query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], missing
        )


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights per order, from unigrams up.

    The orders in `cut_lengths` are pruned, so only some of their n-grams are stored; see `is_stored`.
    """

    levels: tuple[tuple[HashArray, HashArray], ...]
    alphabet_size: int
    cut_lengths: tuple[int, ...] = ()

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / self.alphabet_size)
        for order, (discounted_probs, backoff_weights) in enumerate(
            self.levels, start=1
        ):
            suffixes = ngrams[:, -order:]
            probability *= backoff_weights.lookup(suffixes[:, :-1], missing=1)
            probability += discounted_probs.lookup(suffixes, missing=0)
        return -np.log2(probability)


def is_stored(models: Sequence[KneserNey], ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that these jointly estimated models can score from memory."""
    stored = np.ones(len(ngrams), bool)
    trained_models = [model for model in models if model.levels]
    for length in {length for model in trained_models for length in model.cut_lengths}:
        contexts = ngrams[:, -length:-1]
        has_context = np.zeros(len(ngrams), bool)
        for model in trained_models:
            has_context |= model.levels[length - 1][1].lookup(contexts, missing=0) > 0
        stored &= has_context
    return stored


def _compute_ngram_statistics(
    counts: DataFrame, order: int, model_keys: Sequence[str]
) -> DataFrame:
    """Compute the smoothing statistics for each model and `gram`.

    These are its `length`, raw frequency (`uses`) and `count`, plus its context's `total` count and
    number of distinct next characters (`kinds`). Below the highest order, `count` is the
    continuation count: the number of distinct characters that precede the n-gram.
    """
    length = F.col("length")
    exploded = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order)))
    )
    left_extension = F.when(length < order, F.right("gram", length + 1))
    suffix_counts = exploded.groupBy(
        *model_keys, "length", F.right("gram", length).alias("ending")
    ).agg(
        F.sum("count").alias("uses"), F.count_distinct(left_extension).alias("follows")
    )
    count = F.when(length < order, F.col("follows")).otherwise(F.col("uses"))
    # Each window partition has at most one row per character.
    context_window = Window.partitionBy(*model_keys, F.left("ending", length - 1))
    return suffix_counts.select(
        *model_keys,
        "length",
        F.col("ending").alias("gram"),
        "uses",
        count.alias("count"),
        F.sum(count).over(context_window).alias("total"),
        F.count("*").over(context_window).alias("kinds"),
    )


def smooth_ngram_counts(
    counts: DataFrame, order: int, by: Sequence[str] = ()
) -> DataFrame:
    """Apply Kneser-Ney smoothing, returning one row per `lang` and `gram` of every `length`.

    Each row has the n-gram's discounted probability (`share`) and the backoff weight (`passed_on`)
    of its `context`. `counts` holds the `count` of each `gram` of `order` characters per `lang`.
    Groups defined by the `by` columns are smoothed independently, in the same job.
    """
    model_keys = [*by, "lang"]
    staging = RollingStagingTable()
    statistics = _compute_ngram_statistics(
        counts.filter(F.col("count") > 0), order, model_keys
    )
    statistics = staging.stage(statistics, "n-gram-statistics")
    n1 = F.count_if(F.col("count") == 1)
    n2 = F.count_if(F.col("count") == 2)
    discount = F.when(F.least(n1, n2) > 0, n1 / (n1 + 2 * n2))
    discounts = statistics.groupBy(*model_keys, "length").agg(
        discount.otherwise(_DEFAULT_DISCOUNT).alias("discount")
    )
    smoothed = statistics.join(F.broadcast(discounts), [*model_keys, "length"]).select(
        *model_keys,
        "length",
        "gram",
        "uses",
        F.left("gram", F.col("length") - 1).alias("context"),
        ((F.col("count") - F.col("discount")) / F.col("total")).alias("share"),
        (F.col("discount") * F.col("kinds") / F.col("total")).alias("passed_on"),
    )
    return staging.stage(smoothed, "smoothed-n-grams")


def _prune_to_top_contexts(smoothed: DataFrame, max_grams: int) -> DataFrame:
    """Keep all n-grams of the most frequent contexts, up to `max_grams` n-grams per length."""
    contexts = smoothed.groupBy("length", "context").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("grams")
    )
    # Add hash-based jitter to break ties among the many rare contexts.
    jittered = F.col("uses") + F.pmod(F.xxhash64("context"), F.lit(1024)) / 1024
    banded = contexts.withColumn(
        "band", F.floor(F.log2(jittered) * _BANDS_PER_DOUBLING)
    )
    bands = banded.groupBy("length", "band").agg(F.sum("grams").alias("grams"))
    running_total = F.sum("grams").over(
        Window.partitionBy("length").orderBy(F.desc("band"))
    )
    # Safe to broadcast: each band has at least one n-gram, so at most `max_grams` remain per length.
    top_bands = F.broadcast(
        bands.withColumn("rank", running_total).filter(F.col("rank") <= max_grams)
    )
    top_contexts = banded.join(top_bands, ["length", "band"], "left_semi")
    return smoothed.join(top_contexts, ["length", "context"], "left_semi")


def _serialize_entries(ngrams: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize the hash and value of each distinct n-gram."""
    hashes, first_indices = np.unique(hash_ngrams(ngrams), return_index=True)
    return np.rec.fromarrays([hashes, values[first_indices]], _ENTRY_DTYPE).tobytes()


def _deserialize_entries(chunks: Iterable[bytes]) -> HashArray:
    """Merge chunks from `_serialize_entries`, deduplicating n-grams that appear in several."""
    entries = np.frombuffer(b"".join(chunks), _ENTRY_DTYPE)
    hashes, first_indices = np.unique(entries["hash"], return_index=True)
    return HashArray(hashes, entries["value"][first_indices])


def _serialize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices_by_level = defaultdict(list)
        for index, level in enumerate(
            zip(batch["lang"].to_pylist(), batch["length"].to_pylist())
        ):
            indices_by_level[level].append(index)
        for (lang, length), indices in indices_by_level.items():
            rows = batch.take(indices)
            strings = np.array(rows["gram"].to_pylist(), f"U{length}")
            ngrams = strings.view(np.uint32).reshape(-1, length)
            yield pa.record_batch(
                {
                    "lang": [lang],
                    "length": [length],
                    "shares": [_serialize_entries(ngrams, rows["share"].to_numpy())],
                    "passed_on": [
                        _serialize_entries(ngrams[:, :-1], rows["passed_on"].to_numpy())
                    ],
                }
            )


def _serialize_levels(smoothed: DataFrame) -> DataFrame:
    """Hash and serialize `KneserNey.levels` on the executors, in chunks per `lang` and `length`."""
    return smoothed.select("lang", "length", "gram", "share", "passed_on").mapInArrow(
        _serialize_partition,
        "lang string, length bigint, shares binary, passed_on binary",
    )


def estimate_models(
    smoothed: DataFrame, order: int, max_grams: int
) -> dict[str, KneserNey]:
    """Build one model per `lang`, sorted by name, from the output of `smooth_ngram_counts`.

    The models store at most `max_grams` n-grams of each length in total, across all languages.
    They share an alphabet: every observed character, plus one symbol for unknown characters.
    """
    alphabet = F.collect_set(F.when(F.col("length") == 1, F.col("gram")))
    by_length = smoothed.groupBy("length")
    stats = by_length.agg(
        F.count("*"), F.collect_set("lang"), F.size(alphabet)
    ).collect()
    languages = sorted({lang for _, _, langs, _ in stats for lang in langs})
    pruned_lengths = tuple(
        sorted(length for length, count, _, _ in stats if count > max_grams)
    )
    num_chars = sum(size for *_, size in stats)

    chunks = defaultdict(list)
    for chunk in _serialize_levels(
        _prune_to_top_contexts(smoothed, max_grams) if pruned_lengths else smoothed
    ).collect():
        chunks[chunk["lang"], chunk["length"]].append(chunk)

    def build_level(lang: str, length: int) -> tuple[HashArray, HashArray]:
        rows = chunks.pop((lang, length), [])
        return _deserialize_entries(
            row["shares"] for row in rows
        ), _deserialize_entries(row["passed_on"] for row in rows)

    def build_model(lang: str) -> KneserNey:
        levels = tuple(build_level(lang, length) for length in range(1, order + 1))
        return KneserNey(levels, num_chars + 1, pruned_lengths)

    return {lang: build_model(lang) for lang in languages}


def compute_surprisal_by_join(
    ngrams: DataFrame,
    smoothed: DataFrame,
    alphabet_sizes: Sequence[dict[str, int]],
    order: int,
) -> DataFrame:
    """Compute the surprisal (`bits`) of each distinct `panel` and `gram` under each `lang`.

    `smoothed` holds the output of `smooth_ngram_counts` per `panel`, and `alphabet_sizes` has one
    entry per panel. Each distinct suffix is scored once, from the next shorter one. This limits
    skew: no join key has more rows than there are characters.
    """
    sizes = F.get(
        nested_literal(alphabet_sizes, "array<map<string,int>>"),
        F.col("panel").cast("int"),
    )

    def get_suffixes(length: int) -> DataFrame:
        suffixes = ngrams.select(
            "panel", F.right("gram", F.lit(length)).alias("gram")
        ).distinct()
        return suffixes.select("*", F.explode(sizes).alias("lang", "alphabet_size"))

    model_keys, lower_order = ["panel", "lang"], None
    for length in range(1, order + 1):
        level = smoothed.filter(F.col("length") == length)
        contexts = level.select(*model_keys, "context", "passed_on").distinct()
        joined = (
            get_suffixes(length)
            .withColumn("context", F.left("gram", F.lit(length - 1)))
            .withColumn("shorter", F.right("gram", F.lit(length - 1)))
            .join(
                level.select(*model_keys, "gram", "share"),
                [*model_keys, "gram"],
                "left",
            )
            .join(contexts, [*model_keys, "context"], "left")
        )
        if lower_order is None:
            joined = joined.withColumn("lower", 1 / F.col("alphabet_size"))
        else:
            joined = joined.join(lower_order, [*model_keys, "shorter"])
        joined = joined.fillna({"share": 0.0, "passed_on": 1.0})
        probability = F.col("lower") * F.col("passed_on") + F.col("share")
        lower_order = joined.select(
            *model_keys, F.col("gram").alias("shorter"), probability.alias("lower")
        )
    return lower_order.select(
        *model_keys, F.col("shorter").alias("gram"), (-F.log2("lower")).alias("bits")
    )
