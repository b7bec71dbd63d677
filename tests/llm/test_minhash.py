import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.minhash import (
    MinHash,
    densified_minima,
    fingerprint_documents,
    build_probe_ranks,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df


def estimate_similarities(spark, scheme: MinHash, pairs) -> np.ndarray:
    pairs_df = make_df(spark, "a string, b string", pairs)
    similarity = scheme.likeness(scheme.fingerprint("a"), scheme.fingerprint("b"))
    return np.array(rows(pairs_df.select(similarity.alias("likeness")))).ravel()


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=1024, bits=1), MinHash(bits=16)]
)
@pytest.mark.parametrize("words", [12, 1500])
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(spark, scheme, words):
    base_texts = [generate_prose(seed, words) for seed in range(600)]
    suffixes = [
        generate_prose(1000 + seed, words // (1 + seed % 3)) for seed in range(600)
    ]
    pairs = [(text, f"{text} {suffix}") for text, suffix in zip(base_texts, suffixes)]
    errors = estimate_similarities(spark, scheme, pairs) - [
        brute_force.jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.045


def test_unrelated_single_word_texts_have_low_similarity(spark):
    pairs = [(f"first{n}", f"second{n}") for n in range(300)] + [
        (None, "word"),
        ("", "a b c"),
    ]
    assert estimate_similarities(spark, MinHash(), pairs).max() < 0.1


def test_densification_fills_empty_bins_evenly():
    minima = densified_minima(
        np.array([1000, 1256, 77, 5], np.uint64), build_probe_ranks(256)
    )
    values, counts = np.unique(minima, return_counts=True)
    assert values.tolist() == [5, 77, 1000] and counts.min() > 60
    assert minima[[5, 77, 1000 % 256]].tolist() == [5, 77, 1000]


def test_equivalent_texts_get_identical_fixed_size_fingerprints(spark):
    texts = [None, "", " \n", "Two words", "two\twords", generate_prose(0, 100_000)]
    result_df = fingerprint_documents(with_clashing_columns(documents(spark, texts)))
    fingerprints = [
        tuple(words)
        for _, words in sorted_rows(result_df.select("doc_id", "fingerprint"))
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
    ]
    assert set(map(len, fingerprints)) == {16} and preserves_clashing_columns(
        result_df, "fingerprint"
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_fingerprinting_tolerates_invalid_utf8(spark):
    # Synthetic text that deliberately contains invalid UTF-8 bytes.
    corrupt_df = spark.range(1).select(
        F.unhex(F.lit("61ff20c3")).cast("string").alias("text")
    )
    assert rows(fingerprint_documents(corrupt_df).select(F.size("fingerprint"))) == [
        (16,)
    ]


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError, match="64-bit"):
        MinHash(bins=100, bits=1)
