"""Compare corpus queries with brute-force references on realistic, edge-case and empty tables."""

import zlib
from collections import Counter, defaultdict

from starmart.llm import queries
from starmart.llm.corpus import SHARDS
from tests.llm import brute_force
from tests.llm.corpora import read_rows
from tests.support.compare import sort_nulls_first, rows, sorted_rows


def read_document_texts(corpus: str) -> list[tuple]:
    return read_rows(corpus, "documents", "doc_id", "text")


def in_fold(doc_id, fold: int, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_secret_report_includes_all_valid_matches(spark, corpus):
    actual = [row[:5] for row in rows(queries.secret_report(spark, corpus))]
    formats = brute_force.SECRET_FORMATS
    expected = [
        (doc_id, *brute_force.summarize_spans(text, formats))
        for doc_id, text in read_document_texts(corpus)
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)


def test_near_duplicates_match_all_pairs_comparison(spark, corpus):
    simhashes = [
        (doc_id, brute_force.simhash(text))
        for doc_id, text in read_document_texts(corpus)
    ]
    components = brute_force.connected_components(
        {(doc_id is None, doc_id, bits): bits for doc_id, bits in simhashes}
    )
    cluster_by_fingerprint = {
        bits: min_doc_id for (*_, bits), (_, min_doc_id, _) in components.items()
    }
    expected = [
        (doc_id, f"{bits:016x}", cluster_by_fingerprint[bits])
        for doc_id, bits in simhashes
    ]
    assert sorted_rows(queries.near_duplicates(spark, corpus)) == sort_nulls_first(
        expected
    )


def test_training_mixture_meets_each_budget_within_one_document(spark, corpus):
    epochs_by_doc = Counter()
    tokens_by_leaf = defaultdict(list)
    for doc_id, *leaf, epoch, tokens, budget in rows(
        queries.training_mixture(spark, corpus)
    ):
        epochs_by_doc[doc_id] = max(epochs_by_doc[doc_id], epoch + 1)
        tokens_by_leaf[(*leaf, budget)].append(tokens)
    assert max(epochs_by_doc.values(), default=0) <= 4
    word_count = sum(
        len((text or "").encode().split()) for _, text in read_document_texts(corpus)
    )
    assert sum(budget for *_, budget in tokens_by_leaf) == word_count
    # A row and its duplicate are selected together, so allow an overshoot of up to two documents.
    assert all(
        0 <= sum(counts) - leaf[-1] < 2 * max(counts)
        for leaf, counts in tokens_by_leaf.items()
    )


def test_every_document_gets_a_toxicity_score(spark, corpus):
    actual = rows(queries.toxicity_scores(spark, corpus))
    expected = [
        (doc_id, in_fold(doc_id, 1, 3)) for doc_id, _ in read_document_texts(corpus)
    ]
    assert sort_nulls_first(row[:2] for row in actual) == sort_nulls_first(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in actual
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_sample):
    labels = dict(read_rows(large_sample, "labels", "doc_id", "toxic"))
    scored_rows = rows(queries.toxicity_scores(spark, large_sample).filter("held_out"))
    confusion_matrix = Counter(
        (labels[row[0]], row[-1]) for row in scored_rows if row[0] in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_benchmark_overlap_matches_brute_force_sliding_window(spark, corpus):
    windows = brute_force.index_benchmark_windows(
        read_rows(corpus, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in read_document_texts(corpus):
        n_words, n_hit, item_ids = brute_force.measure_overlap(text, windows)
        digest = brute_force.sha256(",".join(sorted(map(str, item_ids))))
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    actual = sorted_rows(queries.benchmark_overlap(spark, corpus))
    assert [row[:-1] for row in actual] == sort_nulls_first(expected)
    assert all(n_words >= n_near >= n_hit for _, n_words, n_hit, *_, n_near in actual)


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    ground_truth = read_rows(corpus, "documents", "doc_id", "text", "lang")
    actual = rows(queries.document_languages(spark, corpus))
    expected = [
        (k, in_fold(k, 2, 4), not any(map(str.isalpha, t or "")))
        for k, t, _ in ground_truth
    ]
    assert sort_nulls_first(
        (*row[:2], row[2] == "und") for row in actual
    ) == sort_nulls_first(expected)
    assert all(0 <= row[3] <= 1 for row in actual)

    lang_by_doc = {doc_id: lang for doc_id, _, lang in ground_truth}
    is_correct = [
        row[2] == lang_by_doc[row[0]] for row in actual if row[1] and row[2] != "und"
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_shards_are_assigned_by_cumulative_size(spark, corpus):
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in read_document_texts(corpus)
    ]
    records = sort_nulls_first(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    total_size = sum(size for _, size, _ in records)
    offset = 0
    shard_counts = Counter()
    expected = []
    for doc_id, size, checksum in records:
        shard = (2 * offset + size) * SHARDS // (2 * total_size)
        expected.append(
            (doc_id, size, checksum, "bytes", shard, shard_counts[shard], None)
        )
        offset += size
        shard_counts[shard] += 1
    assert sorted_rows(queries.shard_manifest(spark, corpus)) == expected
