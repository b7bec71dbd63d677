import math
import re
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast

from corpus_pipeline import keep_known_languages
from starmart.llm import characters, language
from starmart.llm.kneser_ney import KneserNey, estimate_models, smooth_ngram_counts
from starmart.llm.language import fit_language_model, identify_language
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_gibberish,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df, settings

LABELLED_SCHEMA = "text string, lang string"


def trigrams(text: str) -> list[str]:
    normalized = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [normalized[start : start + 3] for start in range(len(normalized) - 2)]


TRIGRAM_COUNTS = Counter(trigrams(generate_prose(0, 30)))
CONTEXTS = ["th", " e", "qh", "qq"]


def to_codepoint_array(grams) -> np.ndarray:
    return np.array([list(map(ord, gram)) for gram in grams], np.uint32)


def fit_model(spark, counts: Counter, max_grams: int = 10_000) -> KneserNey:
    counts_df = make_df(spark, "gram string, count bigint", counts.items())
    return estimate_models(
        smooth_ngram_counts(counts_df.selectExpr("'en' lang", "*"), 3), 3, max_grams
    )["en"]


def continuations(context: str) -> list[str]:
    """Return the context extended by each observed character and by one unseen character."""
    return [
        context + character
        for character in sorted({gram[-1] for gram in TRIGRAM_COUNTS} | {"q"})
    ]


def reference_probability(counts: Counter, gram: str, alphabet_size: int) -> float:
    if not gram:
        return 1 / alphabet_size
    backoff_prob = reference_probability(
        Counter(ngram[1:] for ngram in counts), gram[1:], alphabet_size
    )
    context_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[gram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (generate_prose(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(120)
    ]
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [*texts, (None, "en"), ("123", "xx"), ("no label", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


@pytest.fixture(scope="module")
def unpruned(spark):
    return fit_model(spark, TRIGRAM_COUNTS)


@pytest.mark.parametrize("context", CONTEXTS)
def test_smoothed_probabilities_match_reference_and_sum_to_one(unpruned, context):
    grams = continuations(context)
    probabilities = 2 ** -unpruned.bits(to_codepoint_array(grams))
    assert probabilities.sum() == pytest.approx(1)
    assert probabilities == pytest.approx(
        [reference_probability(TRIGRAM_COUNTS, g, len(grams)) for g in grams]
    )


@pytest.mark.parametrize("max_grams", [1, 20])
def test_pruning_preserves_retained_ngram_probabilities(spark, unpruned, max_grams):
    pruned = fit_model(spark, TRIGRAM_COUNTS, max_grams)
    for (pruned_table, _), (full_table, _) in zip(
        pruned.levels, unpruned.levels, strict=True
    ):
        assert len(pruned_table.hashes) <= max_grams
        assert set(zip(pruned_table.hashes, pruned_table.values)) <= set(
            zip(full_table.hashes, full_table.values)
        )
    for context in CONTEXTS:
        assert sum(
            2 ** -pruned.bits(to_codepoint_array(continuations(context)))
        ) == pytest.approx(1)


def test_chunking_does_not_change_ngram_counts_or_cross_entropy(spark, monkeypatch):
    monkeypatch.setattr(characters, "_CHUNK_CHARS", 50)
    texts = ["Éa, 12 b😀!", generate_prose(1, 200), "x", generate_prose(2, 9)]
    df = documents(spark, texts).coalesce(1)
    counts_df = characters.count_ngrams(df.selectExpr("*", "'en' lang"), 3)
    expected_counts = Counter(gram for text in texts for gram in trigrams(text))
    assert dict(rows(counts_df.select("gram", "count"))) == expected_counts

    model = fit_model(spark, expected_counts)
    broadcast_models = spark.sparkContext.broadcast([model])
    entropy_df = df.select(
        characters.cross_entropies("text", [broadcast_models], 3).alias("m")
    ).select("m.*")
    for text, (length, (entropy,)) in zip(texts, rows(entropy_df), strict=True):
        assert length == len(trigrams(text))
        assert math.isclose(
            entropy, model.bits(to_codepoint_array(trigrams(text))).mean()
        )


def test_known_languages_are_accepted_and_others_rejected(spark, model):
    known = [
        (generate_prose(n, 15, lang).title(), lang)
        for lang in SYLLABLES
        for n in range(500, 530)
    ]
    unknown = ["совсем другой язык", "qzx vjw kkpw xqj"]
    non_alphabetic = [None, "", "12 + 3 😀", "\u0301"]
    texts = [text for text, _ in known] + unknown + non_alphabetic
    result_df = identify_language(with_clashing_columns(documents(spark, texts)), model)
    predictions = [
        row[1:]
        for row in sorted_rows(result_df["doc_id", "lang_pred", "score", "rejected"])
    ]

    assert [lang for lang, _, _ in predictions[:90]] == [lang for _, lang in known]
    assert all(score > 0.9 and not rejected for _, score, rejected in predictions[:90])
    assert all(rejected and score < 0.5 for _, score, rejected in predictions[90:92])
    assert predictions[92:] == [("und", 0, True)] * 4
    assert model.languages == ("de", "en", "fr") and preserves_clashing_columns(
        result_df
    )


def test_gibberish_in_training_data_is_rejected_and_does_not_shift_thresholds(
    spark, labelled, model
):
    # Synthetic gibberish makes up a tenth of one language's distinct texts, and duplicates of
    # one such text make up most of that language's rows.
    gibberish = [generate_gibberish(seed, 40) for seed in range(12)]
    noise_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(text, "en") for text in gibberish + gibberish[:1] * 200],
    )
    noisy_model = fit_language_model(labelled.union(noise_df))
    assert noisy_model.limits == pytest.approx(model.limits, abs=0.5)
    result_df = identify_language(
        documents(spark, gibberish), noisy_model, counted=True
    )
    assert all(
        rejected and score < 0.5
        for rejected, score in rows(result_df["rejected", "score"])
    )


def test_model_size_respects_max_grams(spark, labelled):
    small_model = fit_language_model(labelled, max_grams=600)
    assert (
        400
        < sum(len(model.levels[-1][0].hashes) for model in small_model.models)
        <= 600
    )
    result_df = identify_language(
        documents(spark, [generate_prose(999, 30, "fr")]), small_model
    )
    assert rows(result_df.select("lang_pred")) == [("fr",)]


def test_max_grams_does_not_change_results(spark, labelled, model):
    small_model = fit_language_model(labelled, max_grams=200)
    assert (small_model.limits, small_model.temperature) == (
        pytest.approx(model.limits),
        model.temperature,
    )
    # Synthetic clean and gibberish texts, each scored by both the out-of-fold and the full models.
    texts = [
        *(generate_prose(7, 30, lang) for lang in SYLLABLES),
        generate_gibberish(0, 20),
        "é名",
        "12",
        None,
    ]
    df = with_clashing_columns(documents(spark, texts * 3))
    actual, expected = (
        sorted_rows(identify_language(df, fitted_model, counted=df.doc_id < len(texts)))
        for fitted_model in (small_model, model)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_driver_holds_one_model_set_in_memory_at_a_time(
    spark, labelled, model, monkeypatch
):
    def spy_estimate_models(*args):
        models = estimate_models(*args)
        model_refs.append(weakref.ref(models["en"]))
        live_counts.append(sum(ref() is not None for ref in model_refs))
        return models

    model_refs, live_counts = [], []
    monkeypatch.setattr(language, "estimate_models", spy_estimate_models)
    monkeypatch.setattr(
        Broadcast, "value", property(lambda _: pytest.fail("a panel was loaded"))
    )
    fitted_model = fit_language_model(labelled)
    result_df = identify_language(
        documents(spark, [generate_prose(999, 30, "fr")]), fitted_model
    )
    assert rows(result_df.select("lang_pred")) == [("fr",)]
    assert live_counts == [1] * (
        language.FOLDS + 1
    ) and fitted_model.limits == pytest.approx(model.limits)


def test_language_filter_does_not_load_broadcast_models_on_driver(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr(
        Broadcast, "value", property(lambda _: pytest.fail("a panel was loaded"))
    )
    filtered_df = keep_known_languages(spark, labelled.dropna(), "")
    assert sorted_rows(filtered_df.select("lang").distinct()) == [
        ("de",),
        ("en",),
        ("fr",),
    ]


def test_context_spanning_arrow_batches_is_stored_once(spark, unpruned):
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}):
        batched_model = fit_model(spark, TRIGRAM_COUNTS)
    for actual, expected in zip(
        sum(batched_model.levels, ()), sum(unpruned.levels, ()), strict=True
    ):
        assert list(zip(actual.hashes, actual.values)) == list(
            zip(expected.hashes, expected.values)
        )


def test_rare_label_uses_only_the_ngram_budget_it_needs(spark):
    counts = [("xx", "abc", 1), *(("en", *entry) for entry in TRIGRAM_COUNTS.items())]
    counts_df = make_df(spark, "lang string, gram string, count bigint", counts)
    models = estimate_models(
        smooth_ngram_counts(counts_df, 3), 3, max_grams=len(counts)
    )
    assert len(models["en"].levels[-1][0].hashes) == len(TRIGRAM_COUNTS)


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("same text", "b"), ("same text", "a")])
    )
    untrained_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    df = documents(spark, ["same"])
    assert rows(identify_language(df, tied_model)["lang_pred", "score"]) == [("a", 0.5)]
    assert rows(identify_language(df, untrained_model)["lang_pred", "score"]) == [
        ("und", 0)
    ]
