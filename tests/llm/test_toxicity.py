"""Tests for toxicity scoring, using made-up insults in a synthetic language."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.toxicity import fit_toxicity, score_toxicity
from starmart.llm.toxicity_features import FEATURES, Lexicon, extract_features
from tests.llm.corpora import (
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df

INSULTS = ["grobnik", "grobnak", "zlatch", "vorpo"]


def generate_text(seed: int, is_toxic: bool) -> str:
    insults = random.Random(seed).sample(INSULTS, 2) if is_toxic else []
    return " ".join(
        [generate_prose(seed, 20 + seed % 40), *insults, generate_prose(-seed, 20)]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, [generate_text(n, n % 5 == 0) for n in range(400)])
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(400)]
    )
    return fit_toxicity(docs_df, labels_df, max_training_rows=350)


def test_lexicon_is_learned_from_labels(model):
    assert model.lexicon.sure_words == set(INSULTS)


def test_unseen_and_obfuscated_toxic_texts_score_high_and_clean_texts_low(spark, model):
    toxic = [generate_text(1000, True), f"{generate_prose(1, 40)} GR0BN1K! z.l.a.t.c.h"]
    clean = [generate_text(1001, False), generate_prose(2, 50_000), "", None]
    scored_df = score_toxicity(
        with_clashing_columns(documents(spark, toxic + clean)), model
    )
    scores = [score for _, score in sorted_rows(scored_df.select("doc_id", "toxicity"))]
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1
    assert preserves_clashing_columns(scored_df)


def test_features_are_normalized_by_word_count(spark):
    empty_lexicon = Lexicon(*[frozenset()] * 4)
    text = "YOU are an 1d10t!! one two three four five, moron"
    features_df = documents(spark, [text]).select(
        extract_features("text", [empty_lexicon], F.lit(0))
    )
    features = dict(zip(FEATURES, rows(features_df)[0][0], strict=True))
    assert {name: value for name, value in features.items() if value} == {
        "sure_words": 0.2,
        "second_person": 0.1,
        "disguised": 0.1,
        "capitals": 0.1,
        "exclaimed": 0.1,
        "punctuated": 0.2,
        "sure_hits": 0.2,
        "hits": 0.2,
        "hits_near_second_person": 0.1,
        "disguised_hits": 0.1,
        "distinct_sure_hits": 2,
        "distinct_hits": 2,
        "words": 10,
    }


def test_learns_common_insult_stem_from_few_texts_with_distinct_variants(spark):
    def generate_insult_variants(seed: int) -> str:
        return " ".join(
            f"vrakk{generate_prose(100 * seed + n, 3).replace(' ', '')}"
            for n in range(5)
        )

    texts = [
        f"{generate_prose(n, 50)} {generate_insult_variants(n) if n % 8 == 0 else ''}"
        for n in range(120)
    ]
    labels_df = make_df(
        spark, "doc_id bigint, toxic boolean", [(n, n % 8 == 0) for n in range(80)]
    )
    docs_df = documents(spark, texts)
    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 80"), fit_toxicity(docs_df, labels_df)
    )
    flagged = sorted_rows(scored_df.filter("toxicity >= 0.7").select("doc_id"))
    assert flagged == [(doc_id,) for doc_id in range(80, 120, 8)]
