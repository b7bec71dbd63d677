import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.mixing import Share, allocate_budget, mix_to_weights
from tests.llm.corpora import preserves_clashing_columns, with_clashing_columns
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, domain string, lang string, source string"
)
EQUAL_DOMAIN_SHARES = Share(
    children={"web": Share(1, {"en": Share(3)}), "books": Share(1)}
)


@pytest.mark.parametrize(
    ("room", "expected"),
    [
        ((999, 999, 999, 999), (150, 150, 100, 400)),
        # A source's shortfall is reallocated to its sibling, then another language, then another domain.
        ((50, 999, 999, 999), (50, 250, 100, 400)),
        ((50, 100, 999, 999), (50, 100, 250, 400)),
        ((50, 100, 120, 999), (50, 100, 120, 530)),
        ((50, 100, 120, 30), (50, 100, 120, 30)),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(room, expected):
    leaves = [
        ("web", "en", "a"),
        ("web", "en", None),
        ("web", "de", "a"),
        ("books", "en", "b"),
    ]
    assert allocate_budget(800, EQUAL_DOMAIN_SHARES, dict(zip(leaves, room))) == dict(
        zip(leaves, expected)
    )


def test_budget_allocation_loses_no_tokens_to_rounding():
    rng = random.Random(0)
    for _ in range(300):
        capacities = {
            tuple(rng.choices("abc", k=3)): rng.randint(1, 9) for _ in range(12)
        }
        target = Share(children={name: Share(rng.random() + 0.01) for name in "ab"})
        budget = rng.randint(0, 70)
        allocation = allocate_budget(budget, target, capacities)
        assert sum(allocation.values()) == min(budget, sum(capacities.values()))
        assert all(0 <= allocation[leaf] <= capacities[leaf] for leaf in capacities)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus: one source has a third of the documents, and books are too few for their weight."""
    web = [
        (n, "w " * (1 + n % 9), "web", "en", f"s{n % 3 and n % 10}") for n in range(900)
    ]
    books = [(1000 + n, "w " * 10, "books", None, None) for n in range(40)]
    return make_df(spark, DOCUMENTS_SCHEMA, web + books)


def test_each_leaf_takes_full_epochs_then_a_seeded_sample(corpus):
    mixed_df = mix_to_weights(
        corpus, EQUAL_DOMAIN_SHARES, budget_tokens=1810, max_epochs=3, seed=5
    )
    budgets = dict(rows(mixed_df.select("source", "budget").distinct()))
    assert budgets[None] == 905 and sum(budgets.values()) == 1810

    sampling_hash = F.xxhash64(F.lit(5), "doc_id", "text")
    epochs_df = corpus.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    expected, tokens_used = [], Counter()
    for doc_id, text, *_, source, epoch in rows(
        epochs_df.orderBy("epoch", F.xxhash64(sampling_hash, "epoch"))
    ):
        if tokens_used[source] < budgets[source]:
            tokens_used[source] += len(text.split())
            expected.append((doc_id, epoch))
    assert sorted_rows(mixed_df.select("doc_id", "epoch")) == sorted(expected)


def test_sampling_depends_on_seed_not_partitioning(corpus):
    def sample_ids(df, seed: int):
        mixed_df = mix_to_weights(df, EQUAL_DOMAIN_SHARES, budget_share=0.5, seed=seed)
        return sorted_rows(mixed_df.select("doc_id"))

    assert (
        sample_ids(corpus, 1)
        == sample_ids(corpus.repartition(5), 1)
        != sample_ids(corpus, 2)
    )


def test_handles_nulls_duplicates_and_zero_weight_nodes(spark):
    duplicate_row = (None, "a b", None, None, None)
    data = [
        duplicate_row,
        duplicate_row,
        (1, None, None, None, None),
        (2, "", "web", "en", "blank"),
    ]
    df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*data, (3, "c", "spam", "en", "s")])
    )
    mixed_df = mix_to_weights(df, Share(children={"spam": Share(0)}))
    assert sorted_rows(mixed_df["doc_id", "tokens"]) == [(None, 2), (None, 2), (1, 0)]
    assert preserves_clashing_columns(mixed_df)


def test_rejects_too_many_leaves_and_negative_weights(corpus):
    with pytest.raises(ValueError, match="max_leaves"):
        mix_to_weights(corpus, EQUAL_DOMAIN_SHARES, max_leaves=3)
    with pytest.raises(ValueError, match="negative"):
        Share(-1)
