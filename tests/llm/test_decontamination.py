import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.llm import positional_index
from starmart.llm.decontamination import (
    find_benchmark_passages,
    measure_contamination,
    decontaminate,
)
from starmart.llm.positional_index import DOCUMENT_START, PositionalIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df

ITEMS_SCHEMA = "item_id string, text string"


def generate_repetitive_text(rng: random.Random, max_words: int) -> str:
    """Generate text from a tiny vocabulary so that phrases often repeat, overlap and nearly match."""
    words = rng.choices(["a", "A,", "b", "c-", "É", "7"], k=rng.randint(0, max_words))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [generate_repetitive_text(rng, 40) for _ in range(150)] + [
        None,
        "",
        "^ ^",
        "a_b\x00c",
    ]


@pytest.fixture(scope="module")
def index(spark, texts, tmp_path_factory):
    index_path = f"{tmp_path_factory.mktemp('index')}/postings"
    PositionalIndex.build(documents(spark, texts), index_path, segment_bytes=400)
    return PositionalIndex(spark, index_path)


def test_stored_index_round_trips_all_words(index, texts):
    postings = rows(index.postings().filter(F.col("term") != DOCUMENT_START))
    term_by_position = {
        (segment, pos): term
        for segment, term, _, positions in postings
        for pos in positions
    }
    reconstructed = {
        doc_id: [
            term_by_position.pop((segment, origin + 1 + offset))
            for offset in range(word_count)
        ]
        for segment, origin, doc_id, word_count in rows(index.documents())
    }
    assert (
        reconstructed == dict(enumerate(map(brute_force.words, texts)))
        and not term_by_position
    )


@pytest.mark.parametrize(("slop", "block_phrases"), [(0, 1000), (1, 7), (3, 1000)])
def test_phrase_search_matches_brute_force_scan(
    spark, index, texts, slop, block_phrases
):
    rng = random.Random(slop)
    phrases = [rng.choices("aabcÉ7", k=rng.randint(1, 7)) for _ in range(40)] + [
        ["a", "absent"]
    ]
    queries_df = make_df(
        spark, "query bigint, words array<string>", list(enumerate(phrases))
    )
    matches_df = index.search(queries_df, slop, block_phrases).join(
        index.documents(), ["segment", "origin"]
    )
    expected = [
        (doc_id, query_id, brute_force.contains_phrase_with_slop(words, phrase, 0))
        for doc_id, words in enumerate(map(brute_force.words, texts))
        for query_id, phrase in enumerate(phrases)
        if brute_force.contains_phrase_with_slop(words, phrase, slop)
    ]
    assert (
        sorted_rows(matches_df.groupBy("doc_id", "query").agg(F.bool_or("exact")))
        == expected
    )


def test_small_phrase_set_is_broadcast_without_shuffling_join_output(
    spark, index, capsys
):
    index.search(
        make_df(spark, "query bigint, words array<string>", [(0, ["a", "b"])])
    ).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    cogroup_idx = next(
        n for n, line in enumerate(plan_lines) if "FlatMapCoGroupsInArrow" in line
    )
    join_idx = next(
        n for n, line in enumerate(plan_lines) if "BroadcastHashJoin [anchor" in line
    )
    post_join_nodes = [
        line
        for line in plan_lines[cogroup_idx + 1 : join_idx]
        if line.lstrip().startswith("+-")
    ]
    assert post_join_nodes and not any("Exchange" in line for line in post_join_nodes)


def test_tiled_join_matches_broadcast_join_for_skewed_anchor_term(
    spark, index, monkeypatch
):
    phrases = [
        (query_id, ["7", *words])
        for query_id, words in enumerate(product("abc", repeat=7))
    ]
    queries_df = make_df(
        spark, "query bigint, words array<string>", [*phrases, (-1, ["absent"])]
    )
    broadcast_rows = sorted_rows(index.search(queries_df))
    monkeypatch.setattr(positional_index, "BROADCAST_BYTES", 0)
    assert broadcast_rows and sorted_rows(index.search(queries_df)) == broadcast_rows


def test_contamination_metrics_match_brute_force_sliding_window(spark, index, texts):
    rng = random.Random(1)
    items = [
        (f"item{n % 9}", f"b 7 {generate_repetitive_text(rng, 9)}") for n in range(12)
    ] + [(None, "7 7 7")]
    passages = find_benchmark_passages(
        index, make_df(spark, ITEMS_SCHEMA, items), window_words=5, slop=2
    )
    result_df = measure_contamination(index, passages).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    windows = brute_force.index_benchmark_windows(items, 5)
    expected = [
        (doc_id, *brute_force.measure_overlap(text, windows))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted_rows(result_df) == expected


@pytest.mark.parametrize(("slop", "near_copy_stays"), [(0, True), (1, False)])
def test_decontaminate_filters_rows_by_text_despite_duplicate_or_null_ids(
    spark, slop, near_copy_stays
):
    leaked_text = "x one two three y"
    near_copy = (2, "one two and three")
    data = [
        (1, leaked_text),
        (1, "clean"),
        (1, "clean"),
        (None, leaked_text),
        (None, None),
        near_copy,
    ]
    df = with_clashing_columns(make_df(spark, "doc_id bigint, text string", data))
    clean_df = decontaminate(
        df, make_df(spark, ITEMS_SCHEMA, [("short", "One, two; three")]), slop=slop
    )
    expected = [(None, None), (1, "clean"), (1, "clean")] + [
        near_copy
    ] * near_copy_stays
    assert sorted_rows(
        clean_df.select("doc_id", "text")
    ) == expected and preserves_clashing_columns(clean_df)
