"""Tests for the corpus pipeline stages, using synthetic documents with injected test cases."""

from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.corpus import SHARDS, read_table
from starmart.runtime.filesystem import list_names
from starmart.runtime.workspace import shared_folder, stage_as_table
from tests.llm.corpora import (
    generate_gibberish,
    preserves_clashing_columns,
    generate_prose,
    write_corpus,
)
from tests.support.compare import rows


def ids_after_each_stage(spark, folder: str):
    docs_df, ids_by_stage = read_table(spark, folder, "documents"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_as_table(stage(spark, docs_df, folder), name)
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs_df.select("doc_id"))]
    return ids_by_stage, docs_df


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    languages = ["en", "en", "de", "fr"]
    clean = [
        (n, generate_prose(n, 80, lang), lang, f"src{n % 7}")
        for n, lang in enumerate(languages * 75)
    ]
    long_text = generate_prose(1000, 4000)
    benchmark_text = generate_prose(1001, 30)
    injected = [
        (300, long_text, "en", "src0"),
        (301, "qzx vjw kkp " * 20, None, "src0"),
        (302, clean[5][1], "en", "src1"),
        (303, long_text + " ending", "en", "src2"),
        (
            304,
            f"{generate_prose(1002, 40)} {benchmark_text[: len(benchmark_text) // 2].upper()}",
            "en",
            "src3",
        ),
    ]
    folder = write_corpus(
        tmp_path, documents=clean + injected, benchmark=[(0, benchmark_text)]
    )

    ids_by_stage, sharded_df = ids_after_each_stage(spark, folder)
    assert sorted(ids_by_stage["language_id"]) == [*range(301), 302, 303, 304]
    assert sorted(ids_by_stage["near_dedup"]) == [*range(301), 304]
    assert sorted(ids_by_stage["decontamination"]) == list(range(301))
    assert sorted(ids_by_stage["sharding"]) == sorted(set(ids_by_stage["mixing"]))
    word_count = sum(len(text.split()) for (text,) in rows(sharded_df.select("text")))
    assert corpus_pipeline.TOKEN_SHARE <= word_count / (300 * 80 + 4000) < 1


def test_language_filter_drops_labelled_gibberish_and_keeps_short_clean_texts(
    spark, tmp_path
):
    languages = ["en", "de", "fr"]
    clean = [
        (generate_prose(n, 80, lang), lang) for n, lang in enumerate(languages * 80)
    ]
    short = [
        (generate_prose(500 + n, 1 + n % 4, lang), lang)
        for n, lang in enumerate(languages * 12)
    ]
    # Synthetic gibberish with valid labels, a null label and a label of its own, plus many duplicates.
    gibberish = [
        (generate_gibberish(n, 150), lang)
        for n, lang in enumerate([*languages * 10, None, "xx"])
    ]
    texts = clean + short + gibberish + gibberish[:1] * 20
    folder = write_corpus(
        tmp_path, documents=[(n, *text) for n, text in enumerate(texts)]
    )

    docs_df = read_table(spark, folder, "documents")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    assert sorted(doc_id for (doc_id,) in rows(filtered_df.select("doc_id"))) == list(
        range(len(clean + short))
    )


def test_all_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, awkward_corpus
):
    ids_by_stage, sharded_df = ids_after_each_stage(spark, awkward_corpus)
    assert not {100, 101, 102, 103} & set(ids_by_stage["language_id"])
    assert (
        ids_by_stage["language_id"].count(0) == 2
        and None in ids_by_stage["language_id"]
    )
    assert Counter(ids_by_stage["language_id"]) == Counter(
        [*ids_by_stage["near_dedup"], 0, 1, 110]
    )
    assert set(ids_by_stage["near_dedup"]) - set(ids_by_stage["decontamination"]) == {
        9,
        12,
    }
    assert preserves_clashing_columns(sharded_df)


@pytest.mark.parametrize(
    ("folder", "shards"), [("sample", SHARDS), ("empty_corpus", 0)]
)
def test_end_to_end_run_produces_expected_shard_count(spark, request, folder, shards):
    sharded_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert sharded_df.columns[-3:] == ["size", "shard", "slot"]
    assert sharded_df.select("shard").distinct().count() == shards


def test_run_retains_only_final_stage_output(spark, awkward_corpus, monkeypatch):
    stages = [(f"copy{n}", lambda spark, df, folder: df) for n in range(3)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result_df = corpus_pipeline.run(spark, awkward_corpus)
    staged_labels = {
        name.partition("-")[0] for name in list_names(spark, shared_folder(spark))
    }
    assert staged_labels & set(dict(stages)) == {"copy2"}
    assert result_df.count() == read_table(spark, awkward_corpus, "documents").count()


def test_cli_writes_output_partitioned_by_shard(spark, awkward_corpus, tmp_path):
    corpus_pipeline.main([awkward_corpus, f"{tmp_path}/shards"])
    output_df = spark.read.parquet(f"{tmp_path}/shards")
    assert output_df.count() == output_df.select("text").distinct().count() > 20
    assert (tmp_path / "shards" / "shard=0").is_dir()
