"""Five-stage pipeline that turns raw documents into a sharded training set.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last preserve the input schema, including extra columns of any name. Texts are never truncated.
Duplicate rows are kept or dropped together, except in near-deduplication, which keeps one of them.
Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import MIXTURE, SHARDS, mixture_levels, read_table
from starmart.llm.decontamination import decontaminate
from starmart.llm.language import fit_language_model, identify_language
from starmart.llm.mixing import mix_to_weights
from starmart.llm.sharding import assign_shards, write_shards
from starmart.llm.simhash import keep_one_per_group
from starmart.runtime.session import build_session
from starmart.runtime.workspace import RollingStagingTable

# Token budget of the training set, as a fraction of the cleaned corpus.
TOKEN_SHARE = 0.8


def _pack_row_with_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that protects the input from column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, and texts that are null, empty or letterless.

    Each document is scored by models that were not trained on its text, so a `lang` label does not
    guarantee that it is kept. Unlabeled documents are excluded from training but still scored.
    """
    model = fit_language_model(docs)
    identified_df = identify_language(
        _pack_row_with_columns(docs, "text"), model, counted=True
    )
    return identified_df.filter(~F.col("rejected")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates.

    Null and empty texts form one group. Unique texts are kept even if the id is null or duplicated.
    """
    return keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their target weights. Null counts as a separate source.

    Uses a single epoch to avoid reintroducing duplicates into the deduplicated corpus.
    """
    packed_df = _pack_row_with_columns(docs, "doc_id", "text", "lang", "source")
    mixed_df = mix_to_weights(
        packed_df, MIXTURE, levels=mixture_levels(), budget_share=TOKEN_SHARE
    )
    return mixed_df.select("row.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to contiguous shards of similar byte size, adding `size`, `shard` and `slot`."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    staging_table = RollingStagingTable()
    for name, stage in stages:
        docs = staging_table.stage(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output for the next.

    Each output is deleted once the next stage completes, so copies of the corpus do not accumulate.
    """
    return _apply_stages(spark, sf_dir, STAGES)


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus folder into a new folder of shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args(arguments)
    spark = build_session()
    mixed_df = _apply_stages(spark, options.corpus, STAGES[:-1])
    write_shards(cut_into_shards(spark, mixed_df, options.corpus), options.output)


if __name__ == "__main__":
    main()
