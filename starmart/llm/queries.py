"""Queries that run the corpus operators on a corpus folder with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import secret_scan
from starmart.llm.corpus import MIXTURE, SHARDS, mixture_levels, read_table
from starmart.llm.decontamination import find_benchmark_passages, measure_contamination
from starmart.llm.expressions import to_hex64, utf8_bytes
from starmart.llm.language import fit_language_model, identify_language
from starmart.llm.mixing import mix_to_weights
from starmart.llm.positional_index import PositionalIndex
from starmart.llm.sharding import assign_shards, record_size
from starmart.llm.simhash import near_duplicate_groups
from starmart.llm.spans import span_summary_columns
from starmart.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.7
PROXIMITY_SLOP = 2


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's secrets, counting live (single-source) and example secrets."""
    documents = read_table(spark, folder, "documents")
    scanned_df = secret_scan.scan_secrets(
        documents, repository="doc_id", owner="source"
    )

    def count_secrets(verdict: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["verdict"] == verdict)
        return (
            F.size(F.array_distinct(matching_spans["digest"]))
            .cast("bigint")
            .alias(f"{verdict}_secrets")
        )

    summary_cols = span_summary_columns(
        F.col("secrets"), list(secret_scan.CERTAIN_FORMATS), secret_scan.KINDS
    )
    return scanned_df.select(
        "doc_id", *summary_cols, count_secrets("live"), count_secrets("example")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", to_hex64(F.col("fingerprint"))).drop(
        "leads"
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample documents to the target weights with a corpus-sized budget and at most four epochs."""
    domain, *sublevels = levels = mixture_levels()
    documents = read_table(spark, folder, "documents")
    mixture_df = mix_to_weights(documents, MIXTURE, levels=levels, max_epochs=4)
    return mixture_df.select(
        "doc_id", domain.alias("domain"), *sublevels, "epoch", "tokens", "budget"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    benchmark = read_table(spark, folder, "benchmark")
    passages = find_benchmark_passages(index, benchmark, slop=PROXIMITY_SLOP)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(index, passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with leave-one-out models, holding out a quarter."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    predictions_df = identify_language(documents, model, counted=~held_out)
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum and position in contiguous, byte-balanced shards."""
    records_df = read_table(spark, folder, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(records_df, SHARDS, size=F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Adding a shard shifts every byte-based boundary, so rows have no stable target shard.
        F.lit(None).cast("int").alias("grown_shard"),
    )
