"""Detection and removal of benchmark contamination in training data, using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.expressions import text_or_empty
from starmart.llm.positional_index import PositionalIndex, tokenize
from starmart.operators.skew import salted_lookup
from starmart.runtime.workspace import stage_as_table

WINDOW_WORDS = 10


def find_benchmark_passages(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the `PositionalIndex.search` passages that match a benchmark window, with `item_id`.

    A window is any `window_words` consecutive words of an item. Shorter items form a single window,
    and null or empty items have none. Rows with the same id, including null, count as one item.
    """
    tokenized_df = benchmark_df.select(
        named(item_id_col).alias("item_id"),
        tokenize(text_or_empty(text_col)).alias("words"),
    )
    tokenized_df = tokenized_df.filter(F.size("words") > 0).distinct()
    items_df = stage_as_table(
        tokenized_df.withColumn("query", F.monotonically_increasing_id()), "items"
    )

    last_start = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = F.sequence(F.lit(1), last_start + 1)
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    passages_df = index.search(
        items_df.select("query", F.explode(windows).alias("words")), slop
    )
    passages_df = stage_as_table(passages_df, "passages")
    return salted_lookup(
        passages_df, items_df.select("query", "item_id"), "query", "inner"
    ).drop("query")


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by an array of passages, counting overlaps only once."""

    def merge_interval(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reach"], passage["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], passage["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("bigint")
    initial_value = F.struct(zero.alias("words"), zero.alias("reach"))
    return F.aggregate(F.sort_array(passages), initial_value, merge_interval)["words"]


def measure_contamination(index: PositionalIndex, passages_df: DataFrame) -> DataFrame:
    """Compute contamination metrics per indexed row from the output of `find_benchmark_passages`.

    In addition to `doc_id` and `n_words`, the result contains:

    - `n_hit`: the number of words covered by exact matches.
    - `item_ids`: the sorted, non-null ids of the exactly matched benchmark items.
    - `contaminated`: whether there is any exact match.
    - `n_near`: the number of words covered by exact or proximity matches.

    Null and empty texts are never contaminated, and an empty benchmark contaminates nothing.
    Duplicate rows are preserved, and an empty corpus returns no rows.
    """
    span = F.struct("start", "end")
    is_exact = F.col("exact")
    hits_df = passages_df.groupBy("segment", "origin").agg(
        _count_covered_words(F.collect_set(F.when(is_exact, span))).alias("n_hit"),
        _count_covered_words(F.collect_set(span)).alias("n_near"),
        F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
            "item_ids"
        ),
    )
    metrics_df = index.documents().join(hits_df, ["segment", "origin"], "left")
    metrics_df = metrics_df.fillna(0, ["n_hit", "n_near"])
    return metrics_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that contain any window of a benchmark item, preserving all columns.

    Each row is checked on its own full text, even if its id is duplicated or null. Null and empty
    texts are kept, duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    join_key = F.struct(
        named(doc_id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )
    texts_df = documents_df.select(
        join_key.alias("doc_id"), named(text_col).alias("text")
    )
    index = PositionalIndex.build(texts_df)
    passages_df = find_benchmark_passages(
        index, benchmark_df, window_words=window_words, slop=slop
    )
    contaminated_df = (
        index.documents()
        .join(passages_df, ["segment", "origin"], "semi")
        .select("doc_id")
    )
    contaminated_df = stage_as_table(contaminated_df.distinct(), "contaminated")
    keyed_df = documents_df.select(F.struct("*").alias("row"), join_key.alias("doc_id"))
    return keyed_df.join(contaminated_df, "doc_id", "anti").select("row.*")
