"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is a single Parquet table, split on document boundaries into segments of a few megabytes
of text. Every word of every document is indexed. Posting lists are per segment, so they stay short
even for frequent terms, building needs no shuffle, and a search shuffles only the posting lists of
the query terms.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import ascii_lower, named
from starmart.llm.batches import use_small_batches
from starmart.llm.expressions import utf8_bytes
from starmart.operators.skew import BROADCAST_BYTES, salted_lookup, tiled_left_join
from starmart.runtime.filesystem import create_temporary_folder
from starmart.runtime.sizing import broadcast_if_small, is_small
from starmart.runtime.workspace import shared_folder, stage_as_table

# A word is a run of digits, ASCII letters and non-ASCII characters. Defined both as a regex and as
# a byte translation table that lowercases words and replaces everything else with spaces.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
# Sentinel term inserted before each document's first word. It cannot collide with a real word.
DOCUMENT_START = "^"

SEGMENT_BYTES = 8 << 20
PHRASES_PER_BLOCK = 200_000
_SEARCH_GROUP_KEY = ("segment", "block")
_PASSAGE_COLUMNS = ("origin", "query", "start", "end", "exact")


def tokenize(text: Column) -> Column:
    """Split text into words using the same normalization as the index."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _index_segment(segment_id: int, documents: pa.RecordBatch) -> pa.Table:
    """Build one row per term and one per document, with nulls in the other row type's columns."""
    start_marker = f" {DOCUMENT_START} ".encode()
    texts = documents["text"].to_pylist()
    joined_bytes = b"".join(
        start_marker + text.translate(_BYTE_NORMALIZATION_TABLE) for text in texts
    )
    segment_text = pa.array([joined_bytes.strip()], pa.binary()).view(pa.string())
    tokens = pc.ascii_split_whitespace(segment_text).flatten().dictionary_encode()

    term_ids = tokens.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(term_ids)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
    list_offsets = np.concatenate([[0], frequencies.cumsum()]).astype(np.int32)
    postings = {
        "term": tokens.dictionary,
        "frequency": frequencies,
        "positions": pa.ListArray.from_arrays(list_offsets, positions),
    }
    doc_offsets = positions[: frequencies[0]].astype(np.int64)
    doc_lengths = np.diff(doc_offsets, append=len(term_ids)) - 1
    doc_metadata = {
        "doc_id": documents["doc_id"],
        "origin": doc_offsets,
        "n_words": doc_lengths,
    }
    table = pa.concat_tables(
        [pa.table(postings), pa.table(doc_metadata)], promote_options="default"
    )
    return table.append_column("segment", pa.repeat(segment_id, len(table)))


def _index_partition(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in filter(len, batches):
        end_offsets = pc.binary_length(batch["text"]).to_numpy().cumsum(dtype=np.int64)
        num_segments = max(round(end_offsets[-1] / segment_bytes), 1)
        split_points = (
            np.flatnonzero(np.diff(end_offsets * num_segments // (end_offsets[-1] + 1)))
            + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield from _index_segment(next(segment_ids), batch[start:end]).to_batches()


def find_phrase_spans(
    posting_lists: Sequence[np.ndarray], slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last positions of in-order matches with at most `slop` extra words.

    `posting_lists` holds the positions of each phrase term. The rarest term's positions are
    filtered against the other lists, from rarest to most frequent, each shifted by its relative
    offset in the phrase.
    """
    rarest_idx, *other_indices = sorted(
        range(len(posting_lists)), key=lambda i: len(posting_lists[i])
    )
    anchors = posting_lists[rarest_idx]
    for i in other_indices:
        expected = anchors + (i - rarest_idx)
        nearest = posting_lists[i].take(
            posting_lists[i].searchsorted(expected - slop), mode="clip"
        )
        anchors = anchors[abs(nearest - expected) <= slop]
        if not len(anchors):
            return anchors, anchors

    first = anchors
    last = anchors
    in_order = np.ones(len(anchors), bool)
    for next_postings in posting_lists[rarest_idx + 1 :]:
        following = next_postings.take(
            next_postings.searchsorted(last, side="right"), mode="clip"
        )
        last, in_order = following, in_order & (following > last)
    for prev_postings in reversed(posting_lists[:rarest_idx]):
        preceding = prev_postings.take(
            prev_postings.searchsorted(first) - 1, mode="clip"
        )
        first, in_order = preceding, in_order & (preceding < first)
    is_match = in_order & (last - first < len(posting_lists) + slop)
    return first[is_match], last[is_match]


def _merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_starts = np.flatnonzero(starts[1:] >= max_ends[:-1]) + 1
    return starts[np.append(0, group_starts)], max_ends[np.append(group_starts - 1, -1)]


def _search_segment(slop: int, postings: pa.Table, phrases: pa.Table) -> pa.Table:
    """Return the passages in one segment that match one block of phrases."""
    list_array = postings["positions"].combine_chunks()
    positions = list_array.values.to_numpy()
    bounds = pairwise(list_array.offsets.to_pylist())
    posting_lists = {
        term: positions[a:b]
        for term, (a, b) in zip(postings["term"].to_pylist(), bounds)
    }

    spans_by_query: dict[int, list[np.ndarray]] = {}
    for query, words in zip(phrases["query"].to_pylist(), phrases["words"].to_pylist()):
        if all(word in posting_lists for word in words):
            first, last = find_phrase_spans(
                [posting_lists[word] for word in words], slop
            )
            if len(first):
                spans = np.stack([first, last + 1, last - first < len(words)])
                spans_by_query.setdefault(query, []).append(spans)

    passages = [np.empty((len(_PASSAGE_COLUMNS), 0), np.int64)]
    doc_offsets = posting_lists[DOCUMENT_START]
    for query, spans in spans_by_query.items():
        starts, ends, is_exact = np.concatenate(spans, axis=1)
        in_one_document = doc_offsets.searchsorted(starts) == doc_offsets.searchsorted(
            ends
        )
        for exact in np.unique(is_exact[in_one_document]):
            mask = in_one_document & (is_exact == exact)
            start, end = _merge_overlaps(starts[mask], ends[mask])
            doc_offset = doc_offsets[doc_offsets.searchsorted(start) - 1]
            columns = (
                doc_offset,
                query,
                start - doc_offset - 1,
                end - doc_offset - 1,
                exact,
            )
            passages.append(np.stack(np.broadcast_arrays(*columns)))
    table = pa.table(dict(zip(_PASSAGE_COLUMNS, np.concatenate(passages, axis=1))))
    return table.append_column("segment", pa.repeat(postings["segment"][0], len(table)))


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Documents are keyed by `segment` and `origin` (offset in the segment)."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every row into a new folder, by default a temporary one scoped to the application.

        Null and empty texts are indexed as empty documents, and a text never spans segments.
        Duplicate rows and rows with null ids are separate documents. Other columns are ignored.
        """
        use_small_batches(documents)
        spark = documents.sparkSession
        folder = (
            folder
            or f"{create_temporary_folder(spark, shared_folder(spark), 'index')}/postings"
        )
        texts_df = documents.select(
            named(doc_id).alias("doc_id"), utf8_bytes(text).alias("text")
        )
        schema = (
            "term string, frequency bigint, positions array<int>, "
            f"doc_id {texts_df.dtypes[0][1]}, origin bigint, n_words bigint, segment bigint"
        )
        index_df = texts_df.mapInArrow(partial(_index_partition, segment_bytes), schema)
        # The Parquet v2 writer delta-encodes the ascending positions, which keeps them compact.
        index_df.write.option("parquet.writer.version", "v2").parquet(folder)
        return cls(spark, folder)

    def postings(self) -> DataFrame:
        """Return the `frequency` and ascending `positions` for each `segment` and `term`."""
        df = self.spark.read.parquet(self.folder).filter(F.col("term").isNotNull())
        return df.select("segment", "term", "frequency", "positions")

    def documents(self) -> DataFrame:
        """Return `segment`, `origin`, `doc_id` and `n_words` for each indexed document."""
        df = self.spark.read.parquet(self.folder).filter(F.col("origin").isNotNull())
        return df.select("segment", "origin", "doc_id", "n_words")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Return passages matching `phrases`, rows of a bigint `query` and non-empty `words` array.

        Each passage has `segment`, `origin`, `query`, and zero-based word offsets `start` and `end`
        (exclusive). `exact` is true for contiguous matches and false for matches with up to `slop`
        intervening words. A query may have multiple phrases; its overlapping matches with the same
        `exact` value are merged into one passage. Each task processes one segment and about
        `phrases_per_block` phrases at a time.
        """
        phrases = stage_as_table(phrases.select("query", "words").distinct(), "phrases")
        num_blocks = phrases.count() // phrases_per_block + 1
        phrases = phrases.withColumn(
            "block", F.pmod(F.xxhash64("query"), F.lit(num_blocks))
        )
        query_term = F.explode(F.array_append("words", DOCUMENT_START)).alias("term")
        terms_df = stage_as_table(
            phrases.select(query_term, "block").distinct(), "terms"
        )

        postings_df = self.postings().join(broadcast_if_small(terms_df), "term")
        probes_df = _route_by_rarest_term(
            phrases, stage_as_table(postings_df.drop("positions"), "sizes")
        )
        cogrouped = (
            postings_df.drop("frequency")
            .groupBy(*_SEARCH_GROUP_KEY)
            .cogroup(probes_df.groupBy(*_SEARCH_GROUP_KEY))
        )
        schema = ", ".join(f"{name} bigint" for name in (*_PASSAGE_COLUMNS, "segment"))
        passages_df = cogrouped.applyInArrow(
            lambda left, right: _search_segment(slop, left, right), schema
        )
        return passages_df.withColumn("exact", F.col("exact") == 1)


def _route_by_rarest_term(phrases: DataFrame, term_frequencies: DataFrame) -> DataFrame:
    """Join each phrase to only the segments containing its rarest term by corpus frequency.

    The output can be much larger than either input. If the phrases are small enough to broadcast,
    the join runs in the search task, so its output is never shuffled. Otherwise a tiled join
    handles skew from terms that are the rarest in many phrases or occur in many segments.
    """
    term_totals_df = term_frequencies.groupBy("block", "term").agg(
        F.sum("frequency").alias("total")
    )
    phrase_terms_df = phrases.withColumn("term", F.explode(F.array_distinct("words")))
    with_totals_df = salted_lookup(
        phrase_terms_df, term_totals_df.drop("block").distinct(), "term"
    )
    anchor = F.struct("block", "term")
    rarest_anchor = F.min_by(
        anchor, F.struct(F.coalesce("total", F.lit(0)), "term")
    ).alias("anchor")
    anchored_df = stage_as_table(
        with_totals_df.groupBy("query", "words").agg(rarest_anchor), "anchored-phrases"
    )

    segment_terms_df = term_frequencies.select(
        *_SEARCH_GROUP_KEY, anchor.alias("anchor")
    )
    if is_small(anchored_df, BROADCAST_BYTES):
        pairs_df = segment_terms_df.repartition(*_SEARCH_GROUP_KEY).join(
            F.broadcast(anchored_df), "anchor"
        )
    else:
        pairs_df = tiled_left_join(
            anchored_df, segment_terms_df, "anchor", ("words", "segment")
        ).dropna()
    return pairs_df.select(*_SEARCH_GROUP_KEY, "query", "words")
