"""Character n-gram counting and text scoring.

Texts are normalized first: letters are lowercased, combining marks are kept, and each run of other
characters is collapsed to a single space.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import utf8_bytes
from starmart.llm.kneser_ney import hash_ngrams, is_stored

_SPACE = ord(" ")
_LETTER_CODE_POINT_LIMIT = 0x40000
_CHUNK_CHARS = 1 << 19


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table of normalized code points. The last entry covers all higher ones."""
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, normalized), np.uint32)


@dataclass(frozen=True)
class _Chunk:
    """Dictionary-encoded n-grams of a group of text segments.

    Segment i belongs to text `owners[i]`, and its n-grams begin at `gram_numbers[starts[i]]`.
    """

    owners: np.ndarray
    starts: np.ndarray
    distinct_grams: np.ndarray
    gram_numbers: np.ndarray

    @classmethod
    def of(cls, owners: list[int], segments: list[np.ndarray], order: int) -> "_Chunk":
        sizes = np.array([len(segment) - order + 1 for segment in segments])
        ngrams = np.lib.stride_tricks.sliding_window_view(
            np.concatenate(segments), order
        )
        # Exclude windows that cross a segment boundary.
        valid_positions = np.arange(sizes.sum()) + np.repeat(
            np.arange(len(sizes)) * (order - 1), sizes
        )
        encoded = pa.array(hash_ngrams(ngrams)[valid_positions]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        position_by_id = np.empty(len(encoded.dictionary), np.intp)
        position_by_id[ngram_ids] = valid_positions
        return cls(
            np.array(owners), sizes.cumsum() - sizes, ngrams[position_by_id], ngram_ids
        )


def _iter_ngram_chunks(
    texts: Iterable[bytes], folding: np.ndarray, order: int
) -> Iterator[_Chunk]:
    """Yield the n-grams of the texts in chunks of bounded size, skipping texts with no letters."""
    text_indices, segments, chunk_size = [], [], 0
    for text_index, raw_bytes in enumerate(texts):
        text = raw_bytes.decode(errors="replace")
        if not any(map(str.isalpha, text)):
            continue
        code_points = np.frombuffer(
            f"{' ' * (order - 1)}{text} ".encode("utf-32-le"), "<u4"
        )
        normalized = folding.take(code_points, mode="clip")
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[: order - 1] = True
        symbols = normalized[keep_mask]
        for start in range(0, len(symbols) - order + 1, _CHUNK_CHARS):
            text_indices.append(text_index)
            segments.append(symbols[start : start + _CHUNK_CHARS + order - 1])
            chunk_size += len(segments[-1])
            if chunk_size >= _CHUNK_CHARS:
                yield _Chunk.of(text_indices, segments, order)
                text_indices, segments, chunk_size = [], [], 0
    if segments:
        yield _Chunk.of(text_indices, segments, order)


def _count_partition_ngrams(
    folding: np.ndarray, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = defaultdict(list)
        for lang, fold, text in zip(*(column.to_pylist() for column in batch.columns)):
            groups[lang, fold].append(text)
        for (lang, fold), texts in groups.items():
            for chunk in _iter_ngram_chunks(texts, folding, order):
                ngrams = chunk.distinct_grams
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "fold": pa.repeat(fold, len(ngrams)),
                        "gram": pa.array(ngrams.view(f"U{order}").ravel(), pa.string()),
                        "count": np.bincount(chunk.gram_numbers),
                    }
                )


def count_ngrams(
    labeled_df: DataFrame, order: int, fold: Column | int = 0
) -> DataFrame:
    """Count the character n-grams in `text`, grouped by `lang`, `fold` and `gram`.

    Counts are pre-aggregated within each task before the shuffle.
    """
    texts_df = labeled_df.select(
        "lang", F.lit(fold).alias("fold"), utf8_bytes("text").alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_partition_ngrams, _build_normalization_table(), order),
        "lang string, fold bigint, gram string, count bigint",
    )
    return partial_counts_df.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def _iter_chunks_by_model_set(
    texts: pa.Array, model_set_ids: pa.Array, folding: np.ndarray, order: int
) -> Iterator[tuple[int, _Chunk]]:
    """Group texts by model set, chunk them with `_iter_ngram_chunks` and yield (set id, chunk)."""
    set_ids = model_set_ids.to_numpy()
    for set_id in np.unique(set_ids).tolist():
        row_indices = np.flatnonzero(set_ids == set_id)
        for chunk in _iter_ngram_chunks(
            (texts[i].as_py() for i in row_indices), folding, order
        ):
            yield set_id, replace(chunk, owners=row_indices[chunk.owners])


def cross_entropies(
    text_col: str, model_sets: Sequence[Broadcast], order: int, panel: Column | int = 0
) -> Column:
    """Return a struct of a text's `length` in characters and `entropies` in bits per character.

    Each model set holds one `KneserNey` model per language, and `panel` is the index of the set to
    use for a row. There is one entropy per language. Texts with no letters have length 0. The
    caller must add the bits for the n-grams reported by `count_pruned_ngrams`.
    """
    normalization_table = _build_normalization_table()

    @F.arrow_udf("struct<length:bigint,entropies:array<double>>")
    def score_texts(texts: pa.Array, set_ids: pa.Array) -> pa.Array:
        num_languages = len(model_sets[0].value)
        lengths = np.zeros(len(texts), np.int64)
        bits = np.zeros((num_languages, len(texts)))
        for set_id, chunk in _iter_chunks_by_model_set(
            texts, set_ids, normalization_table, order
        ):
            np.add.at(
                lengths,
                chunk.owners,
                np.diff(chunk.starts, append=len(chunk.gram_numbers)),
            )
            models = model_sets[set_id].value
            stored_mask = is_stored(models, chunk.distinct_grams)
            for model, totals in zip(models, bits):
                surprisal = (model.bits(chunk.distinct_grams) * stored_mask)[
                    chunk.gram_numbers
                ]
                np.add.at(
                    totals, chunk.owners, np.add.reduceat(surprisal, chunk.starts)
                )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_languages
        entropies = pa.ListArray.from_arrays(
            offsets, (bits / np.maximum(lengths, 1)).T.ravel()
        )
        return pa.StructArray.from_arrays([lengths, entropies], ["length", "entropies"])

    return score_texts(utf8_bytes(text_col), F.lit(panel))


def count_pruned_ngrams(
    texts_df: DataFrame, model_sets: Sequence[Broadcast], order: int
) -> DataFrame:
    """Return partial counts, per `key` and `panel`, of n-grams missing from the row's model set."""
    normalization_table = _build_normalization_table()

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, chunk in _iter_chunks_by_model_set(
                batch["text"], batch["panel"], normalization_table, order
            ):
                ngrams = chunk.distinct_grams
                ngram_ids = chunk.gram_numbers
                pruned_mask = ~is_stored(model_sets[set_id].value, ngrams)[ngram_ids]
                row_indices = np.repeat(
                    chunk.owners, np.diff(chunk.starts, append=len(ngram_ids))
                )
                pair_ids = (row_indices * len(ngrams) + ngram_ids)[pruned_mask]
                pair_ids, counts = np.unique(pair_ids, return_counts=True)
                ngram_strings = pa.array(ngrams.view(f"U{order}").ravel(), pa.string())
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(pair_ids // len(ngrams)),
                        "panel": pa.repeat(set_id, len(pair_ids)),
                        "gram": ngram_strings.take(pair_ids % len(ngrams)),
                        "count": counts,
                    }
                )

    return texts_df.select("key", "panel", utf8_bytes("text").alias("text")).mapInArrow(
        count_partition, "key binary, panel bigint, gram string, count bigint"
    )
