"""Dense feature extraction for toxicity scoring."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import utf8_bytes

# Seed list of common English insults, independent of the training labels.
INSULTS = frozenset(
    "asshole bastard bitch cretin dumb dumbass fool fuck idiot idiots imbecile jerk loser losers"
    " moron morons scum scumbag shit stupid".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself you're u ur du dich dir dein deine tu toi ton vous votre tú usted"
    " ustedes vosotros".split()
)
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

CONTEXT_WINDOW_WORDS = 3
STEM_LENGTHS = (4, 5, 6)
STEM_SUFFIX = "~"
ALL_WORDS_KEY = ""

_INNER_SYMBOL_PATTERN = re.compile(r"[^\W\d_][\d@$!*._]+[^\W\d_]")
_REPEATED_LETTER_PATTERN = re.compile(r"([^\W\d_])\1{2,}")
_SEPARATOR_PATTERN = re.compile(r"[*._]")
_TOKEN_CACHE_SIZE = 1 << 18
_TEXT_BATCH_SIZE = 1000


class Lexicon(NamedTuple):
    """Words and stems that indicate toxicity, learned from labelled texts."""

    sure_words: frozenset[str]
    likely_words: frozenset[str]
    sure_stems: frozenset[str]
    likely_stems: frozenset[str]


# Per-token flags: which lexicon sets the token matches, followed by writing style indicators.
_TOKEN_FLAGS = (
    *Lexicon._fields,
    "second_person",
    "disguised",
    "capitals",
    "exclaimed",
    "punctuated",
)
_RATIO_FEATURES = (
    *_TOKEN_FLAGS,
    "sure_hits",
    "hits",
    "hits_near_second_person",
    "disguised_hits",
)
_COUNT_FEATURES = ("distinct_sure_hits", "distinct_hits", "words")
FEATURES = (*_RATIO_FEATURES, *_COUNT_FEATURES)


def _normalize_token(token: str) -> tuple[str, bool]:
    """Return the normalized word and whether it was obfuscated, as in `1d10t` or `stuuupid`."""
    word = token.strip(punctuation).lower()
    is_obfuscated = (
        not word.isalpha() and _INNER_SYMBOL_PATTERN.search(word) is not None
    )
    if is_obfuscated:
        word = _SEPARATOR_PATTERN.sub("", word.translate(LEETSPEAK_TABLE))
    word, num_collapsed = _REPEATED_LETTER_PATTERN.subn(r"\1", word)
    return word, is_obfuscated or num_collapsed > 0


def _stems(word: str) -> list[str]:
    return [
        word[:length] + STEM_SUFFIX for length in STEM_LENGTHS if len(word) >= length
    ]


def _count_partition_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            counts_by_cell: dict[int, Counter] = defaultdict(Counter)
            for row in batch[start : start + _TEXT_BATCH_SIZE].to_pylist():
                tokens = set(row["text"].decode(errors="replace").split())
                words = {_normalize_token(token)[0] for token in tokens} - {
                    ALL_WORDS_KEY
                }
                counts_by_cell[row["cell"]].update(chain(words, *map(_stems, words)))
                counts_by_cell[row["cell"]][ALL_WORDS_KEY] += len(words)
            for cell, counts in counts_by_cell.items():
                columns = [
                    list(counts),
                    pa.repeat(cell, len(counts)),
                    list(counts.values()),
                ]
                yield pa.record_batch(columns, ["term", "cell", "uses"])


def count_terms(texts: DataFrame, cell: Column) -> DataFrame:
    """Return partial occurrence counts (`uses`) per `term` (word or stem) and `cell` (group key).

    Within a text, each word counts once and each stem counts once per distinct word that has it,
    so rare words with a common stem are detected from only a few texts. The term `ALL_WORDS_KEY`
    holds the total count over all words.
    """
    encoded = texts.select(utf8_bytes("text").alias("text"), cell.alias("cell"))
    return encoded.mapInArrow(
        _count_partition_terms, "term string, cell bigint, uses bigint"
    )


def _make_token_flagger(lexicon: Lexicon, cache_size: int) -> Callable[[str], bytes]:
    """Build a cached function that maps a token to its `_TOKEN_FLAGS`, one byte per flag."""

    @lru_cache(cache_size)
    def flag_token(token: str) -> bytes:
        word, is_obfuscated = _normalize_token(token)
        stems = _stems(word)
        hits = (
            word in INSULTS or word in lexicon.sure_words,
            word in lexicon.likely_words,
            not lexicon.sure_stems.isdisjoint(stems),
            not lexicon.likely_stems.isdisjoint(stems),
        )
        is_all_caps = len(word) > 1 and token.isupper()
        is_punctuated = token[-1] in punctuation
        return bytes(
            (
                *hits,
                word in SECOND_PERSON,
                is_obfuscated,
                is_all_caps,
                "!" in token,
                is_punctuated,
            )
        )

    return flag_token


def _text_features(
    text_bytes: bytes, flag_token: Callable[[str], bytes]
) -> list[float]:
    tokens = text_bytes.decode(errors="replace").split()
    flag_matrix = np.frombuffer(b"".join(map(flag_token, tokens)), bool).reshape(
        -1, len(_TOKEN_FLAGS)
    )
    flags = dict(zip(_TOKEN_FLAGS, np.ascontiguousarray(flag_matrix.T)))
    flags["sure_hits"] = flags["sure_words"] | flags["sure_stems"]
    flags["hits"] = flags["sure_hits"] | flags["likely_words"] | flags["likely_stems"]
    flags["disguised_hits"] = flags["hits"] & flags["disguised"]

    hit_idx = np.flatnonzero(flags["hits"])
    pronoun_idx = np.flatnonzero(flags["second_person"])
    lo, hi = pronoun_idx.searchsorted(
        [hit_idx - CONTEXT_WINDOW_WORDS, hit_idx + CONTEXT_WINDOW_WORDS + 1]
    )
    flags["hits_near_second_person"] = lo < hi

    def count_distinct(flag: str) -> int:
        return len({tokens[i] for i in np.flatnonzero(flags[flag])})

    ratios = [
        np.count_nonzero(flags[name]) / max(len(tokens), 1) for name in _RATIO_FEATURES
    ]
    return [*ratios, count_distinct("sure_hits"), count_distinct("hits"), len(tokens)]


def extract_features(
    text: str, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> Column:
    """Compute `FEATURES` for a text column, using the lexicon at each row's `lexicon_index`.

    The last three features are counts; all others are fractions of the text's word count.
    """

    @F.arrow_udf("array<double>")
    def dense_features(texts: pa.Array, indices: pa.Array) -> pa.Array:
        flaggers = [
            _make_token_flagger(lexicon, _TOKEN_CACHE_SIZE // len(lexicons))
            for lexicon in lexicons
        ]
        rows = [
            _text_features(t.as_py(), flaggers[i.as_py()])
            for t, i in zip(texts, indices)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return dense_features(utf8_bytes(text), lexicon_index)
