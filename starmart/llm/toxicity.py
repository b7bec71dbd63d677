"""Toxicity scoring with boosted trees over lexicon density and writing style features.

The lexicon is learned from the labels, so no per-language word list is needed. Training features
use out-of-fold lexicons to prevent target leakage; otherwise the trees would overfit to terms that
only identify the texts they were learned from.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.batches import use_small_batches
from starmart.llm.boosting import CalibratedTrees, fit_calibrated_trees
from starmart.llm.expressions import text_or_empty, unique_column_name
from starmart.llm.toxicity_features import (
    ALL_WORDS_KEY,
    STEM_SUFFIX,
    Lexicon,
    extract_features,
    count_terms,
)
from starmart.runtime.workspace import stage_as_table

FOLDS = 4
TREES, TREE_DEPTH = 20, 3
# Thresholds for each lexicon tier: the minimum fraction of a term's occurrences in toxic texts,
# and the minimum log-likelihood ratio of that fraction against the base rate over all words.
SURE, LIKELY = (0.9, 10.0), (0.7, 6.0)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon and calibrated trees fitted by `fit_toxicity`."""

    lexicon: Lexicon
    trees: CalibratedTrees


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents as distinct `text`, `label` and `fold` rows."""
    doc_labels = (
        labels.dropna().groupBy("doc_id").agg(F.bool_or("label").alias("label"))
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )
    joined = texts.join(sampled_labels, "doc_id")
    labelled = joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    deduplicated = labelled.groupBy("text").agg(F.bool_or("label").alias("label"))
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS))
    return stage_as_table(deduplicated.withColumn("fold", fold), "labelled-texts")


def _select_lexicon(
    vocabulary: list[str], counts: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Build a lexicon from (clean, toxic) occurrence `counts` per term and `totals` for all words."""
    clean, toxic = counts.T
    toxic_rate = toxic / np.maximum(clean + toxic, 1)
    base_rate = (totals[1] + 1) / (totals.sum() + 2)
    llr = toxic * np.log(np.maximum(toxic_rate, 1e-9) / base_rate)
    llr += clean * np.log(np.maximum(1 - toxic_rate, 1e-9) / (1 - base_rate))

    def select_terms(
        min_toxic_rate: float, min_llr: float, is_stem: bool
    ) -> frozenset[str]:
        indices = np.flatnonzero((toxic_rate >= min_toxic_rate) & (llr >= min_llr))
        terms = (vocabulary[i] for i in indices)
        return frozenset(
            term for term in terms if term.endswith(STEM_SUFFIX) == is_stem
        )

    return Lexicon(
        *(
            select_terms(*tier, is_stem)
            for is_stem in (False, True)
            for tier in (SURE, LIKELY)
        )
    )


def _learn_lexicons(sample: DataFrame, max_terms: int) -> tuple[Lexicon, list[Lexicon]]:
    """Return the lexicon for the full training sample and an out-of-fold lexicon for each fold."""
    partial_counts = count_terms(
        sample, cell=2 * F.col("fold") + F.col("label").cast("int")
    )
    cell_counts = (
        F.col("uses") * (F.col("cell") == cell).cast("int") for cell in range(2 * FOLDS)
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.array(*map(F.sum, cell_counts)).alias("cells"),
        F.sum(F.col("uses") * (F.col("cell") % 2)).alias("toxic"),
        F.sum("uses").alias("all"),
    )
    is_candidate = (F.col("toxic") > 1) & (2 * F.col("toxic") >= F.col("all"))
    candidates = term_counts.filter(is_candidate | (F.col("term") == ALL_WORDS_KEY))
    counts_by_term = dict(
        candidates.orderBy(F.desc("toxic"), "term")
        .limit(max_terms)["term", "cells"]
        .collect()
    )

    totals = np.reshape(counts_by_term.pop(ALL_WORDS_KEY, [0] * 2 * FOLDS), (FOLDS, 2))
    vocabulary = list(counts_by_term)
    counts = np.reshape(list(counts_by_term.values()), (-1, FOLDS, 2))

    def build_lexicon(held_out_fold: int | None) -> Lexicon:
        fold_mask = np.arange(FOLDS) != held_out_fold
        return _select_lexicon(
            vocabulary, counts[:, fold_mask].sum(axis=1), totals[fold_mask].sum(axis=0)
        )

    return build_lexicon(None), [build_lexicon(fold) for fold in range(FOLDS)]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    max_lexicon_terms: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most `max_training_rows` labelled documents, sampled by id hash.

    Null ids and null labels are ignored. Texts are deduplicated and count as toxic if any of their
    labels is toxic. Unless both classes are present, the model scores every text with the fraction
    of toxic training texts.
    """
    use_small_batches(documents)
    sample = _sample_training_texts(
        documents.select(
            named(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
        ),
        labels.select(
            named(doc_id).alias("doc_id"), named(label).cast("boolean").alias("label")
        ),
        max_training_rows,
    )
    lexicon, out_of_fold_lexicons = _learn_lexicons(sample, max_lexicon_terms)
    examples = sample.select(
        extract_features("text", out_of_fold_lexicons, F.col("fold")).alias("features"),
        "label",
        (F.col("fold") == 0).alias("calibrates"),
    )
    trees = fit_calibrated_trees(
        stage_as_table(examples, "toxicity-examples"), TREES, TREE_DEPTH
    )
    return ToxicityModel(lexicon, trees)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add `toxicity`, the calibrated probability (0 to 1) that a text would be labelled toxic.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts are scored as texts without words. Empty input returns no rows. No shuffle is needed.
    An existing `toxicity` column is overwritten, and all other columns are preserved.
    """
    use_small_batches(documents)
    features_col = unique_column_name(documents, "features")
    featurized = documents.withColumn(
        features_col, extract_features(text, [model.lexicon], F.lit(0))
    )
    return featurized.withColumn(
        "toxicity", model.trees.probability(F.col(features_col))
    ).drop(features_col)
