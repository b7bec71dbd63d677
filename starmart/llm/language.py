"""Language identification by selecting the character model with the lowest cross-entropy.

The n-grams of all labelled texts are counted and smoothed on the cluster. The models hold a
bounded table of the most frequent ones in memory. If all n-grams fit, scoring needs no shuffle;
otherwise the pruned n-grams are scored with a join.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import named
from starmart.llm.batches import use_small_batches
from starmart.llm.characters import count_ngrams, cross_entropies, count_pruned_ngrams
from starmart.llm.expressions import nested_literal, text_or_empty, unique_column_name
from starmart.llm.kneser_ney import (
    KneserNey,
    estimate_models,
    compute_surprisal_by_join,
    smooth_ngram_counts,
)
from starmart.runtime.session import shuffle_partitions
from starmart.runtime.workspace import stage_as_table

UNDETERMINED = "und"
FOLDS = 5
TEMPERATURES = (1, 2, 4, 8, 16, 32, 64, 128)
STEPS_PER_BIT = 32
MIN_MARGIN_BITS = 1.0
# Multiplier for the distance from the lower quartile to the median; 6 is about 4 standard deviations.
MARGIN_SPREAD_FACTOR = 6
# Total bits by which a text may exceed its rejection threshold. This allows for about one unseen
# word, which a short text cannot average out.
SLACK_BITS = 32


@dataclass(frozen=True)
class Panel:
    """A broadcast set of models, one per language, with the metadata needed to build query plans.

    Reading a broadcast's value caches it in memory permanently, so planning code avoids `shared`
    and reads only the other fields.
    """

    shared: Broadcast
    alphabet_sizes: dict[str, int]
    taught: list[bool]
    is_cut: bool

    @classmethod
    def of(cls, spark: SparkSession, models: dict[str, KneserNey]) -> "Panel":
        return cls(
            spark.sparkContext.broadcast(tuple(models.values())),
            {lang: model.alphabet_size for lang, model in models.items()},
            [bool(model.levels) for model in models.values()],
            any(model.cut_lengths for model in models.values()),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Character models and a cross-entropy rejection threshold (`limits`) for each language.

    A panel is a set of models, one per language. Panel i is trained with fold i held out, and the
    last panel is trained on all texts. `smoothed` has every n-gram of every `panel`, including
    those pruned from memory.
    """

    order: int
    languages: tuple[str, ...]
    panels: tuple[Panel, ...]
    smoothed: DataFrame
    limits: tuple[float | None, ...]
    temperature: float = 1

    @property
    def models(self) -> tuple[KneserNey, ...]:
        """The models trained on all texts, loaded for inspection."""
        return self.panels[FOLDS].shared.value

    @property
    def _shared(self) -> list[Broadcast]:
        return [panel.shared for panel in self.panels]

    def measure(
        self, rows: DataFrame, text: str, panel: Column, name: str
    ) -> DataFrame:
        """Add a struct column `name` with each text's `length` and `entropies` under `panel`."""
        scored = rows.withColumn(
            name, cross_entropies(text, self._shared, self.order, panel)
        )
        if not self.panels[FOLDS].is_cut:
            return scored
        pruned_col = unique_column_name(scored, "rest")
        scores = F.col(name)
        texts = rows.select(
            panel.alias("panel"), text_or_empty(text).alias("text")
        ).distinct()
        pruned_bits = self._unstored_bits(texts).select(
            F.struct("key", "bits").alias(pruned_col)
        )
        joined = scored.join(
            pruned_bits, _key(text, panel) == F.col(pruned_col)["key"], "left"
        )
        entropies = F.zip_with(
            scores["entropies"],
            nested_literal(self.languages, "array<string>"),
            lambda partial, lang: F.coalesce(
                partial + F.col(pruned_col)["bits"][lang] / scores["length"], partial
            ),
        )
        return joined.withColumn(name, scores.withField("entropies", entropies)).drop(
            pruned_col
        )

    def _unstored_bits(self, texts: DataFrame) -> DataFrame:
        """Sum the `bits` of pruned n-grams by language, for the `key` of each `text` and `panel`."""
        keyed = texts.withColumn("key", _key("text", F.col("panel")))
        ngrams = stage_as_table(
            count_pruned_ngrams(keyed, self._shared, self.order), "rare-n-grams"
        )
        alphabet_sizes = [panel.alphabet_sizes for panel in self.panels]
        scored = ngrams.join(
            compute_surprisal_by_join(
                ngrams, self.smoothed, alphabet_sizes, self.order
            ),
            ["panel", "gram"],
        )
        bits = F.sum(F.col("count") * F.col("bits")).alias("bits")
        by_language = F.map_from_entries(
            F.collect_list(F.struct("lang", "bits"))
        ).alias("bits")
        totals = scored.groupBy("key", "lang").agg(bits).groupBy("key").agg(by_language)
        return stage_as_table(totals, "rare-bits")


def _key(text: str, panel: Column) -> Column:
    return F.unhex(
        F.sha2(F.concat_ws(" ", panel.cast("string"), text_or_empty(text)), 256)
    )


def _assign_fold(text: str) -> Column:
    """Assign a fold by hashing the text, so that duplicates cannot leak across folds."""
    return F.pmod(F.xxhash64(text_or_empty(text)), F.lit(FOLDS))


def _estimate_model_sets(
    counts: DataFrame, order: int, max_grams: int
) -> LanguageModel:
    """Build all panels, uncalibrated. They are smoothed together but loaded one at a time."""
    spark = counts.sparkSession
    # Co-locate all folds of an n-gram, so its replicated rows are summed before the next shuffle.
    panel_counts = (
        counts.repartition(shuffle_partitions(spark), "lang", "gram")
        .withColumn("panel", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))))
        .filter(F.col("fold") != F.col("panel"))
    )
    smoothed = smooth_ngram_counts(panel_counts, order, by=["panel"])

    def build_panel(index: int, fallbacks: dict[str, KneserNey]) -> Panel:
        models = estimate_models(
            smoothed.filter(F.col("panel") == index), order, max_grams
        )
        return Panel.of(spark, fallbacks | models)

    full_panel = build_panel(FOLDS, {})
    # A language whose texts are all in the held-out fold falls back to a uniform distribution.
    uniform_models = {
        lang: KneserNey((), size) for lang, size in full_panel.alphabet_sizes.items()
    }
    panels = (*(build_panel(fold, uniform_models) for fold in range(FOLDS)), full_panel)
    return LanguageModel(
        order, tuple(uniform_models), panels, smoothed, (None,) * len(uniform_models)
    )


def _score_out_of_fold(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct text's label index (`truth`) and out-of-fold scores (`measured`).

    A text is excluded if the panel that holds it out has no training data for its language.
    """
    label_index = (
        F.array_position(
            nested_literal(model.languages, "array<string>"), F.col("lang")
        )
        - 1
    )
    oof_scores = model.measure(rows, "text", _assign_fold("text"), "measured").select(
        label_index.cast("int").alias("truth"),
        _assign_fold("text").cast("int").alias("fold"),
        F.xxhash64("text").alias("hash"),
        "measured",
    )
    trained_flags = [panel.taught for panel in model.panels]
    is_trained = F.get(
        F.get(nested_literal(trained_flags, "array<array<boolean>>"), "fold"), "truth"
    )
    oof_scores = stage_as_table(
        oof_scores.dropDuplicates(["truth", "hash"]), "calibration"
    )
    return oof_scores.filter((F.col("measured.length") > 0) & is_trained)


def _confidence(
    scores: Column, temperature: float | Column, candidate_entropies: Column
) -> Column:
    """Return the best language's temperature-scaled softmax probability among the candidates."""
    min_entropy = F.array_min(scores["entropies"])
    scale = scores["length"] / temperature
    odds = F.transform(
        candidate_entropies,
        lambda entropy: F.pow(F.lit(2.0), (min_entropy - entropy) * scale),
    )
    return 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)


def _fit_temperature(oof_scores: DataFrame) -> float:
    """Select the temperature that minimizes the Brier score of the confidence on held-out texts."""
    scores = F.col("measured")
    temperature = F.col("temperature")
    entropies = scores["entropies"]
    is_correct = (entropies[F.col("truth")] == F.array_min(entropies)).cast("double")
    brier_score = F.round(
        F.avg((_confidence(scores, temperature, entropies) - is_correct) ** 2), 6
    )
    grid = oof_scores.withColumn("temperature", F.explode(F.lit(list(TEMPERATURES))))
    errors = grid.groupBy(temperature).agg(brier_score).collect()
    return min(((error, candidate) for candidate, error in errors), default=(0, 1))[1]


def _compute_unigram_entropies(counts: DataFrame) -> dict[str, float]:
    """Compute each language's unigram entropy, the minimum bits per character of shuffled text."""
    char_counts = counts.groupBy("lang", F.right("gram", F.lit(1))).agg(
        F.sum("count").alias("uses")
    )
    entropy = F.log2(F.sum("uses")) - F.sum(F.col("uses") * F.log2("uses")) / F.sum(
        "uses"
    )
    return dict(char_counts.groupBy("lang").agg(entropy).collect())


def _fit_rejection_thresholds(
    oof_scores: DataFrame, model: LanguageModel, unigram_entropies: dict[str, float]
) -> tuple[float | None, ...]:
    """Set each language's threshold to the median cross-entropy of its own texts plus a margin.

    The margin covers their spread or half the gap to the median of other languages' texts,
    whichever is larger. Median and spread come from the lower half of the distribution, so they are
    robust to a minority of noisy texts. A threshold is capped at the unigram entropy unless the
    minimum margin requires more, and never exceeds the entropy of a uniform distribution.
    """
    entropies = oof_scores.select(
        "truth", F.posexplode("measured.entropies").alias("model", "entropy")
    )
    is_same_lang = F.col("truth") == F.col("model")
    bucket = F.ceil(F.col("entropy") * STEPS_PER_BIT)
    histogram = sorted(
        entropies.groupBy("model", is_same_lang, bucket).count().collect()
    )

    def quantile(lang_index: int, same_lang: bool, q: float) -> float | None:
        bucket_counts = [
            row[2:] for row in histogram if row[:2] == (lang_index, same_lang)
        ]
        if not bucket_counts:
            return None
        buckets, counts = np.array(bucket_counts).T
        return (
            buckets[counts.cumsum().searchsorted(q * counts.sum())].item()
            / STEPS_PER_BIT
        )

    def compute_threshold(lang_index: int) -> float | None:
        median = quantile(lang_index, True, 0.5)
        other_median = quantile(lang_index, False, 0.5)
        if median is None:
            return None
        spread = median - quantile(lang_index, True, 0.25)
        margin = max(
            MARGIN_SPREAD_FACTOR * spread, ((other_median or median) - median) / 2
        )
        lang = model.languages[lang_index]
        capped_threshold = min(median + margin, unigram_entropies[lang])
        uniform_entropy = math.log2(model.panels[FOLDS].alphabet_sizes[lang])
        return min(max(capped_threshold, median + MIN_MARGIN_BITS), uniform_entropy)

    thresholds = list(map(compute_threshold, range(len(model.languages))))
    # Without a threshold, a spurious label would absorb every text that fits no other language.
    strictest = min(
        (threshold for threshold in thresholds if threshold is not None), default=None
    )
    return tuple(
        strictest if threshold is None else threshold for threshold in thresholds
    )


def fit_language_model(
    labelled: DataFrame,
    *,
    order: int = 4,
    max_grams: int = 1_000_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a language model on all texts that have a label and at least one letter.

    Texts are not truncated, and duplicate rows are counted each time. A panel keeps at most
    `max_grams` n-grams of each length in memory; this limit does not affect results. Rejection
    thresholds and confidence are calibrated on the out-of-fold scores of all distinct texts. A
    language whose texts are all in one fold gets the strictest threshold of the others, if any.
    """
    use_small_batches(labelled)
    rows = labelled.filter(named(lang).isNotNull()).select(
        named(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    counts = stage_as_table(count_ngrams(rows, order, _assign_fold("text")), "n-grams")
    model = _estimate_model_sets(counts, order, max_grams)
    oof_scores = _score_out_of_fold(rows, model)
    thresholds = _fit_rejection_thresholds(
        oof_scores, model, _compute_unigram_entropies(counts)
    )
    return replace(model, limits=thresholds, temperature=_fit_temperature(oof_scores))


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    counted: Column | bool = False,
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, its `cross_entropy` and a `rejected` flag.

    `counted` marks rows that may have been in the training data. These are scored out of fold; all
    other rows are scored by the models trained on all texts.

    A text is rejected if it exceeds its best language's threshold by more than `SLACK_BITS` in
    total; its score is then below 0.5. Null and empty texts, texts without letters, and all texts
    under a model with no languages are labelled `und`, scored 0 and rejected. Ties are broken by
    language name. Long texts are not truncated, duplicate rows get identical results, and empty
    input gives empty output. Input columns with the output names are replaced; all others are kept.
    """
    use_small_batches(documents)
    scores_col = unique_column_name(documents, "measured")
    scores = F.col(scores_col)
    entropies = scores["entropies"]
    min_entropy = F.when(scores["length"] > 0, F.array_min(entropies))
    best_index = (F.array_position(entropies, min_entropy) - 1).cast("int")
    language = F.get(nested_literal(model.languages, "array<string>"), best_index)
    threshold = F.get(nested_literal(model.limits, "array<double>"), best_index)
    threshold += F.try_divide(F.lit(SLACK_BITS), scores["length"])
    # Treat "none of these languages" as an extra class whose cross-entropy equals the threshold.
    candidate_entropies = F.array_compact(F.array_append(entropies, threshold))
    confidence = _confidence(scores, model.temperature, candidate_entropies)
    output_columns = {
        "lang_pred": F.coalesce(language, F.lit(UNDETERMINED)),
        "score": F.when(min_entropy.isNull(), 0.0).otherwise(confidence),
        "cross_entropy": min_entropy,
        "rejected": min_entropy.isNull() | (min_entropy > threshold).eqNullSafe(True),
    }
    panel = F.when(F.lit(counted), _assign_fold(text)).otherwise(FOLDS)
    return (
        model.measure(documents, text, panel, scores_col)
        .withColumns(output_columns)
        .drop(scores_col)
    )
