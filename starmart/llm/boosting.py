"""Gradient-boosted trees with isotonic calibration, trained with MLlib.

Models are evaluated as a single column expression, so they can also score array elements in place,
without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import bind_once

LEARNING_RATE = 0.3
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<bound>\S+)\)|Predict: (?P<value>\S+)"
)


class Split(NamedTuple):
    """An internal node of a decision tree. Leaves are represented as plain floats."""

    feature: int
    bound: float
    up_to: "Split | float"
    above: "Split | float"


def _parse_tree(nodes: Iterator[re.Match], weight: float) -> Split | float:
    """Build a tree from the nodes in MLlib's debug string, scaling leaf values by `weight`."""
    node = next(nodes)
    if node["value"]:
        return weight * float(node["value"])
    left = _parse_tree(nodes, weight)
    right = _parse_tree(nodes, weight)
    return Split(int(node["feature"]), float(node["bound"]), left, right)


def _leaf_value(node: Split | float, features: Column) -> Column | float:
    if not isinstance(node, Split):
        return node
    left = _leaf_value(node.up_to, features)
    right = _leaf_value(node.above, features)
    return F.when(features[node.feature] <= node.bound, left).otherwise(right)


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble whose leaf values sum to log odds, and the knots of its calibration curve."""

    trees: tuple[Split | float, ...]
    knots: tuple[tuple[float, float], ...] = ((0.0, 0.0), (1.0, 1.0))

    def uncalibrated(self, features: Column) -> Column:
        """Return the uncalibrated probability for a feature array."""
        log_odds = bind_once(
            features, lambda x: sum((_leaf_value(t, x) for t in self.trees), F.lit(0.0))
        )
        return 1 / (1 + F.exp(-log_odds))

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability of the positive class for a feature array."""

        def interpolate(score: Column) -> Column:
            calibrated = F.when(score <= self.knots[0][0], self.knots[0][1])
            for (x0, y0), (x1, y1) in pairwise(self.knots):
                delta_y = (score - x0) * ((y1 - y0) / (x1 - x0))
                calibrated = calibrated.when(
                    score < x1, F.least(delta_y + y0, F.lit(y1))
                )
            return calibrated.otherwise(self.knots[-1][1])

        return bind_once(self.uncalibrated(features), interpolate)


def fit_calibrated_trees(
    examples_df: DataFrame, trees: int, depth: int
) -> CalibratedTrees:
    """Fit a model on a materialized table of `features` and boolean `label` and `calibrates`.

    Rows where `calibrates` is false train the trees, and rows where it is true fit the calibration
    curve. The caller must limit the input size. Rows are sorted to make the fit reproducible. If
    the training split lacks either class, the model always predicts the overall positive rate, or 0
    for empty input.
    """
    counts = {
        row[:2]: row[2]
        for row in examples_df.groupBy("calibrates", "label").count().collect()
    }
    if (False, False) not in counts or (False, True) not in counts:
        positive_count = sum(count for (_, label), count in counts.items() if label)
        return CalibratedTrees(
            (), ((0.0, positive_count / max(sum(counts.values()), 1)),)
        )

    sorted_df = examples_df.coalesce(1).sortWithinPartitions("features", "label")
    label = F.col("label").cast("double").alias("label")
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=LEARNING_RATE,
        minInstancesPerNode=2,
        seed=0,
    )
    feature_vector = array_to_vector("features").alias("features")
    gbt_model = classifier.fit(
        sorted_df.filter(~F.col("calibrates")).select(feature_vector, label)
    )
    # MLlib's margin is half the log odds.
    model = CalibratedTrees(
        tuple(
            _parse_tree(_NODE_PATTERN.finditer(tree.toDebugString), 2 * weight)
            for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
        )
    )

    score = model.uncalibrated(F.col("features")).alias("features")
    # Anchor points at (0, 0) and (1, 1) keep the curve increasing when calibration data is sparse.
    anchors_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", "double(id)"
    )
    calibrator = IsotonicRegression().fit(
        sorted_df.filter("calibrates").select(score, label).union(anchors_df)
    )
    knots = zip(
        calibrator.boundaries.toArray().tolist(),
        calibrator.predictions.toArray().tolist(),
    )
    return replace(model, knots=tuple(knots))
