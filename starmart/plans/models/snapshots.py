"""Model training and scoring on point-in-time snapshots.

A snapshot holds a user's features computed from data before a `cutoff` date, with `outcome` as the
label. Models are trained on earlier cutoffs, whose labels are known, and score the latest cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.runtime.workspace import materialize, stage_as_table

# Floating-point sums across partitions vary slightly between runs, so coefficients are rounded to
# this many decimals for reproducibility.
_WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on `outcome` and return the predicted probability as a Column.

    Features derive from day counts, so most rows are duplicates. The model is therefore fitted on
    the distinct rows, weighted by relative frequency. If the training data has only one class,
    return the Laplace-smoothed positive rate instead.
    """
    feature_names = [f"feature_{index}" for index in range(len(features))]
    labeled_df = training_df.select(F.col("outcome").cast("double"), *features).toDF(
        "label", *feature_names
    )
    counts_df = materialize(labeled_df.groupBy(*labeled_df.columns).count())
    totals = counts_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    row_count, positive_count = (total or 0 for total in totals)
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))

    # Normalize the sample weights: Spark initializes the fit from them, and large ones diverge.
    counts_df = counts_df.withColumn("share", F.col("count") / row_count)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="share", regParam=1 / row_count
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            counts_df
        )
    )
    coefficients = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    terms = (
        feature * coefficient for feature, coefficient in zip(features, coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _WEIGHT_DECIMALS)))))


def score_last_cutoff(
    snapshots: DataFrame, features: Sequence[Column], as_of: date
) -> DataFrame:
    """Train on earlier cutoffs and return the `as_of` snapshots with a predicted `probability`."""
    snapshots = stage_as_table(snapshots, "snapshots")
    probability = fit_logistic_regression(
        snapshots.filter(F.col("cutoff") < F.lit(as_of)), features
    )
    return snapshots.filter(F.col("cutoff") == F.lit(as_of)).withColumn(
        "probability", probability
    )
