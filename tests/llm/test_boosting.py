import pytest
from pyspark.sql import functions as F

from starmart.llm.boosting import fit_calibrated_trees
from tests.support.compare import rows, sorted_rows
from tests.support.frames import make_df

EXAMPLES_SCHEMA = "features array<double>, label boolean, calibrates boolean"


def test_calibrated_probabilities_match_true_rates_with_feature_interactions(spark):
    x1, x2 = F.col("id") % 2, F.col("id") % 4 >= 2
    true_probability = (
        F.when(x1 == x2.cast("int"), 0.1).when(x1 == 1, 0.5).otherwise(0.9)
    )
    examples = spark.range(1_200).select(
        F.array(x1.cast("double"), x2.cast("double")).alias("features"),
        (F.floor(F.col("id") / 4) % 10 < 10 * true_probability).alias("label"),
        (F.col("id") % 3 == 0).alias("calibrates"),
        true_probability.alias("chance"),
    )
    prediction = fit_calibrated_trees(examples, trees=3, depth=2).probability(
        F.col("features")
    )
    expected, actual = zip(
        *sorted_rows(examples.select("chance", prediction.alias("found")).distinct())
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0), ([False], 0), ([True, True], 1)]
)
def test_predicts_base_rate_for_empty_or_single_class_training_data(
    spark, labels, chance
):
    examples = make_df(
        spark, EXAMPLES_SCHEMA, [([1.0], label, False) for label in labels]
    )
    prediction = fit_calibrated_trees(examples, trees=3, depth=2).probability(
        F.lit([5.0])
    )
    assert rows(spark.range(1).select(prediction)) == [(chance,)]
