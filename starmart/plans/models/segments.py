"""Segments of players by how much, how long and when they play."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import is_weekend
from starmart.functions.times import valid_duration_minutes
from starmart.operators.calendars import filter_year
from starmart.plans.conformed import filter_player_sessions
from starmart.runtime.parallel import map_concurrently
from starmart.runtime.workspace import materialize

NUM_SEGMENTS = 5
NUM_RESTARTS = 3
EVENING_HOUR = 18

# Coordinates are cut to this many decimals, below which sums differ from run to run.
_DECIMALS = 6
# In standard deviations. Segments are some ten cells wide.
_GRID_STEP = 0.25
_GRID_PARTITIONS = 2


def build_player_features(sessions: DataFrame, year: int) -> DataFrame:
    """Each player's rows in the year, their mean length, and their weekend and evening shares."""
    return (
        filter_year(filter_player_sessions(sessions), "start_datetime", year)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.avg(valid_duration_minutes()), F.lit(0.0)).alias(
                "mean_minutes"
            ),
            F.avg(is_weekend("start_datetime").cast("int")).alias("weekend_share"),
            F.avg((F.hour("start_datetime") >= EVENING_HOUR).cast("int")).alias(
                "evening_share"
            ),
        )
    )


def _standardize_features(habits: DataFrame) -> list[Column]:
    """The habits that vary between players, each scaled to mean 0 and variance 1."""
    raw = (
        F.log1p("row_count"),
        F.log1p("mean_minutes"),
        "weekend_share",
        "evening_share",
    )
    axes = [F.round(axis, _DECIMALS) for axis in raw]
    moments = habits.agg(
        *(F.array(F.avg(axis), F.stddev_pop(axis)) for axis in axes)
    ).first()
    return [
        F.round((axis - mean) / deviation, _DECIMALS)
        for axis, (mean, deviation) in zip(axes, moments)
        if deviation
    ]


def _nearest_centroid(coordinates: list[str], centres: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((F.col(name) - at) ** 2 for name, at in zip(coordinates, each))
            for each in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_centroids(
    points: DataFrame, axes: list[str], segments: int
) -> list[list[float]]:
    """The sorted centres of the best of a few k-means runs.

    Points are counted per cell of a fine grid, and k-means iterates over the weighted cells, whose
    number hardly grows with the players. It draws its first centres by position in the data, so the
    cells are put in a fixed arrangement; reruns then agree, also on another cluster.
    """
    cell = [
        (F.rint(F.col(name) / _GRID_STEP) * _GRID_STEP).alias(name) for name in axes
    ]
    cells = points.groupBy(*cell).count().repartition(_GRID_PARTITIONS, *axes)
    cells = materialize(cells.sortWithinPartitions(*axes))
    vectors = VectorAssembler(inputCols=axes, outputCol="features").transform(cells)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, weightCol="count", maxIter=30, tol=0.01
        ).fit(vectors)

    models = map_concurrently(points.sparkSession, fit, range(NUM_RESTARTS)).values()
    best = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    return sorted(centre.round(_DECIMALS).tolist() for centre in best.clusterCenters())


def segment_players(habits: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add `segment`: the number of the k-means centre nearest to the standardized habits."""
    habits = materialize(habits)
    axes = {
        f"axis_{index}": axis
        for index, axis in enumerate(_standardize_features(habits))
    }
    if not axes:
        return habits.withColumn("segment", F.lit(0))
    points = habits.withColumns(axes)
    centres = _fit_centroids(points, list(axes), segments)
    return points.withColumn("segment", _nearest_centroid(list(axes), centres)).drop(
        *axes
    )
