"""Behavioural user segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.operators.engagement import user_day_totals
from daybeat.workspace import cached, materialize

FEATURE_COLUMNS = ["active_days", "views", "likes", "messages"]
GRID_STEP = 0.02
GRID_PARTITIONS = 8


def segment_users(
    activity: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster users by k-means on log-scaled totals, numbering segments from least to most active.

    Centroids are fitted on features quantized to a fine grid and weighted by user count. The grid
    barely grows with the number of users, and its fixed partitioning and sort order make the result
    independent of how the input is partitioned.
    """
    user_totals = materialize(
        user_day_totals(activity)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            *(F.sum(name).alias(name) for name in FEATURE_COLUMNS[1:]),
        )
    )
    log_features = [F.log1p(feature) for feature in FEATURE_COLUMNS]
    grid = (
        user_totals.groupBy(
            F.array(*(F.rint(x / GRID_STEP) * GRID_STEP for x in log_features)).alias(
                "cell"
            )
        )
        .count()
        .repartition(GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector("cell").alias("features"), "count")
    )
    with cached(grid):
        centroids = sorted(_fit_centroids(grid, num_segments, seed), key=sum)
    squared_distances = F.array(
        *(
            sum((x - mean) ** 2 for x, mean in zip(log_features, centroid, strict=True))
            for centroid in centroids
        )
    )
    nearest_centroid = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return user_totals.withColumn("segment", nearest_centroid.cast("int"))


def _fit_centroids(grid: DataFrame, num_segments: int, seed: int) -> list[list[float]]:
    sample_points = [
        row.features.toArray().tolist() for row in grid.take(num_segments + 1)
    ]
    if len(sample_points) <= num_segments:
        return sample_points or [[0.0] * len(FEATURE_COLUMNS)]
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=50, tol=5e-3, seed=seed
    ).fit(grid)
    return [centroid.round(4).tolist() for centroid in model.clusterCenters()]
