"""Segment clients by k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, sqrt

from ebbline.models.training import FEATURES_COL, TrainingSet
from ebbline.segments.space import VARIABLES, coordinate_columns, centroid

NUM_SEGMENTS = 4

# k-means|| initialisation samples candidate centroids, so it can find too few when many points are duplicates.
# Each retry uses more initialisation steps.
_INIT_STEPS = (2, 8, 32)

_PROBE_ROWS_PER_CLUSTER = 100


def with_cluster(
    points_df: DataFrame,
    num_clusters: int,
    seed: int,
    output_col: str,
    max_iter: int = 50,
) -> DataFrame:
    """Add each client's 0-based k-means cluster label. Identical points share a cluster."""
    training_set = TrainingSet.of(points_df, "point")
    expected_clusters = _count_distinct_points(points_df, num_clusters)
    # Spark's default solver fails if initialisation finds fewer than k centroids.
    estimator = KMeans(
        featuresCol=FEATURES_COL,
        predictionCol=output_col,
        k=num_clusters,
        maxIter=max_iter,
        solver="row",
    )
    for attempt, init_steps in enumerate(_INIT_STEPS):
        model = (
            estimator.setInitSteps(init_steps)
            .setSeed(seed + attempt)
            .fit(training_set.rows)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            break
    return model.transform(
        points_df.withColumn(FEATURES_COL, array_to_vector("point"))
    ).drop(FEATURES_COL)


def _count_distinct_points(points_df: DataFrame, limit: int) -> int:
    """Count distinct points, capped at ``limit``. A small sample usually reaches the cap, avoiding a full shuffle."""
    vectors_df = points_df.select("point")
    if vectors_df.limit(limit * _PROBE_ROWS_PER_CLUSTER).distinct().count() >= limit:
        return limit
    return vectors_df.distinct().limit(limit).count()


def with_distance_to_centroid(segmented_df: DataFrame) -> DataFrame:
    """Add each client's ``segment_size`` and Euclidean ``distance`` to the segment centroid."""
    centroids_df = segmented_df.groupBy("segment").agg(
        count("*").alias("segment_size"), centroid().alias("centre")
    )
    squared_distance = sum(
        (col - F.col("centre")[axis]) ** 2
        for axis, col in enumerate(coordinate_columns())
    )
    # Safe to broadcast: there is one row per segment, regardless of the number of clients.
    return (
        segmented_df.join(broadcast(centroids_df), "segment")
        .withColumn("distance", sqrt(squared_distance))
        .drop("centre")
    )


def profile_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size and the means of its untransformed variables."""
    return segmented_df.groupBy("segment").agg(
        count("*").alias("clients"),
        *(avg(name).alias(f"mean_{name}") for name in VARIABLES),
    )
