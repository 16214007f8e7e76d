"""Jobs that segment clients, detect anomalies, and combine both into retention priorities."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from ebbline.features.encoding import ONE_HOT_ENCODED
from ebbline.kpi.reporting import is_churned
from ebbline.operators.frames import create_small_df
from ebbline.operators.neighbours import NeighbourIndex
from ebbline.plans import learning, tables
from ebbline.plans.workspace import Workspace
from ebbline.segments import factors, hierarchy, kmeans
from ebbline.session import run_concurrently

logger = logging.getLogger(__name__)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients into four k-means segments, and write each segment's profile."""
    workspace = Workspace(spark, data_dir)
    segmented_df = learning.get_segmented_clients(workspace)
    workspace.outputs.write_table(
        "segment_profiles", kmeans.profile_segments(segmented_df)
    )
    return kmeans.with_distance_to_centroid(segmented_df).select(
        "customer_no", "segment", "segment_size", "distance"
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each k-means segment by its size and its mean income, amount, rate, contracts and age."""
    return kmeans.profile_segments(
        learning.get_segmented_clients(Workspace(spark, data_dir))
    )


def client_hierarchical_segments(
    spark: SparkSession,
    data_dir: str,
    max_hidden_variance: float = hierarchy.MAX_WITHIN_GROUP_VARIANCE,
) -> DataFrame:
    """Segment the clients with Ward's hierarchical clustering, and compare the result with k-means.

    Returns each client's hierarchical ``segment`` and its size, their ``kmeans_segment``, and whether the two
    match. Also writes the dendrogram merges, for plotting or choosing a different cut. The leaves are client
    groups whose within-group variance is at most ``max_hidden_variance`` as a fraction of the total variance.
    """
    workspace = Workspace(spark, data_dir)
    clustering = hierarchy.cluster_hierarchically(
        learning.get_segmented_clients(workspace), max_hidden_variance
    )
    logger.info(
        "Adjusted Rand index between the hierarchical and the k-means segments: %.3f",
        clustering.agreement,
    )
    merges = [(step, *merge) for step, merge in enumerate(clustering.merges, start=1)]
    workspace.outputs.write_table(
        "dendrogram",
        create_small_df(
            spark,
            merges,
            "step int, kept int, absorbed int, clients bigint, cost double",
        ),
    )
    return clustering.clients


def client_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 1% of clients by anomaly score, and report the anomaly count per segment."""
    workspace = Workspace(spark, data_dir)
    clients_df = learning.get_client_anomaly_scores(workspace)
    anomaly_counts_df = clients_df.groupBy("segment").agg(
        count_if("is_anomaly").alias("anomalies")
    )
    for segment, anomaly_count in workspace.outputs.write_table(
        "anomalies_per_segment", anomaly_counts_df
    ).collect():
        logger.info("Segment %d has %d anomalies.", segment, anomaly_count)
    return clients_df


def client_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the five client variables, and write every client's coordinates."""
    workspace = Workspace(spark, data_dir)
    pca = factors.fit_pca(learning.get_client_points(workspace))
    workspace.outputs.write_table("client_components", pca.clients)
    return pca.axes


def client_correspondence_analysis(
    spark: SparkSession, data_dir: str, axes: int = 3
) -> DataFrame:
    """Project the clients and the values of their six categorical attributes onto the same MCA axes.

    ``kind`` is 'client' or an attribute name, and ``item`` is the customer number or the attribute value.
    ``clients`` is the number of clients the row represents. Also writes the inertia of each axis.
    """
    workspace = Workspace(spark, data_dir)
    mca = factors.fit_mca(tables.get_client_table(workspace), ONE_HOT_ENCODED, axes)
    workspace.outputs.write_table("correspondence_axes", mca.axes)
    clients_df = mca.clients.withColumns(
        {"attribute": lit("client"), "clients": lit(1)}
    )
    points_df = mca.categories.unionByName(
        clients_df.withColumnRenamed("customer_no", "value")
    )
    return points_df.withColumnsRenamed({"attribute": "kind", "value": "item"})


def approx_nearest_churners(
    spark: SparkSession, data_dir: str, neighbours: int = 5, slack: float = 1.0
) -> DataFrame:
    """Find approximate nearest neighbours among churned clients, pruning cells that offer little improvement.

    Each distance is at most ``1 + slack`` times the true neighbour's distance, and nearly all matches are exact.
    """
    churned_df = learning.get_client_points(Workspace(spark, data_dir)).filter(
        is_churned()
    )
    points_df = churned_df.select("customer_no", col("point").alias("vector"))
    matches_df = NeighbourIndex(
        points_df, "customer_no", neighbours, apart="customer_no"
    ).nearest(points_df, slack=slack)
    return matches_df.select(
        "customer_no",
        "position",
        col("neighbour.customer_no").alias("neighbour_no"),
        "distance",
    )


def retention_priority_matrix(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate clients and balances by segment and predicted churn risk, to help advisers prioritise retention."""
    workspace = Workspace(spark, data_dir)
    results = run_concurrently(
        spark,
        {
            "scores": lambda: learning.load_or_train_model(
                workspace, model_dir
            ).score_clients(tables.get_client_table(workspace)),
            "segments": lambda: learning.get_client_anomaly_scores(workspace),
        },
    )
    return (
        results["scores"]
        .join(results["segments"], "customer_no")
        .groupBy("segment", "at_risk")
        .agg(
            count("*").alias("clients"),
            count_if(is_churned()).alias("churned"),
            count_if("is_anomaly").alias("anomalies"),
            avg("probability").alias("mean_probability"),
            coalesce(F.sum("acct_balance"), lit(0.0)).alias("balance"),
        )
    )
