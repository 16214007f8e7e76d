"""Agglomerative clustering with Ward linkage, used to cross-check the k-means segments.

Merging individual clients requires all pairwise distances, so clients are first preclustered into groups whose
within-group variance is at most a given fraction of the total. The number of groups depends on that fraction and
on the data distribution, not on the number of clients. Ward's criterion depends only on the size and centroid of
each group, so the dendrogram is exact above the group level.
"""

from __future__ import annotations

from itertools import permutations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, get, lit, var_pop, when

from ebbline.functions.arithmetic import array_constant, has_multiple_values
from ebbline.segments.kmeans import NUM_SEGMENTS
from ebbline.segments.space import coordinate_columns, centroid
from ebbline.session import materialise

MAX_WITHIN_GROUP_VARIANCE = 0.01


class ClusterMerge(NamedTuple):
    """A merge of cluster ``absorbed`` into ``kept``, which adds ``cost`` to the within-cluster sum of squares."""

    kept: int
    absorbed: int
    clients: int
    cost: float


class HierarchicalClustering(NamedTuple):
    """Client segment assignments, the dendrogram merges, and the adjusted Rand index against k-means."""

    clients: DataFrame
    merges: list[ClusterMerge]
    agreement: float


def cluster_hierarchically(
    segmented_df: DataFrame, max_variance_ratio: float = MAX_WITHIN_GROUP_VARIANCE
) -> HierarchicalClustering:
    """Cut the Ward dendrogram into ``NUM_SEGMENTS`` segments, labelled to maximise overlap with k-means."""
    grouped_df = precluster_points(
        segmented_df.withColumnRenamed("segment", "kmeans_segment"), max_variance_ratio
    )
    kmeans_counts = array(
        *(
            count_if(F.col("kmeans_segment") == segment)
            for segment in range(NUM_SEGMENTS)
        )
    )
    group_stats = sorted(
        grouped_df.groupBy("group").agg(centroid(), kmeans_counts).collect()
    )
    group_ids, centroids, member_counts = map(np.array, zip(*group_stats))

    merges = compute_ward_linkage(centroids, member_counts.sum(axis=1))
    labels = cut(merges, len(group_stats), NUM_SEGMENTS)
    contingency = np.zeros((NUM_SEGMENTS, NUM_SEGMENTS), dtype=np.int64)
    np.add.at(contingency, labels, member_counts)
    label_mapping = np.array(
        max(
            permutations(range(NUM_SEGMENTS)),
            key=lambda order: contingency[range(NUM_SEGMENTS), order].sum(),
        )
    )

    segment_by_group, segment_size_by_group = np.zeros(
        (2, group_ids.max() + 1), dtype=np.int64
    )
    segment_by_group[group_ids], segment_size_by_group[group_ids] = (
        label_mapping[labels],
        contingency.sum(axis=1)[labels],
    )
    segment = get(array_constant(segment_by_group.tolist(), "int"), F.col("group"))
    clients_df = grouped_df.select(
        "customer_no",
        segment.alias("segment"),
        get(
            array_constant(segment_size_by_group.tolist(), "bigint"), F.col("group")
        ).alias("segment_size"),
        "kmeans_segment",
        (segment == F.col("kmeans_segment")).alias("agrees"),
    )
    return HierarchicalClustering(clients_df, merges, adjusted_rand_index(contingency))


def precluster_points(points_df: DataFrame, max_variance_ratio: float) -> DataFrame:
    """Assign each client a ``group`` so that within-group variance is at most ``max_variance_ratio`` of the total.

    Each iteration computes every group's sum of squared errors (SSE) and bisects the groups that exceed their share
    of the limit along their highest-variance axis. With a ratio of 0, only identical points share a group.
    """
    grouped_df = points_df.withColumn("group", lit(0))
    max_sse = None
    sse_expr = array(
        *(
            when(has_multiple_values(col), var_pop(col) * count("*")).otherwise(0.0)
            for col in coordinate_columns()
        )
    )
    min_expr, max_expr = (
        array(*map(agg_func, coordinate_columns())) for agg_func in (F.min, F.max)
    )
    while True:
        group_stats = sorted(
            grouped_df.groupBy("group")
            .agg(sse_expr, centroid(), min_expr, max_expr)
            .collect()
        )
        group_ids, sse, centroids, min_values, max_values = map(
            np.array, zip(*group_stats)
        )
        max_sse = max_variance_ratio * sse.sum() if max_sse is None else max_sse
        if sse.sum() <= max_sse and (len(group_ids) >= NUM_SEGMENTS or not sse.any()):
            return materialise(grouped_df)
        should_split = (sse.sum(axis=1) > max_sse / len(group_ids)) | (
            group_ids == sse.sum(axis=1).argmax()
        )
        split_axes = sse.argmax(axis=1)
        thresholds = np.clip(
            centroids.round(9), min_values, np.nextafter(max_values, -np.inf)
        )[group_ids, split_axes]
        upper_group_ids = np.where(
            should_split, len(group_ids) + np.cumsum(should_split) - 1, group_ids
        )
        split_axis, threshold, upper_group_id = (
            get(array_constant(values.tolist(), dtype), "group")
            for values, dtype in (
                (split_axes, "int"),
                (thresholds, "double"),
                (upper_group_ids, "int"),
            )
        )
        grouped_df = grouped_df.withColumn(
            "group",
            when(get("point", split_axis) > threshold, upper_group_id).otherwise(
                F.col("group")
            ),
        )


def compute_ward_linkage(
    centroids: np.ndarray, sizes: np.ndarray
) -> list[ClusterMerge]:
    """Repeatedly merge the pair of weighted groups that least increases the within-cluster sum of squares.

    Uses the nearest-neighbour chain algorithm: each chain ends in mutual nearest neighbours, which must eventually
    merge. This avoids a full distance matrix, and sorting by cost recovers the merge order.
    """
    coords = centroids.T.astype(float, order="C")
    sizes = sizes.astype(float)
    merged_penalty = np.zeros(len(sizes))
    chain = []
    merges = []
    heights = np.zeros(len(sizes))
    while len(merges) < len(sizes) - 1:
        chain = chain or [int(merged_penalty.argmin())]
        last = chain[-1]
        costs = ((coords - coords[:, [last]]) ** 2).sum(axis=0) * (
            sizes * sizes[last] / (sizes + sizes[last])
        ) + merged_penalty
        costs[last] = np.inf
        if len(chain) == 1 or costs.min() < costs[chain[-2]]:
            chain.append(int(costs.argmin()))
            continue
        cost = float(costs[chain[-2]])
        target, source = pair = sorted([chain.pop(), chain.pop()])
        coords[:, target], sizes[target] = (
            np.average(coords[:, pair], axis=1, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        merged_penalty[source], heights[target] = np.inf, max(cost, *heights[pair])
        merges.append(
            (
                heights[target],
                len(merges),
                ClusterMerge(target, source, int(sizes[target]), cost),
            )
        )
    return [merge for *_, merge in sorted(merges)]


def cut(merges: list[ClusterMerge], num_groups: int, num_clusters: int) -> np.ndarray:
    """Cut the dendrogram into ``num_clusters`` clusters and return each group's 0-based cluster label."""
    roots = np.arange(num_groups)
    for merge in merges[: max(num_groups - num_clusters, 0)]:
        roots[roots == merge.absorbed] = merge.kept
    return np.unique(roots, return_inverse=True)[1]


def adjusted_rand_index(contingency: np.ndarray) -> float:
    """Compute the adjusted Rand index from a contingency table: 1 for full agreement, about 0 for chance."""

    def count_pairs(counts: np.ndarray) -> float:
        return float(np.sum(counts * (counts - 1.0) / 2))

    row_pairs = count_pairs(contingency.sum(axis=1))
    col_pairs = count_pairs(contingency.sum(axis=0))
    expected_index = row_pairs * col_pairs / max(count_pairs(contingency.sum()), 1)
    denominator = (row_pairs + col_pairs) / 2 - expected_index
    return (
        (count_pairs(contingency) - expected_index) / denominator
        if denominator
        else 1.0
    )
