"""Detect anomalous clients with an isolation forest (Liu, Ting and Zhou, 2008).

Anomalies take fewer random splits to isolate than normal points. By design, each tree is fitted on a small
subsample, so the forest has a fixed size. The trees are fitted in parallel, and then all clients are
scored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, pandas_udf, sequence

from ebbline.functions.draws import seeded_hash, random_int_below, random_fraction
from ebbline.operators.grouping import top_n_per_group
from ebbline.operators.ranking import with_slice_id
from ebbline.session import materialise, register_pickle_by_value

register_pickle_by_value(__name__)

NUM_TREES = 100
SUBSAMPLE_SIZE = 256
ANOMALY_PERCENT = 1

# Candidate rows for each tree are oversampled by this factor, then randomly downsampled to the subsample size.
_OVERSAMPLING_FACTOR = 4
_TREE_SCHEMA = "tree int, axis array<int>, cut array<double>, path_length array<double>"


def with_anomaly_score(
    points_df: DataFrame,
    seed: int,
    trees: int = NUM_TREES,
    subsample_size: int = SUBSAMPLE_SIZE,
) -> DataFrame:
    """Add an ``anomaly_score`` column in the range (0, 1]. Normal clients score below 0.5."""
    row_count = points_df.count()
    subsample_size = min(subsample_size, row_count)
    max_depth = math.ceil(math.log2(max(subsample_size, 2)))

    def fit_tree(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample_pdf["tree"].iloc[0])
        vectors = np.stack(sample_pdf.sort_values("position")["point"].to_numpy())
        return pd.DataFrame(
            [
                (
                    tree_id,
                    *_build_isolation_tree(
                        vectors, max_depth, np.random.default_rng([abs(seed), tree_id])
                    ),
                )
            ]
        )

    forest_df = (
        _draw_subsamples(points_df, row_count, trees, subsample_size, seed)
        .groupBy("tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
    )
    _, split_axes, thresholds, path_lengths = map(
        np.array, zip(*sorted(forest_df.collect()))
    )

    @pandas_udf("double")
    def mean_path_length(points: pd.Series) -> pd.Series:
        return pd.Series(
            _descend(
                np.stack(points.to_numpy()),
                split_axes,
                thresholds,
                path_lengths,
                max_depth,
            )
        )

    normalised_path_length = mean_path_length("point") / max(
        _expected_path_length(subsample_size), 1.0
    )
    return points_df.withColumn("anomaly_score", F.pow(2.0, -normalised_path_length))


def with_anomaly_flag(
    scored_df: DataFrame, percent: float = ANOMALY_PERCENT
) -> DataFrame:
    """Set ``is_anomaly`` on exactly the top ``percent`` by score, rounded up, breaking ties by lowest ``customer_no``."""
    scored_df = materialise(scored_df)
    row_count = scored_df.count()
    anomaly_count = math.ceil(row_count * percent / 100)
    sliced_df = with_slice_id(
        scored_df,
        [-col("anomaly_score"), "customer_no"],
        [anomaly_count, row_count - anomaly_count],
        "slice",
    )
    return sliced_df.select(*scored_df.columns, (col("slice") == 0).alias("is_anomaly"))


def _draw_subsamples(
    points_df: DataFrame, row_count: int, trees: int, subsample_size: int, seed: int
) -> DataFrame:
    """Sample ``subsample_size`` random points per ``tree``. The shuffle size scales with the samples, not the input."""
    trees_per_row = min(
        _OVERSAMPLING_FACTOR * trees * subsample_size / row_count, trees
    )
    first_tree = random_int_below(trees, seed, "first tree", "customer_no").cast("int")
    candidates_df = points_df.where(
        random_fraction(seed, "offered", "customer_no") < trees_per_row
    ).select(
        "customer_no",
        "point",
        explode(sequence(first_tree, first_tree + math.ceil(trees_per_row) - 1)).alias(
            "tree"
        ),
    )
    candidates_df = candidates_df.withColumn("tree", col("tree") % trees)
    return top_n_per_group(
        candidates_df,
        ["tree"],
        [seeded_hash(seed, "subsample", "tree", "customer_no")],
        subsample_size,
    )


def _build_isolation_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a complete binary tree in heap order. Points always go left below a leaf, so traversals are equal in length."""
    num_nodes = 2 ** (max_depth + 1) - 1
    split_axes = np.zeros(num_nodes, dtype=np.int32)
    thresholds = np.full(num_nodes, np.inf)
    path_lengths = np.zeros(num_nodes)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        splittable_axes = (
            np.flatnonzero(np.ptp(points, axis=0)) if len(points) > 1 else []
        )
        if depth == max_depth or not len(splittable_axes):
            path_lengths[(node + 1) * 2 ** (max_depth - depth) - 1] = (
                depth + _expected_path_length(len(points))
            )
            continue
        split_axes[node] = rng.choice(splittable_axes)
        values = points[:, split_axes[node]]
        thresholds[node] = rng.uniform(values.min(), values.max())
        right_mask = values > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, points[~right_mask]),
            (2 * node + 2, depth + 1, points[right_mask]),
        ]
    return split_axes, thresholds, path_lengths


def _descend(
    points: np.ndarray,
    split_axes: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Traverse every tree and return each point's mean path length."""
    row_indices = np.arange(len(points))
    total_length = np.zeros(len(points))
    for tree_axes, tree_thresholds, tree_path_lengths in zip(
        split_axes, thresholds, path_lengths
    ):
        nodes = np.zeros(len(points), dtype=np.int64)
        for _ in range(max_depth):
            nodes = (
                2 * nodes
                + 1
                + (points[row_indices, tree_axes[nodes]] > tree_thresholds[nodes])
            )
        total_length += tree_path_lengths[nodes]
    return total_length / len(split_axes)


def _expected_path_length(num_points: int) -> float:
    """Return the average number of splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))
