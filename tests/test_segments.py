"""Tests for clustering, dimensionality reduction and anomaly detection against in-memory reference implementations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from ebbline.features.encoding import ONE_HOT_ENCODED
from ebbline.operators.frames import create_small_df
from ebbline.segments import hierarchy, isolation, jobs, kmeans
from ebbline.segments.space import VARIABLES
from tests.comparing import to_indexed_pandas, pairwise_distances, run_reference_query


@pytest.fixture(scope="module")
def table(small_data):
    return run_reference_query("client_features", small_data)


@pytest.fixture(scope="module")
def points(table):
    features = table[list(VARIABLES)].astype(float)
    features["salary"] = np.log1p(features.salary.clip(lower=0))
    features["amount_total"] = np.sign(features.amount_total) * np.log1p(
        features.amount_total.abs()
    )
    features = features.fillna(features.median())
    return (features - features.mean()) / features.std(ddof=0)


@pytest.fixture(scope="module")
def segments(spark, small_data):
    return to_indexed_pandas(jobs.client_segments(spark, small_data))


def make_points_df(spark, vectors):
    rows = [
        (f"C{i:04d}", 0, vector)
        for i, vector in enumerate(np.asarray(vectors, float).tolist())
    ]
    return create_small_df(
        spark, rows, "customer_no string, churn int, point array<double>"
    )


def test_clients_are_assigned_to_nearest_centroid(points, segments):
    centroid_distances = pairwise_distances(
        points.to_numpy(), points.groupby(segments.segment).mean().to_numpy()
    )
    assert sorted(set(segments.segment)) == [0, 1, 2, 3]
    assert segments.segment_size.eq(
        segments.segment.map(segments.segment.value_counts())
    ).all()
    np.testing.assert_allclose(
        segments.distance,
        centroid_distances[np.arange(len(points)), segments.segment],
        atol=1e-9,
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments.segment) >= 0.99
    assert np.sum(segments.distance**2) <= 0.75 * np.sum(points.to_numpy() ** 2)


def test_segment_profiles_average_untransformed_features(
    spark, small_data, table, segments
):
    profiles = to_indexed_pandas(jobs.segment_profiles(spark, small_data))
    expected = table[list(VARIABLES)].astype(float).groupby(segments.segment).mean()
    np.testing.assert_allclose(profiles.drop(columns="clients"), expected)


def test_kmeans_finds_all_clusters_in_highly_skewed_data(spark):
    clients_df = make_points_df(
        spark, [[0, 0]] * 2000 + [[1, 0], [0, 1000], [-0.001, 0]]
    )
    assert (
        kmeans.with_cluster(clients_df, 4, 42, "segment")
        .select("segment")
        .distinct()
        .count()
        == 4
    )


@pytest.mark.parametrize("distinct", [1, 3])
def test_fewer_than_k_distinct_points_yield_one_cluster_per_point(spark, distinct):
    segmented_df = kmeans.with_cluster(
        make_points_df(spark, np.tile(np.eye(5)[:distinct], (9, 1))), 4, 42, "segment"
    )
    result = to_indexed_pandas(hierarchy.cluster_hierarchically(segmented_df).clients)
    assert result.kmeans_segment.nunique() == distinct and result.agrees.all()


def test_pca_matches_svd(spark, small_data, points, published):
    components = to_indexed_pandas(jobs.client_pca(spark, small_data))
    _, singular_values, right_vectors = np.linalg.svd(
        points.to_numpy(), full_matrices=False
    )
    weights = components.filter(like="w_").to_numpy()
    np.testing.assert_allclose(
        components.explained_ratio, singular_values**2 / np.sum(singular_values**2)
    )
    np.testing.assert_allclose(
        components.cumulative_ratio, components.explained_ratio.cumsum()
    )
    np.testing.assert_allclose(np.abs(weights @ right_vectors.T), np.eye(5), atol=1e-8)
    assert (weights.max(axis=1) == np.abs(weights).max(axis=1)).all()
    coordinates = to_indexed_pandas(
        spark.read.parquet(str(published("client_components")))
    )
    np.testing.assert_allclose(coordinates, points.to_numpy() @ weights.T, atol=1e-8)


def test_correspondence_analysis_matches_indicator_matrix_svd(spark, small_data, table):
    indicators = pd.get_dummies(table[list(ONE_HOT_ENCODED)]).astype(float)
    residuals = (indicators - indicators.mean()) / np.sqrt(
        indicators.sum() * len(ONE_HOT_ENCODED)
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        residuals.to_numpy(), full_matrices=False
    )

    result = jobs.client_correspondence_analysis(spark, small_data).toPandas()
    client_coords = (
        result[result.kind == "client"]
        .sort_values("item")
        .filter(like="axis_")
        .to_numpy()
    )
    np.testing.assert_allclose(
        np.abs(client_coords),
        np.abs(left_vectors * singular_values)[:, :3] * math.sqrt(len(table)),
        atol=1e-8,
    )
    assert len(result) == len(table) + indicators.shape[1]
    for kind, item, size, *category_coords in result[
        result.kind != "client"
    ].itertuples(index=False):
        member_coords = client_coords[indicators[f"{kind}_{item}"] == 1]
        assert size == len(member_coords)
        np.testing.assert_allclose(
            category_coords, member_coords.mean(axis=0) / singular_values[:3], atol=1e-8
        )


def test_ward_linkage_merges_lowest_cost_pair_at_each_step():
    rng = np.random.default_rng(9)
    clusters = {
        cluster_id: rng.normal(rng.normal(size=2) * 3, size=(rng.integers(1, 9), 2))
        for cluster_id in range(12)
    }

    def compute_merge_cost(left_id, right_id):
        point_sets = [
            np.vstack([clusters[left_id], clusters[right_id]]),
            clusters[left_id],
            clusters[right_id],
        ]
        merged_inertia, *separate_inertias = (
            np.sum((point_set - point_set.mean(axis=0)) ** 2)
            for point_set in point_sets
        )
        return merged_inertia - sum(separate_inertias)

    centroids = [cluster.mean(axis=0) for cluster in clusters.values()]
    sizes = list(map(len, clusters.values()))
    for merge in hierarchy.compute_ward_linkage(np.array(centroids), np.array(sizes)):
        assert merge.cost == pytest.approx(
            compute_merge_cost(merge.kept, merge.absorbed)
        )
        assert merge.cost == pytest.approx(
            min(compute_merge_cost(*pair) for pair in combinations(clusters, 2))
        )
        clusters[merge.kept] = np.vstack(
            [clusters[merge.kept], clusters.pop(merge.absorbed)]
        )
    assert len(clusters) == 1


def test_adjusted_rand_index_distinguishes_agreement_from_chance():
    assert hierarchy.adjusted_rand_index(np.array([[0, 50], [70, 0]])) == 1
    assert hierarchy.adjusted_rand_index(np.full((3, 3), 1000)) == pytest.approx(
        0, abs=0.001
    )


def test_hierarchical_inertia_is_comparable_to_kmeans(
    spark, small_data, points, segments
):
    result = to_indexed_pandas(jobs.client_hierarchical_segments(spark, small_data))
    assert (
        result.kmeans_segment.equals(segments.segment)
        and result.agrees.eq(result.segment == segments.segment).all()
    )
    assert (
        result.segment.nunique() == 4
        and result.segment_size.eq(
            result.segment.map(result.segment.value_counts())
        ).all()
    )
    inertia = np.sum(
        (points - points.groupby(result.segment).transform("mean")).to_numpy() ** 2
    )
    assert inertia <= 1.2 * np.sum(segments.distance**2)


def test_preclustering_respects_variance_bound_and_approximates_exact_ward(
    spark, small_data, points
):
    vectors = points.to_numpy()
    costs = pairwise_distances(vectors, vectors) ** 2 / 2
    sizes = np.ones(len(vectors))
    exact_labels = np.arange(len(vectors))
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(vectors) - 4):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        weighted_costs = (
            (sizes + sizes[a]) * costs[a]
            + (sizes + sizes[b]) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = weighted_costs / (sizes + sizes[a] + sizes[b])
        costs[b] = costs[:, b] = np.inf
        sizes[a], exact_labels[exact_labels == b] = sizes[a] + sizes[b], a

    def compute_inertia(labels):
        return np.sum(
            (points - points.groupby(np.asarray(labels)).transform("mean")).to_numpy()
            ** 2
        )

    lossless_result = to_indexed_pandas(
        jobs.client_hierarchical_segments(spark, small_data, max_hidden_variance=0.0)
    )
    assert len(set(zip(exact_labels, lossless_result.segment))) == 4
    preclusters = to_indexed_pandas(
        hierarchy.precluster_points(
            make_points_df(spark, vectors), hierarchy.MAX_WITHIN_GROUP_VARIANCE
        )
    ).group
    assert preclusters.nunique() < len(points) / 2 and compute_inertia(
        preclusters
    ) <= hierarchy.MAX_WITHIN_GROUP_VARIANCE * np.sum(vectors**2)
    assert compute_inertia(
        to_indexed_pandas(jobs.client_hierarchical_segments(spark, small_data)).segment
    ) <= 1.05 * compute_inertia(exact_labels)


def test_anomalies_are_top_one_percent_by_score_and_far_from_origin(
    spark, small_data, points, segments, published
):
    result = to_indexed_pandas(jobs.client_anomalies(spark, small_data))
    ranked_flags = result.sort_values(
        ["anomaly_score", "customer_no"], ascending=[False, True]
    ).is_anomaly
    assert (
        ranked_flags.sum() == math.ceil(len(result) / 100)
        and ranked_flags.is_monotonic_decreasing
    )
    assert result.anomaly_score.between(
        0, 1, inclusive="right"
    ).all() and result.segment.equals(segments.segment)
    norms = np.linalg.norm(points, axis=1)
    assert np.median(norms[result.is_anomaly]) >= 1.8 * np.median(norms)
    segment_summary = to_indexed_pandas(
        spark.read.parquet(str(published("anomalies_per_segment")))
    )
    assert segment_summary.anomalies.eq(
        result.groupby("segment").is_anomaly.sum()
    ).all()


def test_flags_injected_outlier_and_breaks_ties_by_lowest_customer_no(spark):
    clients_df = make_points_df(spark, [[1, 1]] * 299 + [[50, 1]])
    result = to_indexed_pandas(
        isolation.with_anomaly_flag(
            isolation.with_anomaly_score(clients_df, 42, trees=20)
        )
    )
    assert result.anomaly_score.nunique() == 2
    assert list(result.index[result.is_anomaly]) == ["C0000", "C0001", "C0299"]
