import math

import numpy as np
import pytest

from ebbline.llm.neighbours import InvertedFiles, PermutationIndex
from ebbline.operators.frames import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import with_conflicting_columns

RNG = np.random.default_rng(0)
POINTS_BY_DISTRIBUTION = {
    "uniform": (points := RNG.normal(size=(8000, 64)))
    / np.linalg.norm(points, axis=1, keepdims=True),
    "uneven lengths": RNG.normal(size=(5000, 32)) * RNG.lognormal(0, 0.5, (5000, 1)),
    "off centre": RNG.random((5000, 32)),
    "one crowded spot": np.vstack(
        [1 + RNG.normal(0, 0.02, (2000, 32)), RNG.normal(size=(3000, 32))]
    ),
}


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def test_closeness_decreases_linearly_with_footrule_distance():
    permutations = np.array([RNG.permutation(20)[:6] for _ in range(50)], np.int16)
    positions = np.full((50, 20), 6)
    np.put_along_axis(positions, permutations.astype(int), np.arange(6), axis=1)
    footrule = np.abs(positions - positions[0]).sum(axis=1)
    assert (
        6 * 7 - 2 * InvertedFiles(permutations, 20).closeness(permutations[0])
        == footrule
    ).all()


@pytest.mark.parametrize("shape", POINTS_BY_DISTRIBUTION)
def test_recall_against_brute_force(spark, shape):
    vectors = POINTS_BY_DISTRIBUTION[shape].astype(np.float32).astype(float)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = PermutationIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 20 = 0"), k=20, shard_rows=4000
    )
    result = result.toArrow().to_pandas().sort_values(["query_id", "rank"])

    query_ids = np.arange(0, len(vectors), 20)
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    assert list(result["rank"]) == list(range(1, 21)) * len(query_ids)
    assert result.score.to_numpy() == pytest.approx(
        scores[result.query_id // 20, result.vec_id], rel=1e-12
    )
    assert (
        np.mean(
            result.score.to_numpy().reshape(-1, 20) >= np.sort(scores)[:, [-20]] - 1e-12
        )
        >= 0.95
    )


def test_breaks_ties_by_lowest_id_across_shards(spark):
    embeddings_df = make_embeddings_df(
        spark,
        [
            (vec_id, [1.0, 2.0] if vec_id % 2 else [-1.0, vec_id / 1000])
            for vec_id in range(900)
        ],
    )
    result_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id = 3"), k=4, shard_rows=400
    )
    assert sorted(collect_rows(result_df)) == [
        (3, 1, 1, 5.0),
        (3, 2, 5, 5.0),
        (3, 3, 7, 5.0),
        (3, 4, 9, 5.0),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [(20, [1.0, 0.0]), (21, [-2.0, 0.0]), (21, [-2.0, 0.0])]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows]
    )
    embeddings_df = with_conflicting_columns(embeddings_df, "vector", "rank")
    assert sorted(
        collect_rows(PermutationIndex.build(embeddings_df).search(embeddings_df, k=20))
    ) == [(20, 1, 21, -2.0), (21, 1, 20, -2.0)]
