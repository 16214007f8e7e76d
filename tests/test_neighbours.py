"""Test the nearest-neighbour join against brute-force pairwise distances."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import LongType, StructField
from ebbline.operators.cells import CELL_COL, CellIndex, TaskLimits
from ebbline.operators.frames import create_small_df
from tests.comparing import pairwise_distances

ONE_LEVEL_SIZING = TaskLimits(
    points_per_cell=64, samples_per_cell=16, rows_per_visit=100
)
TWO_LEVEL_SIZING = TaskLimits(
    points_per_cell=32, samples_per_cell=16, cells_per_tree=8, rows_per_visit=200
)


def make_edge_case_vectors(size=900):
    """Generate vectors with heavy tails, common and rare indicators, and a constant feature. A third are identical."""
    rng = np.random.default_rng(5)
    features = [rng.normal(size=size), rng.lognormal(0, 2, size), np.full(size, 1e9)]
    vectors = np.column_stack(
        [*features, rng.random(size) < 0.3, 30 * (rng.random(size) < 0.01)]
    )
    vectors[: size // 3] = vectors[0]
    return vectors


def make_vectors_df(spark, vectors):
    rows = [(i, i % 5, vector) for i, vector in enumerate(np.asarray(vectors).tolist())]
    return create_small_df(
        spark, rows, "id long, fold int, vector array<double>"
    ).repartition(3)


def get_validated_distances(matches_df, expected_distances):
    """Return each query's distances in rank order, asserting that they belong to distinct, eligible neighbours."""
    matches_by_query = defaultdict(list)
    for row in sorted(matches_df.collect(), key=lambda row: row.position):
        assert row.distance == pytest.approx(
            expected_distances[row.id, row.neighbour.id], rel=1e-12
        )
        matches_by_query[row.id].append(row)
    assert all(
        len({row.neighbour.id for row in rows}) == rows[-1].position
        for rows in matches_by_query.values()
    )
    return np.array(
        [
            [row.distance for row in matches_by_query[query_id]]
            for query_id in range(len(expected_distances))
        ]
    )


def test_query_batch_size_is_bounded_with_many_duplicate_vectors(spark):
    points_df = make_vectors_df(spark, np.random.default_rng(6).normal(size=(1500, 2)))
    cell_index = CellIndex.fit(points_df, "id", TWO_LEVEL_SIZING)
    indexed_df = cell_index.with_home(points_df)
    queries_df = cell_index.with_home(make_vectors_df(spark, np.zeros((3000, 2))))

    def count_queries(batch, _):
        return {"visitors": pa.array([batch.num_rows] * batch.num_rows)}

    batch_sizes_df = cell_index.meet(
        queries_df, indexed_df, count_queries, [StructField("visitors", LongType())]
    )
    row_count, max_batch_size = batch_sizes_df.agg(
        count("*"), F.max("visitors")
    ).first()
    assert len(cell_index.levels) == 1
    assert row_count == 3000 and max_batch_size < 2 * TWO_LEVEL_SIZING.rows_per_visit
    assert (
        indexed_df.groupBy(CELL_COL).count().agg(F.max("count")).first()[0]
        < 2 * TWO_LEVEL_SIZING.points_per_cell
    )
