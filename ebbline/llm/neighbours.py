"""Approximate maximum inner product search using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots, and each pivot's inverted file stores the
vector with that pivot's position. A query reads the inverted files of its own nearest pivots and ranks vectors by
Spearman's footrule distance between the two permutations. Top candidates are reranked exactly in batches, doubling
the search depth until a batch barely changes the result. The number of candidates is not capped, so in the worst
case every vector is reranked.

The index is hash-partitioned by id, which avoids skew even for identical vectors. Each query block is searched
against each shard in a task of bounded size, and the per-shard top results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    exists,
    explode,
    forall,
    lit,
    sequence,
    size,
)

from ebbline.functions.arithmetic import is_finite
from ebbline.functions.draws import random_int_below
from ebbline.llm.batches import BroadcastModel, lengths_to_offsets, matrix_to_list_array
from ebbline.llm.frames import bounded_sample, checkpoint_to_storage
from ebbline.operators.grouping import top_n_per_group
from ebbline.session import get_shuffle_partitions

NUM_PIVOTS = 1024
PREFIX_LENGTH = 96
SHARD_ROWS = 32_768
# The index is replicated for each query block, so blocks are only as small as needed for full parallelism.
MIN_QUERIES_PER_BLOCK = 256
MAX_QUERIES_PER_BLOCK = 32_768
# Candidates per requested neighbour in the first rerank batch.
INITIAL_RERANK_BATCH = 10
# Stop reranking once a batch contributes at most this fraction of the current top k.
EARLY_STOP_FRACTION = 0.05

_ROWS_PER_MATMUL = 2048
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Pivots:
    """Reference unit vectors used to encode other vectors as permutations.

    Attributes:
        prefix: Number of nearest pivots stored per vector.
        cosine_line: Slope and intercept for estimating cosine similarity from the square root of closeness.
            The estimate is scaled by the vector's norm, so vectors of equal norm are ranked by footrule distance.
    """

    directions: np.ndarray
    prefix: int
    cosine_line: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(cls, sample: np.ndarray, prefix_length: int) -> Pivots:
        """Use the distinct normalised sample vectors as pivots, and fit ``cosine_line`` on all pivot pairs."""
        directions = np.unique(_l2_normalise(sample), axis=0)
        pivots = cls(directions, min(prefix_length, len(directions)))
        if len(directions) < 3:
            return pivots
        permutations = pivots.permutations(directions)
        inverted_files = InvertedFiles(permutations, len(directions))
        sqrt_closeness = np.sqrt(
            [inverted_files.closeness(permutation) for permutation in permutations]
        ).ravel()
        cosines = (directions @ directions.T).ravel()
        slope = np.cov(sqrt_closeness, cosines)[0, 1] / max(sqrt_closeness.var(), 1e-12)
        return (
            cls(
                directions,
                pivots.prefix,
                (slope, cosines.mean() - slope * sqrt_closeness.mean()),
            )
            if slope > 0
            else pivots
        )

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots by cosine similarity, nearest first."""
        distances = -(_l2_normalise(vectors) @ self.directions.T)
        nearest = np.sort(
            np.argpartition(distances, self.prefix - 1, axis=1)[:, : self.prefix],
            axis=1,
        )
        order = np.argsort(
            np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
        )
        return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


class InvertedFiles:
    """Posting lists mapping each pivot to the vectors whose prefix contains it, weighted by ``prefix - position``."""

    def __init__(self, permutations: np.ndarray, num_pivots: int) -> None:
        self._size, self._prefix = permutations.shape
        rows, positions = np.divmod(
            np.argsort(permutations.ravel(), kind="stable").astype(np.int32),
            self._prefix,
        )
        offsets = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=num_pivots)
        )[1:-1]
        self._rows, self._heights = np.split(rows, offsets), np.split(
            (self._prefix - positions).astype(np.int16), offsets
        )

    def closeness(self, permutation: np.ndarray) -> np.ndarray:
        """Return ``(max_distance - distance) / 2`` for each vector, using its footrule distance to ``permutation``.

        A pivot missing from a prefix is ranked just past its end. Only shared pivots then reduce the distance,
        each by twice the smaller of its two weights (``prefix - position``).
        """
        pivots = permutation.tolist()
        rows = np.concatenate([self._rows[pivot] for pivot in pivots])
        posting_weights = np.concatenate([self._heights[pivot] for pivot in pivots])
        query_weights = np.repeat(
            np.arange(self._prefix, 0, -1, dtype=np.int16),
            [len(self._rows[pivot]) for pivot in pivots],
        )
        return np.bincount(rows, np.minimum(posting_weights, query_weights), self._size)


@dataclass(frozen=True)
class PermutationIndex:
    """Checkpointed index ``entries`` (``vec_id``, ``vector`` and ``permutation``) and the pivots they refer to."""

    entries: DataFrame
    pivots: Pivots

    @classmethod
    def build(
        cls,
        df: DataFrame,
        num_pivots: int = NUM_PIVOTS,
        prefix_length: int = PREFIX_LENGTH,
        seed: int = 0,
    ) -> PermutationIndex:
        """Index every ``embedding`` by ``vec_id``. Only pivot selection uses a sample, of ``num_pivots`` rows.

        A row is skipped if its id is null, or if its vector is null, is zero, has a null or non-finite component or
        does not have the most common dimension. For duplicate ids, the lexicographically smallest vector is kept.
        """
        dimension_counts = (
            _filter_valid_vectors(df)
            .groupBy(size("vector").alias("size"))
            .agg(count_distinct("vec_id").alias("ids"))
        )
        dimensions, num_vectors = dimension_counts.orderBy(
            desc("ids"), "size"
        ).first() or (1, 0)
        vectors = _deduplicate_vectors(_filter_valid_vectors(df), dimensions)
        sample = bounded_sample(
            vectors, num_pivots, num_vectors, seed, "vec_id"
        ).toArrow()["vector"]
        pivots = Pivots.fit(_to_matrix(sample, dimensions), prefix_length)
        return cls(
            checkpoint_to_storage(
                _with_permutations(vectors, pivots), "permutation-index"
            ),
            pivots,
        )

    def search(
        self, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
    ) -> DataFrame:
        """Return the approximate top ``k`` entries by inner product for each query, excluding the query's own id.

        Queries are validated and deduplicated as in :meth:`build`. With fewer than ``k`` entries, all are returned.

        Returns:
            ``query_id``, 1-based ``rank`` with ties broken by the smaller id, ``vec_id``, and the exact ``score``.
        """
        valid_queries = _deduplicate_vectors(
            _filter_valid_vectors(queries), self.pivots.directions.shape[1]
        )
        encoded_queries = checkpoint_to_storage(
            _with_permutations(valid_queries, self.pivots), "queries"
        )
        num_shards = max(math.ceil(self.entries.count() / shard_rows), 1)
        num_blocks = _count_query_blocks(
            encoded_queries.count(),
            math.ceil(get_shuffle_partitions(queries.sparkSession) / num_shards),
        )
        broadcast_pivots = BroadcastModel(queries.sparkSession, self.pivots)

        def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(query_block, shard, broadcast_pivots.value, k)

        query_groups = encoded_queries.withColumns(
            {"block": _part(num_blocks), "shard": _explode_partition_ids(num_shards)}
        ).groupBy("block", "shard")
        entry_groups = self.entries.withColumns(
            {"block": _explode_partition_ids(num_blocks), "shard": _part(num_shards)}
        ).groupBy("block", "shard")
        shard_results = query_groups.cogroup(entry_groups).applyInArrow(
            search_tile, _RESULT_SCHEMA
        )
        top_k = top_n_per_group(
            shard_results, ["query_id"], [desc("score"), "vec_id"], k
        )
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )


def _count_query_blocks(num_queries: int, target_blocks: int) -> int:
    return max(
        min(target_blocks, num_queries // MIN_QUERIES_PER_BLOCK),
        math.ceil(num_queries / MAX_QUERIES_PER_BLOCK),
        1,
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, pivots: Pivots, k: int
) -> pa.Table:
    results = {
        "query_id": [np.zeros(0, np.int64)],
        "vec_id": [np.zeros(0, np.int64)],
        "score": [np.zeros(0)],
    }
    if len(query_block) and len(shard):
        ids, vectors, permutations = _entries_to_numpy(shard.sort_by("vec_id"), pivots)
        inverted_files = InvertedFiles(permutations, len(pivots.directions))
        norms = np.linalg.norm(vectors, axis=1)
        slope, intercept = pivots.cosine_line
        for query_id, query, permutation in zip(
            *_entries_to_numpy(query_block, pivots)
        ):
            approx_scores = norms * (
                slope * np.sqrt(inverted_files.closeness(permutation)) + intercept
            )
            rows, scores = _rerank(query, vectors, approx_scores, ids != query_id, k)
            results["query_id"].append(np.full(len(rows), query_id))
            results["vec_id"].append(ids[rows])
            results["score"].append(scores)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    approx_scores: np.ndarray,
    pending: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank the ``pending`` vectors, highest approximate score first, and return the top ``k`` rows and scores."""
    rows = np.zeros(0, np.int64)
    scores = np.zeros(0)
    depth = INITIAL_RERANK_BATCH * k
    while pending.any():
        cutoff = (
            np.partition(approx_scores, -depth)[-depth]
            if depth < len(approx_scores)
            else -np.inf
        )
        batch = np.flatnonzero(pending & ~(approx_scores < cutoff))
        pending[batch], num_previous, depth = False, len(rows), 2 * depth
        rows = np.append(rows, batch)
        scores = np.append(scores, np.einsum("rd,d->r", vectors[batch], query))
        top_k = np.lexsort((rows, -scores))[:k]
        rows, scores = rows[top_k], scores[top_k]
        if (
            len(batch)
            and np.count_nonzero(top_k >= num_previous) <= EARLY_STOP_FRACTION * k
        ):
            break
    return rows, scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    all_finite = forall(
        "vector", lambda component: coalesce(is_finite(component), lit(False))
    )
    return vectors.filter(
        col("vec_id").isNotNull()
        & all_finite
        & exists("vector", lambda component: component != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return (
        vectors.filter(size("vector") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _with_permutations(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    broadcast_pivots = BroadcastModel(vectors.sparkSession, pivots)

    def add_permutations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_MATMUL):
                chunk = batch.slice(start, _ROWS_PER_MATMUL)
                permutations = broadcast_pivots.value.permutations(
                    _to_matrix(
                        chunk["vector"], broadcast_pivots.value.directions.shape[1]
                    )
                )
                yield chunk.append_column(
                    "permutation", matrix_to_list_array(permutations)
                )

    return vectors.mapInArrow(
        add_permutations,
        "vec_id long, vector array<double>, permutation array<smallint>",
    )


def _entries_to_numpy(
    entries: pa.Table, pivots: Pivots
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _to_matrix(entries["vector"], pivots.directions.shape[1])
    return (
        entries["vec_id"].to_numpy(),
        vectors,
        _to_matrix(entries["permutation"], pivots.prefix),
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(-1, width)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _part(num_partitions: int) -> Column:
    return random_int_below(num_partitions, 0, "tile", "vec_id").cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
