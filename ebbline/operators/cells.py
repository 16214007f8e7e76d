"""Spatially partition vectors into cells, the multidimensional equivalent of range partitioning.

Cells are defined by a k-d tree built on a bounded sample. If one tree cannot make them small enough, each cell
is subdivided by another tree, which is built in a task and stored in a DataFrame. This keeps tree and task
sizes bounded regardless of data volume.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ebbline.functions.draws import random_fraction
from ebbline.operators.joins import join_lookups
from ebbline.operators.kd_tree import KdTree
from ebbline.session import (
    materialise,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

CELL_COL = "_cell"
RADIUS_COL = "_radius"

_COPIES_PER_TASK = 12
_VECTORS_PER_TASK = 150_000
_BOXES_FIELD = StructField("_boxes", ArrayType(LongType()))
_TREE_SCHEMA = f"{CELL_COL} long, node long, axis long, cut double, first_child long, low double, high double"

CellVisitor = Callable[[pa.Table, pa.Table], dict[str, pa.Array]]


@dataclass(frozen=True)
class TaskLimits:
    """Limits on the amount of work per task.

    Attributes:
        points_per_cell: Approximate maximum number of points in a cell.
        samples_per_cell: Maximum number of sampled rows in a tree leaf.
        cells_per_tree: Approximate number of full cells per tree.
        rows_per_visit: Approximate maximum number of query rows per visitor call.
    """

    points_per_cell: int = 32_768
    samples_per_cell: int = 64
    cells_per_tree: int = 2048
    rows_per_visit: int = 65_536


@dataclass(frozen=True)
class CellIndex:
    """A spatial index made of a root k-d tree and, for each deeper level, a DataFrame with one tree per cell."""

    root: KdTree
    levels: tuple[DataFrame, ...]
    key: str
    sizing: TaskLimits
    points: int

    @classmethod
    def fit(cls, points_df: DataFrame, key: str, limits: TaskLimits) -> CellIndex:
        """Build the index from points with ``key`` and ``vector`` columns."""
        num_points, dim = (
            points_df.agg(count("*"), F.max(size("vector"))).fillna(1).first()
        )
        depth = math.floor(
            math.log(max(num_points / limits.points_per_cell, 1), limits.cells_per_tree)
        )

        def sample_points(levels_below: int) -> DataFrame:
            fraction = limits.samples_per_cell / (
                limits.points_per_cell * limits.cells_per_tree**levels_below
            )
            return points_df.where(random_fraction(0, "cells", key) < fraction).select(
                key, "vector"
            )

        root = KdTree.from_sample(
            as_matrix(sample_points(depth).toArrow(), dim), limits.samples_per_cell
        )
        index = cls(root, (), key, limits, num_points)
        for levels_below in reversed(range(depth)):
            trees_df = _build_kd_trees(
                index.with_home(sample_points(levels_below)), limits.samples_per_cell
            )
            index = cls(root, (*index.levels, trees_df), key, limits, num_points)
        return index

    def with_home(self, rows: DataFrame) -> DataFrame:
        """Add ``CELL_COL``, the ID of the cell that contains each row's vector."""
        return self._descend(rows, power=None)

    def with_reached(self, rows: DataFrame, power: int) -> DataFrame:
        """Emit each row once per ``CELL_COL`` closer than ``RADIUS_COL``, by Minkowski distance of order ``power``."""
        return self._descend(rows, power)

    def meet(
        self,
        rows: DataFrame,
        cell_data_df: DataFrame,
        visitor: CellVisitor,
        fields: Sequence[StructField],
    ) -> DataFrame:
        """Cogroup ``rows`` with ``cell_data_df`` on ``CELL_COL``, apply ``visitor``, and return the given ``fields``.

        ``visitor`` computes the fields missing from ``rows``. Cells with many rows are salted and their data is
        replicated, which bounds the input size of each call.
        """
        num_replicas = ceil(count("*") / self.sizing.rows_per_visit).alias("_copies")
        counts_df = materialise(
            rows.groupBy(CELL_COL).agg(num_replicas, count("*").alias("_visitors"))
        )
        salted_df = join_lookups(rows, {CELL_COL: counts_df}, self.key).withColumn(
            "_copy", pmod(xxhash64(self.key), "_copies")
        )
        replicated_df = _replicate_rows(cell_data_df.join(counts_df, CELL_COL))
        num_partitions = get_num_partitions(
            rows.sparkSession,
            self.points + (counts_df.agg(F.sum("_visitors")).first()[0] or 0),
        )
        schema = StructType(list(fields)).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def apply_visitor(queries: pa.Table, cell_data: pa.Table) -> pa.Table:
            if not queries.num_rows:
                return arrow_schema.empty_table()
            columns = {name: queries[name] for name in queries.column_names} | visitor(
                queries, cell_data
            )
            return pa.table({name: columns[name] for name in arrow_schema.names}).cast(
                arrow_schema
            )

        return (
            _group_by_cell_visit(salted_df, num_partitions)
            .cogroup(_group_by_cell_visit(replicated_df, num_partitions))
            .applyInArrow(apply_visitor, schema)
        )

    def _descend(self, rows: DataFrame, power: int | None) -> DataFrame:
        root = self.root

        def route_through_root(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.append_column(_BOXES_FIELD.name, _find_boxes(root, batch, power))
                for batch in batches
            )

        routed_df = _explode_to_child_cells(
            rows.mapInArrow(
                route_through_root, StructType([*rows.schema, _BOXES_FIELD])
            ).withColumn(CELL_COL, lit(0))
        )
        for trees_df in self.levels:
            routed_df = _explode_to_child_cells(
                self.meet(
                    routed_df,
                    trees_df,
                    partial(_route_through_tree, power=power),
                    [*routed_df.schema, _BOXES_FIELD],
                )
            )
        return routed_df


def get_num_partitions(spark: SparkSession, num_vectors: int) -> int:
    """Return a partition count high enough for each task to sort its vectors in memory."""
    return max(
        get_shuffle_partitions(spark), math.ceil(num_vectors / _VECTORS_PER_TASK)
    )


def as_matrix(rows: pa.Table | pa.RecordBatch, dim: int = -1) -> np.ndarray:
    """Convert the ``vector`` column to a matrix of shape ``(num_rows, dim)``."""
    return np.asarray(pc.list_flatten(rows["vector"]), dtype=np.float64).reshape(
        rows.num_rows, dim
    )


def as_lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def _replicate_rows(cell_data_df: DataFrame) -> DataFrame:
    """Emit each row once per replica of its cell. Hot cells are repartitioned first to parallelise the explode."""
    is_hot = col("_copies") > _COPIES_PER_TASK
    hot_cells_df = cell_data_df.where(is_hot).repartition(
        get_shuffle_partitions(cell_data_df.sparkSession)
    )
    replica_id = explode(sequence(lit(0), col("_copies") - 1))
    return (
        cell_data_df.where(~is_hot).union(hot_cells_df).withColumn("_copy", replica_id)
    )


def _group_by_cell_visit(rows: DataFrame, num_partitions: int) -> GroupedData:
    """Group by cell and replica. An explicit partition count stops Spark coalescing small but costly partitions."""
    return rows.repartition(num_partitions, CELL_COL, "_copy").groupBy(
        CELL_COL, "_copy"
    )


def _build_kd_trees(sample_df: DataFrame, leaf_size: int) -> DataFrame:
    def build_tree(rows: pa.Table) -> pa.Table:
        tree = KdTree.from_sample(as_matrix(rows), leaf_size)
        node_ids = np.arange(len(tree.axis))
        return pa.table(
            {
                CELL_COL: np.full_like(node_ids, rows[CELL_COL][0].as_py()),
                "node": node_ids,
                **tree._asdict(),
            }
        )

    return materialise(
        sample_df.groupBy(CELL_COL).applyInArrow(build_tree, _TREE_SCHEMA)
    )


def _route_through_tree(
    rows: pa.Table, nodes: pa.Table, power: int | None
) -> dict[str, pa.Array]:
    nodes = nodes.sort_by("node")
    return {
        _BOXES_FIELD.name: _find_boxes(
            KdTree(*(nodes[name].to_numpy() for name in KdTree._fields)), rows, power
        )
    }


def _find_boxes(
    tree: KdTree, rows: pa.Table | pa.RecordBatch, power: int | None
) -> pa.Array:
    if power is None:
        return as_lists(
            np.ones(rows.num_rows, dtype=np.int64), pa.array(tree.home(as_matrix(rows)))
        )
    row_indices, box_ids = tree.within(
        as_matrix(rows), rows[RADIUS_COL].to_numpy(), power
    )
    return as_lists(
        np.bincount(row_indices, minlength=rows.num_rows), pa.array(box_ids)
    )


def _explode_to_child_cells(rows: DataFrame) -> DataFrame:
    """Explode each row's list of boxes and replace its cell ID with that of the corresponding child cell."""
    exploded_df = rows.withColumn("_box", explode(_BOXES_FIELD.name))
    return materialise(
        exploded_df.withColumn(CELL_COL, xxhash64(CELL_COL, "_box")).drop(
            "_box", _BOXES_FIELD.name
        )
    )
