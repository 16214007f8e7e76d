"""A linear soft-margin SVM that converges in few passes over the training data.

The hinge loss is not smooth, so first-order solvers converge slowly. This solver minimises a smoothed hinge loss with
Newton's method and reduces the smoothing until the duality gap is within tolerance. Each pass is a Spark
aggregation whose output size depends only on the number of features.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, zip_with

from ebbline.functions.arithmetic import array_constant
from ebbline.models.training import FEATURES_COL, LABEL_COL, TrainingSet
from ebbline.models.workers import settle_worker
from ebbline.session import materialise, register_pickle_by_value

register_pickle_by_value(__name__)
logger = logging.getLogger(__name__)

# The smoothing parameter is divided by this factor once smoothing dominates the remaining error.
SMOOTHING_REDUCTION_FACTOR = 4
# Line search candidates, as multiples of the Newton step. All are evaluated in a single pass.
STEP_SIZES = 2.0 ** np.append(np.arange(2, -8, -0.5), np.arange(-8, -40, -2))


@dataclass(frozen=True)
class LinearSVMModel:
    """Scores the array column ``vector`` by its signed margin, and predicts churn strictly above 0."""

    intercept: float
    coefficients: list[float]
    vector: str
    cut: float = math.nextafter(0, 1)

    def score(self, clients: DataFrame) -> DataFrame:
        """Add a ``score`` column, where higher values mean churn is more likely."""
        terms = zip_with(
            self.vector,
            array_constant(self.coefficients, "double"),
            lambda x, weight: x * weight,
        )
        return clients.withColumn(
            "score", aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        )


@dataclass(frozen=True)
class LinearSVM:
    """Minimises ``cost`` times the total hinge loss plus half the squared L2 norm of the coefficients.

    Only a linear kernel is supported, because an exact solver for other kernels would need all pairs of rows.

    Attributes:
        tolerance: Convergence threshold for the estimated distance from the optimum, relative to the objective.
        most_newton_features: Maximum number of features for the Newton solver, whose Hessian grows quadratically.
            Above this limit, Spark ML's first-order solver minimises the same objective.
    """

    cost: float = 1.0
    tolerance: float = 1e-6
    max_iterations: int = 1000
    most_newton_features: int = 512

    def fit(self, train: TrainingSet, seed: int) -> LinearSVMModel:
        """Fit the model on the full training set."""
        num_features = train.rows.first()[FEATURES_COL].size
        if num_features <= self.most_newton_features:
            intercept, *coefficients = self._by_newton(
                _build_packed_blocks(train.rows), num_features + 1
            ).tolist()
            return LinearSVMModel(intercept, coefficients, train.vector)
        model = LinearSVC(
            featuresCol=FEATURES_COL,
            labelCol=LABEL_COL,
            regParam=1 / (self.cost * train.size),
            maxIter=self.max_iterations,
            tol=self.tolerance,
            standardization=False,
        ).fit(train.rows)
        return LinearSVMModel(
            model.intercept, model.coefficients.toArray().tolist(), train.vector
        )

    def _by_newton(self, blocks_df: DataFrame, dim: int) -> np.ndarray:
        """Run Newton's method and return the unregularised intercept followed by the coefficients."""
        weights = np.zeros(dim)
        smoothing = 1.0
        penalty_mask = np.arange(dim) > 0
        for _ in range(self.max_iterations):
            sums = self.cost * _sum_over_blocks(
                blocks_df, partial(_compute_loss_and_derivatives, weights, smoothing)
            )
            (hinge_loss, duality_gap), loss_gradient, loss_hessian = np.split(
                sums, [2, 2 + dim]
            )
            gradient = penalty_mask * weights + loss_gradient
            step = -np.linalg.solve(
                np.diag(penalty_mask) + loss_hessian.reshape(dim, dim), gradient
            )
            newton_decrement_sq = -gradient @ step
            objective = hinge_loss + weights[1:] @ weights[1:] / 2
            if duality_gap + newton_decrement_sq <= self.tolerance * max(
                objective, self.cost
            ):
                return weights
            candidates = weights + np.outer(STEP_SIZES, step)
            losses = self.cost * _sum_over_blocks(
                blocks_df, partial(_smoothed_hinge_losses, candidates, smoothing)
            )
            weights = candidates[
                np.argmin(losses + np.sum(candidates[:, 1:] ** 2, axis=1) / 2)
            ]
            if newton_decrement_sq <= duality_gap:
                smoothing /= SMOOTHING_REDUCTION_FACTOR
        logger.warning(
            "The support vector classifier has not converged in %d iterations.",
            self.max_iterations,
        )
        return weights


def _build_packed_blocks(df: DataFrame) -> DataFrame:
    """Pack the training rows into matrix blocks and materialise them for reuse in every pass."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_pylist(
                [_pack_block(batch[LABEL_COL].to_numpy(), features)]
            )

    vectors_df = df.select(LABEL_COL, vector_to_array(FEATURES_COL).alias("vector"))
    schema = "clients long, is_flag binary, ends binary, flags binary, numbers binary"
    return materialise(vectors_df.mapInArrow(pack_batches, schema))


def _pack_block(labels: np.ndarray, features: np.ndarray) -> dict[str, int | bytes]:
    """Serialise a block. Most features are indicators, so two-valued columns store min, max and one bit per row."""
    columns = np.vstack([2.0 * labels - 1, features.T])
    bounds = np.column_stack([columns.min(axis=1), columns.max(axis=1)])
    is_max = columns == bounds[:, 1:]
    is_flag = (is_max | (columns == bounds[:, :1])).all(axis=1)
    return {
        "clients": len(labels),
        "is_flag": is_flag.tobytes(),
        "ends": bounds[is_flag].tobytes(),
        "flags": np.packbits(is_max[is_flag]).tobytes(),
        "numbers": columns[~is_flag].tobytes(),
    }


def _unpack_signed_matrix(
    clients: int, is_flag: bytes, ends: bytes, flags: bytes, numbers: bytes
) -> np.ndarray:
    """Deserialise a block into a matrix with rows ``y * [1, *features]``, where y is 1 for churn and -1 otherwise."""
    flag_mask = np.frombuffer(is_flag, bool)
    columns = np.empty((len(flag_mask), clients))
    columns[~flag_mask] = np.frombuffer(numbers).reshape(-1, clients)
    bits = np.unpackbits(
        np.frombuffer(flags, np.uint8), count=flag_mask.sum() * clients
    ).reshape(-1, clients)
    for index, bounds, column_bits in zip(
        np.flatnonzero(flag_mask), np.frombuffer(ends).reshape(-1, 2), bits
    ):
        bounds.take(column_bits, out=columns[index], mode="clip")
    columns[1:] *= columns[0]
    return np.ascontiguousarray(columns.T)


def _sum_over_blocks(
    blocks_df: DataFrame, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each block and sum the resulting vectors element-wise, pre-aggregating per partition."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        total = sum(
            func(_unpack_signed_matrix(**block))
            for batch in batches
            for block in batch.to_pylist()
        )
        if np.ndim(total):
            yield pa.record_batch({"entry": np.arange(len(total)), "value": total})

    sums_df = (
        blocks_df.mapInArrow(sum_partition, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
    )
    return sums_df.toArrow().sort_by("entry")["value"].to_numpy()


def _smoothed_hinge_losses(
    candidates: np.ndarray, smoothing: float, signed_x: np.ndarray
) -> np.ndarray:
    """Return the total hinge loss, with hyperbolic smoothing, for each candidate weight vector."""
    residual = 1 - candidates @ signed_x.T
    return np.sum(residual + np.sqrt(residual**2 + smoothing**2), axis=1) / 2


def _compute_loss_and_derivatives(
    weights: np.ndarray, smoothing: float, signed_x: np.ndarray
) -> np.ndarray:
    """Return the exact hinge loss, the duality gap due to smoothing, and the smoothed loss's gradient and Hessian."""
    residual = 1 - signed_x @ weights
    smooth_abs = np.sqrt(residual**2 + smoothing**2)
    alpha = (1 + residual / smooth_abs) / 2
    curvature = smoothing**2 / (2 * smooth_abs**3)
    loss = np.maximum(residual, 0).sum()
    return np.concatenate(
        [
            [loss, loss - alpha @ residual],
            -alpha @ signed_x,
            (signed_x.T * curvature @ signed_x).ravel(),
        ]
    )
