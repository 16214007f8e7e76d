"""Dimensionality reduction: PCA for numeric features, multiple correspondence analysis (MCA) for categorical ones.

Both methods need only a square matrix of sums over all clients, with a row per variable or category. Spark computes
that matrix, and its eigenvectors are embedded in the query plan as literals to project each client.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, covar_pop, get, inline, lit, struct

from ebbline.errors import InvalidDataError
from ebbline.functions.arithmetic import array_constant
from ebbline.operators.frames import melt, create_small_df
from ebbline.operators.joins import join_lookups
from ebbline.segments.space import VARIABLES, coordinate_columns

# Convergence tolerance for the eigenvector residuals.
EIGEN_TOLERANCE = 1e-11


class PCAResult(NamedTuple):
    """The five principal components, and each client's coordinates on them."""

    axes: DataFrame
    clients: DataFrame


class MCAResult(NamedTuple):
    """The inertia of each axis, and the principal coordinates of the categories and of the clients."""

    axes: DataFrame
    categories: DataFrame
    clients: DataFrame


def fit_pca(points_df: DataFrame) -> PCAResult:
    """Fit PCA on the standardised variables and project each client onto the components."""
    covariances = points_df.agg(
        *(covar_pop(a, b) for a in coordinate_columns() for b in coordinate_columns())
    ).first()
    if covariances[0] is None:
        raise InvalidDataError("There are no clients to analyse.")
    variances, components = _eigenpairs(np.reshape(covariances, (len(VARIABLES), -1)))
    weights_schema = ", ".join(f"w_{name} double" for name in VARIABLES)
    axes_df = create_small_df(
        points_df.sparkSession,
        [
            (*ratios, *weights)
            for ratios, weights in zip(
                _explained_variance_ratios(variances), components.tolist()
            )
        ],
        f"component int, explained_ratio double, cumulative_ratio double, {weights_schema}",
    )
    projections = [
        sum(col * weight for col, weight in zip(coordinate_columns(), weights)).alias(
            f"component_{number}"
        )
        for number, weights in enumerate(components.tolist(), start=1)
    ]
    return PCAResult(axes_df, points_df.select("customer_no", *projections))


def fit_mca(
    clients_df: DataFrame, attributes: Sequence[str], num_axes: int = 3
) -> MCAResult:
    """Fit a multiple correspondence analysis, which places co-occurring categories close together.

    All categories are included, however rare. Null is not treated as a category.
    """
    spark = clients_df.sparkSession
    num_clients = clients_df.count()
    categories = sorted(
        melt(clients_df, attributes)
        .dropna()
        .groupBy("column_name", "value")
        .count()
        .collect()
    )
    if len(categories) < num_axes:
        raise InvalidDataError(
            f"The clients have too few categories for {num_axes} axes."
        )

    encodings: dict[str, list[tuple[str, int]]] = {}
    for index, (attribute, value, _) in enumerate(categories):
        encodings.setdefault(attribute, []).append((value, index))
    lookups = {
        name: create_small_df(spark, rows, f"{name} string, {name}_code int")
        for name, rows in encodings.items()
    }
    encoded_df = join_lookups(clients_df, lookups, "customer_no").withColumns(
        {name: F.col(f"{name}_code") for name in encodings}
    )

    freqs = np.array([count for *_, count in categories]) / num_clients
    sqrt_freqs = np.sqrt(freqs)
    row_indices, col_indices, counts = _count_co_occurrences(
        encoded_df, list(encodings)
    )
    normalised_burt = (
        counts / num_clients / (sqrt_freqs[row_indices] * sqrt_freqs[col_indices])
    )

    def residual_matvec(vector: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_indices, normalised_burt * vector[col_indices])
            - sqrt_freqs * (sqrt_freqs @ vector)
        ) / len(encodings)

    inertias, eigenvectors = _leading_eigenpairs(
        residual_matvec, len(categories), num_axes
    )
    unexplained_inertia = max(np.sum(1 - freqs) / len(encodings) - inertias.sum(), 0)
    standard_coords = eigenvectors / np.sqrt(freqs / len(encodings))

    # A client's coordinate is the mean standard coordinate of their categories, centred on the mean over all clients.
    axis_names = [f"axis_{number}" for number in range(1, num_axes + 1)]
    projections = []
    for name, scores in zip(axis_names, standard_coords):
        score_lookup = array_constant(scores.tolist(), "double")
        score_sum = sum(
            coalesce(get(score_lookup, F.col(attribute)), lit(0.0))
            for attribute in encodings
        )
        projections.append(
            ((score_sum - float(freqs @ scores)) / len(encodings)).alias(name)
        )

    principal_coords = (standard_coords * np.sqrt(inertias[:, None])).T.tolist()
    explained_ratios = _explained_variance_ratios(
        np.append(inertias, unexplained_inertia)
    )
    return MCAResult(
        create_small_df(
            spark,
            [
                (*ratios, inertia)
                for ratios, inertia in zip(explained_ratios, inertias.tolist())
            ],
            "axis int, explained_ratio double, cumulative_ratio double, inertia double",
        ),
        create_small_df(
            spark,
            [
                (*category, *coords)
                for category, coords in zip(categories, principal_coords)
            ],
            "attribute string, value string, clients bigint, "
            + ", ".join(f"{name} double" for name in axis_names),
        ),
        encoded_df.select("customer_no", *projections),
    )


def _count_co_occurrences(
    encoded_df: DataFrame, attributes: list[str]
) -> list[np.ndarray]:
    """Return the Burt table in sparse COO format: row indices, column indices and client counts."""
    pairs = [
        struct(a.alias("a"), b.alias("b"))
        for a, b in product(map(F.col, attributes), repeat=2)
    ]
    profiles_df = encoded_df.groupBy(*attributes).count()
    pair_counts_df = (
        profiles_df.select("count", inline(array(*pairs)))
        .dropna()
        .groupBy("a", "b")
        .sum("count")
    )
    return [
        column.to_numpy()
        for column in pair_counts_df.toArrow()
        .sort_by([("a", "ascending"), ("b", "ascending")])
        .columns
    ]


def _leading_eigenpairs(
    matvec: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenpairs, as in :func:`_eigenpairs`, using only matrix-vector products.

    Each iteration extends the search subspace with the residuals of the current approximations (block Lanczos).
    """
    basis = basis_products = np.zeros((dim, 0))
    next_block = np.random.default_rng(0).normal(size=(dim, k))
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, next_block]))[0][
            :, basis.shape[1] :
        ]
        basis, basis_products = np.hstack([basis, new_vectors]), np.column_stack(
            [basis_products, *map(matvec, new_vectors.T)]
        )
        eigenvalues, coefficients = (
            part[:k] for part in _eigenpairs(basis.T @ basis_products)
        )
        next_block = (
            basis_products @ coefficients.T - basis @ coefficients.T * eigenvalues
        )
        if basis.shape[1] == dim or np.abs(next_block).max() < EIGEN_TOLERANCE:
            return eigenvalues, _normalise_signs(coefficients @ basis.T)


def _eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their unit eigenvectors as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvalues[::-1].clip(min=0), _normalise_signs(eigenvectors.T[::-1])


def _normalise_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip signs so that the largest-magnitude entry of each row is positive."""
    return (
        vectors
        * np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])[
            :, None
        ]
    )


def _explained_variance_ratios(
    variances: np.ndarray,
) -> list[tuple[int, float | None, float | None]]:
    """Return (1-based axis, explained ratio, cumulative ratio) tuples. Ratios are None if the total variance is 0."""
    cumulative = np.cumsum(variances).tolist()
    return [
        (
            (number, variance / cumulative[-1], running_total / cumulative[-1])
            if cumulative[-1]
            else (number, None, None)
        )
        for number, (variance, running_total) in enumerate(
            zip(variances.tolist(), cumulative), start=1
        )
    ]
