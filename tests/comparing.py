"""Helpers for comparing Spark job results with DuckDB or plain Python reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ebbline.crosscheck import load_query
from ebbline.sources.schemas import INPUT_TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, with timestamps as naive UTC datetimes."""
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in df.toArrow().to_pylist()
    ]


def to_indexed_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert the DataFrame to pandas, indexed and sorted by its first column, which must be unique."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(df.columns[0], verify_integrity=True)
        .sort_index()
    )


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run a bundled SQL query in DuckDB and return the result, indexed and sorted by its first column."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(load_query(name)).df()
    return result.set_index(result.columns[0]).sort_index()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(collect_rows(df), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:3]} ... {expected[:3]} ..."
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def pairwise_distances(
    queries: np.ndarray, points: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    """Compute the distance from every query to every point by brute force."""
    norm_order = {"euclidean": 2, "manhattan": 1}[metric]
    return np.array(
        [np.linalg.norm(points - query, norm_order, axis=1) for query in queries]
    )


def compute_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0])) + 1)
        / 2
    )
