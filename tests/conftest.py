"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from ebbline.operators.frames import create_small_df
from ebbline.session import build_local_session
from ebbline.settings import WORKSPACE_KEY
from tests import extracts

TEST_NUM_TREES = 10


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the generated tables sf0.001 and sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        min(os.cpu_count(), 8),
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to the smallest generated dataset, with about 1,000 clients."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a generated dataset with enough clients for model evaluation."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Return the path to an edge-case dataset, skewed so that one customer has a third of the rows."""
    return extracts.write_data_dir(
        tmp_path_factory.mktemp("odd"), **extracts.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return the path to a dataset of empty tables."""
    return extracts.write_data_dir(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(extracts.make_edge_case_tables(), ()),
    )


@pytest.fixture(scope="session")
def noisy_clients(spark):
    """Generate synthetic clients with noisy churn labels and continuous, zero-inflated, constant and binary features."""
    rng, num_clients = np.random.default_rng(3), 4000
    continuous = rng.normal(size=(num_clients, 3))
    flags = rng.random((num_clients, 12)) < 0.3
    features = np.column_stack(
        [
            continuous,
            np.maximum(rng.normal(size=num_clients), 0),
            np.ones(num_clients),
            flags,
        ]
    )
    churn = (
        continuous[:, 0]
        + continuous[:, 1] * features[:, 3]
        + flags[:, -1]
        + rng.normal(scale=1.5, size=num_clients)
        > 0.4
    )
    rows = [
        (f"C{i:04d}", int(churn[i]), i % 5, features[i].tolist())
        for i in range(num_clients)
    ]
    return create_small_df(
        spark, rows, "customer_no string, churn int, fold int, features array<double>"
    )


@pytest.fixture(scope="session")
def published(spark):
    """Return a function that finds the latest job output by name when no workspace is configured."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return lambda name: max(
        checkpoint_dir.glob(f"*/workspace-*/outputs/{name}"), key=os.path.getmtime
    )


@pytest.fixture
def workspace_dir(spark, tmp_path):
    """Configure a temporary workspace and yield its path so that tests can inspect job outputs."""
    workspace_path = tmp_path / "workspace"
    spark.conf.set(WORKSPACE_KEY, str(workspace_path))
    yield workspace_path
    spark.conf.unset(WORKSPACE_KEY)
