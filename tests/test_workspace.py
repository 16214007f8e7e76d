"""Tests for workspace table caching, cache invalidation and scratch data locations."""

import json
import logging
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ebbline import session
from ebbline.errors import ConfigurationError
from ebbline.models.training import FEATURES_COL
from ebbline.plans import learning, tables
from ebbline.plans.workspace import Workspace
from ebbline.settings import AS_OF_KEY
from ebbline.streaming.jobs import stream_ingest_events
from tests.extracts import make_event, write_data_dir, write_table


def test_cached_table_is_reused_until_extract_or_setting_changes(
    spark, tmp_path, workspace_dir
):
    extract_dir = tmp_path / "data" / "account_events.parquet"
    build_calls = []

    def load_and_count_builds():
        def build():
            build_calls.append(None)
            return spark.range(len(build_calls))

        return Workspace(spark, str(extract_dir.parent)).table("table", build).count()

    write_table(extract_dir / "monday.parquet", "account_events", [make_event(1)])
    assert [load_and_count_builds(), load_and_count_builds()] == [1, 1]
    write_table(extract_dir / "tuesday.parquet", "account_events", [make_event(2)])
    assert [load_and_count_builds(), load_and_count_builds()] == [2, 2]
    write_data_dir(extract_dir.parent, currency_codes=[("QDN", "Crown")])
    assert load_and_count_builds() == 2
    with session.default_options(spark, {AS_OF_KEY: "2030-01-01"}):
        assert load_and_count_builds() == 3


def test_stream_resumes_and_warns_without_configured_workspace(
    spark, tmp_path, published, caplog
):
    for row_no in (1, 2):
        write_table(
            tmp_path / "account_events.parquet" / f"{row_no}.parquet",
            "account_events",
            [make_event(row_no)],
        )
        assert stream_ingest_events(spark, str(tmp_path)).first().copies == row_no
    assert len(list(published("landed_events").glob("checkpoint/commits/[0-9]"))) == 2
    assert "will last only for this application" in caplog.text


def test_cached_value_is_rebuilt_after_interrupted_refresh(
    spark, odd_data, workspace_dir
):
    def raise_interrupt():
        raise KeyboardInterrupt

    workspace = Workspace(spark, odd_data)
    assert workspace.value("answer", lambda: "old") == "old"
    with pytest.raises(KeyboardInterrupt):
        workspace.value("answer", raise_interrupt, refresh=True)
    assert workspace.value("answer", lambda: "new") == "new"


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark, odd_data):
    checkpoint_dir = Path(spark.conf.get(session.CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = session.materialise(spark.range(10))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 10
    )
    assert Path(urlparse(Workspace(spark, odd_data).root.path).path).is_relative_to(
        checkpoint_dir
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    fake_spark.sparkContext.setCheckpointDir = pytest.fail
    with pytest.raises(ConfigurationError, match=session.CHECKPOINT_DIR_KEY):
        session.get_checkpoint_dir(fake_spark)


def test_default_options_do_not_override_user_config(spark):
    with session.default_options(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.ebbline.seed": "7"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("spark.ebbline.seed"),
        ) == ("3", "7")
    assert spark.conf.get("spark.ebbline.seed", None) is None


def test_training_vectors_match_model_matrix_without_persisting_encoded_clients(
    spark, odd_data, workspace_dir
):
    workspace = Workspace(spark, odd_data)
    original_rows = (
        learning.get_balanced_training_set(workspace)
        .rows.filter("copy_no = 0")
        .select("customer_no", FEATURES_COL)
        .collect()
    )
    assert learning.get_scaling_stats(workspace).means and not workspace.is_current(
        "encoded_clients"
    )
    train_matrix_df = (
        learning.get_model_matrix(workspace)
        .filter("split = 'train'")
        .select("customer_no", "features")
    )
    assert {customer_no: list(vector) for customer_no, vector in original_rows} == dict(
        train_matrix_df.collect()
    )
