"""Tests for the shuffle volume and storage footprint of the jobs."""

import re

import numpy as np
import pyarrow.parquet as pq

from ebbline.features import clients
from ebbline.models import support_vectors
from ebbline.operators.ranking import with_row_number
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.preparation import cleaning
from ebbline.segments import kmeans
from ebbline.session import materialise
from ebbline.settings import Settings
from ebbline.sources.folder import Folder
from ebbline.warehouse.fact import build_fact
from tests.extracts import make_event, write_data_dir


def test_cleaned_rows_are_sorted_by_product_within_partitions(spark, tmp_path):
    rows = [
        make_event(n, account_no=f"A{n}", product=f"P{n % 7}") for n in range(1, 141)
    ]
    raw_df = spark.read.parquet(
        f"{write_data_dir(tmp_path, account_events=rows)}/account_events.parquet"
    )
    partitions = (
        cleaning.distinct_typed_rows(raw_df, Settings())
        .select("product")
        .rdd.glom()
        .collect()
    )
    assert sum(map(len, partitions)) == 140 and all(
        partition == sorted(partition) for partition in partitions
    )


def test_unused_event_columns_are_pruned_before_fact_build(spark, odd_data):
    workspace = Workspace(spark, odd_data)
    builder = tables.get_star_builder(workspace)
    star = tables.get_star_schema(workspace)
    assert not {"last_review_date", "next__review_date", "account_status"} & set(
        builder._keyed_events.columns
    )
    fact_df = build_fact(
        builder._keyed_events.drop("row_no"),
        builder.clients,
        star.tables,
        workspace.settings.as_of,
    )
    assert set(fact_df.collect()) == set(star.fact.collect())


def test_tables_are_written_with_zstd_compression(spark, tmp_path):
    Folder(spark, str(tmp_path)).write_table("numbers", spark.range(100).coalesce(1))
    (file,) = tmp_path.glob("numbers/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_client_aggregates_are_shuffled_once(spark, odd_data, monkeypatch, capsys):
    workspace = Workspace(spark, odd_data)
    monkeypatch.setattr(
        clients, "materialise", lambda df: df.explain("formatted") or materialise(df)
    )
    sources = tables.clean_events, tables.unstable_accounts, tables.clients
    features_df = clients.build_from_events(*(source(workspace) for source in sources))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("sum#" in columns for columns in shuffle_inputs) == 1
    features_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_svm_blocks_bit_pack_indicators_losslessly():
    rng = np.random.default_rng(5)
    indicators = np.where(rng.random((1001, 30)) < 0.2, 1.9, -0.4)
    features = np.column_stack(
        [rng.normal(size=(1001, 2)), indicators, np.zeros(1001), np.arange(1001) % 3]
    )
    labels = rng.integers(2, size=1001)
    block = support_vectors._pack_block(labels, features)
    assert len(block["flags"]) + len(block["numbers"]) < features.nbytes / 9
    expected = np.insert(features, 0, 1, axis=1) * (2 * labels[:, None] - 1)
    np.testing.assert_array_equal(
        support_vectors._unpack_signed_matrix(**block), expected
    )
    single_row_block = support_vectors._pack_block(labels[:1], features[:1])
    np.testing.assert_array_equal(
        support_vectors._unpack_signed_matrix(**single_row_block), expected[:1]
    )


def test_distinct_point_count_scans_all_rows_only_if_first_rows_are_insufficient(spark):
    range_df = spark.range(0, 50_000, 1, 1)
    distinct_points_df = range_df.selectExpr(
        "array(if(id < 40000, double(id), raise_error('read too far'))) point"
    )
    assert kmeans._count_distinct_points(distinct_points_df, 4) == 4
    assert (
        kmeans._count_distinct_points(
            range_df.selectExpr("array(double(id div 20000)) point"), 4
        )
        == 3
    )


def test_account_dimension_does_not_shuffle_customer_no(spark, odd_data, capsys):
    tables.get_star_builder(Workspace(spark, odd_data)).dimension(
        "dim_account"
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "customer_no" in columns for columns in shuffle_inputs
    )
