"""Tests that partition counts scale with the extract size to bound the rows per task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from ebbline import session
from ebbline.features import jobs as feature_jobs
from ebbline.kpi import dashboard
from ebbline.kpi import jobs as kpi_jobs
from ebbline.operators.grouping import aggregate_distinct_rows
from ebbline.plans import tables
from ebbline.plans.workspace import Workspace
from ebbline.preparation import cleaning
from ebbline.profiling import columns
from ebbline.profiling.jobs import duplicate_report
from ebbline.streaming import events
from ebbline.streaming.jobs import stream_ingest_events
from ebbline.warehouse import build
from ebbline.warehouse import jobs as warehouse_jobs
from ebbline.warehouse.jobs import fact_account_event, reload_warehouse
from tests.extracts import make_event, write_data_dir

SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def twelve_tasks(tmp_path, monkeypatch):
    """Return a data directory with exactly enough rows to fill twelve tasks."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    return write_data_dir(
        tmp_path / "data",
        account_events=[make_event(n, account_no=f"A{n}") for n in range(1, 61)],
    )


@pytest.fixture
def tasks_during(spark, monkeypatch):
    """Return a helper that spies on a function, recording the scan and shuffle partition settings at each call."""

    def install_spy(target, name):
        partition_counts = []
        original = getattr(target, name)

        def spy(*args):
            partition_counts.append(
                [
                    spark.conf.get(key, None)
                    for key in (SCAN_PARTITIONS_CONF, SHUFFLE_PARTITIONS_CONF)
                ]
            )
            return original(*args)

        monkeypatch.setattr(target, name, spy)
        return partition_counts

    return install_spy


def test_deduplication_partitions_scale_with_input_size(
    spark, twelve_tasks, tasks_during
):
    partition_counts = tasks_during(cleaning, "distinct_typed_rows")
    assert tables.get_typed_rows(Workspace(spark, twelve_tasks)).count() == 60
    assert (
        partition_counts == [["12", "12"]]
        and spark.conf.get(SCAN_PARTITIONS_CONF, None) is None
    )


def test_default_option_stays_set_until_last_context_exits(spark):
    first_context = session.default_options(spark, {SCAN_PARTITIONS_CONF: "20"})
    first_context.__enter__()
    with session.default_options(spark, {SCAN_PARTITIONS_CONF: "20"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SCAN_PARTITIONS_CONF, None) == "20"
    assert spark.conf.get(SCAN_PARTITIONS_CONF, None) is None


def test_rows_serialised_to_one_string_round_trip_losslessly(spark):
    # Synthetic data: control characters and invalid UTF-8 alongside empty and ordinary values.
    values_expr = "array(null, '', ' ', 'é', string(x'1e'), string(x'1f'), string(x'1f1f'), string(x'ff'), string(x'fe'))"
    df = (
        spark.range(2)
        .selectExpr(f"explode({values_expr}) a")
        .selectExpr("a", f"explode({values_expr}) b")
    )
    result = (
        aggregate_distinct_rows(df, ["a", "b"], count=count("*"))
        .selectExpr("hex(a)", "hex(b)", "count")
        .collect()
    )
    assert len(result) == 81 and set(result) == set(
        df.groupBy(F.hex("a"), F.hex("b")).count().collect()
    )


def test_duplicate_report_partitions_scale_with_input_size(
    spark, twelve_tasks, tasks_during
):
    partition_counts = tasks_during(columns, "repeats")
    assert duplicate_report(
        spark, twelve_tasks
    ).first().row_count == 60 and partition_counts == [["12", "12"]]


@pytest.mark.parametrize(
    "job", [reload_warehouse, fact_account_event], ids=lambda job: job.__name__
)
def test_fact_build_partitions_scale_with_input_size(
    spark, twelve_tasks, tasks_during, job
):
    partition_counts = tasks_during(build, "build_fact")
    assert job(spark, twelve_tasks).count() == 60 and partition_counts == [["12", "12"]]


def test_first_micro_batch_is_merged_once_and_determines_bucket_count(
    spark, twelve_tasks, tasks_during, workspace_dir, monkeypatch
):
    monkeypatch.setattr("ebbline.streaming.tables.ROWS_PER_TASK", 5)
    partition_counts = tasks_during(events, "merge_repeats")
    assert stream_ingest_events(
        spark, twelve_tasks
    ).count() == 60 and partition_counts == [["12", "12"]]
    assert (
        8 < len(list(workspace_dir.glob("outputs/landed_events/table/bucket=*"))) <= 12
    )


def test_client_labelling_partitions_scale_with_input_size(
    spark, twelve_tasks, tasks_during
):
    partition_counts = tasks_during(feature_jobs, "materialise")
    assert feature_jobs.stratified_sample(
        spark, twelve_tasks
    ).count() == 1 and partition_counts == [["12", "12"]]


def test_balance_quantile_partitions_scale_with_input_size(
    spark, twelve_tasks, tasks_during
):
    partition_counts = tasks_during(dashboard, "exact_quantiles")
    assert kpi_jobs.dashboard_filtered_panels(
        spark, twelve_tasks, (), (), ()
    ).count() and partition_counts == [["12", "12"]]


def test_risk_exposure_partitions_scale_with_input_size(
    spark, twelve_tasks, tasks_during
):
    partition_counts = tasks_during(kpi_jobs, "materialise")
    assert kpi_jobs.risk_category_exposure(
        spark, twelve_tasks
    ).first().events == 60 and partition_counts == [["12", "12"]]


def test_account_labelling_partitions_scale_with_input_size(
    spark, twelve_tasks, tasks_during
):
    partition_counts = tasks_during(warehouse_jobs, "materialise")
    assert warehouse_jobs.account_churn_labels(
        spark, twelve_tasks
    ).count() == 60 and partition_counts == [["12", "12"]]


def test_compressible_shuffle_data_is_not_coalesced_into_oversized_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100_000)
    df = spark.range(3_000_000).select(xxhash64("id").alias("key"))
    with session.default_options(
        spark, session.bounded_task_options(spark, df.count())
    ):
        partition_sizes = df.distinct().groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 2.1 * session.ROWS_PER_TASK
