"""Tests that streaming results match batch results regardless of micro-batch boundaries, failures and replays."""

import pytest
from pyspark.errors import StreamingQueryException

from ebbline.crosscheck import load_query
from ebbline.sources.folder import Folder
from ebbline.streaming import jobs, tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.extracts import (
    make_event,
    make_edge_case_events,
    make_edge_case_requests,
    write_table,
)

SOURCE_TABLE_BY_JOB = {
    jobs.stream_ingest_events: "account_events",
    jobs.stream_client_upsert: "account_events",
    jobs.stream_branch_churn: "account_events",
    jobs.stream_request_monitor: "scoring_requests",
}


def run_batches_with_failure(
    run_job,
    table_name,
    data_dir,
    monkeypatch,
    fail_after=(tables.MergedTable, "publish"),
):
    """Write the source table in four batches, yielding the job's result after each.

    The first attempt at the third batch fails after the sink write but before the checkpoint commit.
    """
    rows = (
        make_edge_case_events()
        if table_name == "account_events"
        else make_edge_case_requests()
    )
    original_write = getattr(*fail_after)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("Made-up power cut")

    for batch_id in range(4):
        write_table(
            data_dir / f"{table_name}.parquet" / f"part{batch_id}.parquet",
            table_name,
            rows[batch_id::4],
        )
        if batch_id == 2:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Made-up power cut"
            ):
                patch.setattr(*fail_after, write_then_fail)
                run_job()
        yield run_job()


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, workspace_dir, monkeypatch, job
):
    data_dir = tmp_path / "data"
    for result_df in run_batches_with_failure(
        lambda: job(spark, str(data_dir)),
        SOURCE_TABLE_BY_JOB[job],
        data_dir,
        monkeypatch,
    ):
        assert_matches_sql(result_df, load_query(job.__name__), str(data_dir))
        for table_dir in workspace_dir.glob("outputs/*/table"):
            assert_same_rows(
                collect_rows(spark.read.parquet(str(table_dir)).drop("bucket")),
                collect_rows(result_df),
            )
    assert len(list(workspace_dir.glob("outputs/*/checkpoint/commits/[0-9]"))) == 4


def test_batch_reads_and_rewrites_only_affected_buckets(spark, tmp_path, workspace_dir):
    extract_dir = tmp_path / "data" / "account_events.parquet"
    write_table(
        extract_dir / "first.parquet",
        "account_events",
        [make_event(n, account_no=f"A{n}") for n in range(1, 101)],
    )
    jobs.stream_branch_churn(spark, str(extract_dir.parent))

    accounts_dir = workspace_dir / "outputs" / "branch_churn" / "accounts" / "table"
    affected_bucket = (
        spark.read.parquet(str(accounts_dir)).filter("account_no = 'A7'").first().bucket
    )
    unaffected_files = [
        file
        for file in accounts_dir.glob("*/*.parquet")
        if file.parent.name != f"bucket={affected_bucket}"
    ]
    for file in unaffected_files:
        file.write_text("Made unreadable for the test")
    write_table(
        extract_dir / "late.parquet",
        "account_events",
        [make_event(0, account_no="A7", account_status="Closed")],
    )
    assert collect_rows(jobs.stream_branch_churn(spark, str(extract_dir.parent))) == [
        ("BR01", 100, 1, 1.0)
    ]
    assert len(unaffected_files) > 4 and all(file.exists() for file in unaffected_files)


def test_replay_completes_batch_interrupted_before_publish(
    spark, tmp_path, monkeypatch
):
    batch_df = spark.range(20).selectExpr("id", "1L AS n")
    table = tables.MergedTable(
        Folder(spark, str(tmp_path)),
        batch_df.schema,
        ["id"],
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
    )
    assert table.current().isEmpty()
    table.apply(batch_df, 0)
    with monkeypatch.context() as patch:
        patch.setattr(tables.MergedTable, "publish", lambda _: None)
        table.apply(batch_df.filter("id < 5"), 1)
    table.apply(batch_df.filter("id < 5"), 1)
    table.apply(batch_df.filter("false"), 2)
    assert_same_rows(
        collect_rows(table.current()), [(key, 1 + (key < 5)) for key in range(20)]
    )
