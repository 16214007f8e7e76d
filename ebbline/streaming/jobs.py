"""Jobs that run a streaming query and return its output table.

Each job processes the available input and stops, or keeps running if ``every`` sets a trigger interval. The
next run in the same workspace resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.plans import learning
from ebbline.plans.workspace import Workspace
from ebbline.session import WIDE_ROW_OPTIONS, bounded_task_options, default_options
from ebbline.sources.schemas import FIELDS
from ebbline.streaming import events, requests
from ebbline.streaming.tables import BatchPartitionedTable, upsert_stream, run_stream

RESPONSE_SCHEMA = "request_id long, requested_at timestamp, valid boolean, probability double, at_risk boolean"


def stream_ingest_events(
    spark: SparkSession, data_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest the extract incrementally, dropping rows without an account and deduplicating across batches."""
    workspace = Workspace(spark, data_dir)
    landing_df = events.to_landing_rows(workspace.inputs.stream("account_events"))
    row_count = workspace.inputs.table("account_events").count()
    with default_options(
        spark, WIDE_ROW_OPTIONS | bounded_task_options(spark, row_count)
    ):
        return upsert_stream(
            landing_df,
            FIELDS,
            events.merge_repeats,
            workspace.outputs / "landed_events",
            every,
        )


def stream_client_upsert(
    spark: SparkSession, data_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert incoming rows into the client table, keeping each customer's most recently reviewed version."""
    workspace = Workspace(spark, data_dir)
    versions = events.to_client_versions(workspace.inputs.stream("account_events"))
    return upsert_stream(
        versions,
        ["customer_no"],
        events.merge_clients,
        workspace.outputs / "current_clients",
        every,
    )


def stream_branch_churn(
    spark: SparkSession, data_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the account count and account-level churn of each branch."""
    workspace = Workspace(spark, data_dir)
    folder = workspace.outputs / "branch_churn"
    metrics = events.BranchMetrics(folder)
    run_stream(
        events.to_account_versions(workspace.inputs.stream("account_events")),
        metrics.apply,
        folder,
        every,
    )
    return metrics.latest()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming form request exactly once, using a saved model loaded before the stream starts."""
    workspace = Workspace(spark, data_dir)
    request_stream = requests.deduplicate_requests(
        workspace.inputs.stream("scoring_requests")
    )
    model = learning.load_or_train_model(workspace, model_dir)
    folder = workspace.outputs / "request_answers"
    responses = BatchPartitionedTable(
        folder / "table", StructType.fromDDL(RESPONSE_SCHEMA)
    )
    run_stream(
        request_stream,
        lambda df, batch_id: responses.write(model.answer(df), batch_id),
        folder,
        every,
    )
    return responses.read(responses.batches())


def stream_request_monitor(
    spark: SparkSession, data_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain hourly scoring request metrics. Late requests update their event-time window."""
    workspace = Workspace(spark, data_dir)
    activity = requests.aggregate_hourly_activity(
        requests.deduplicate_requests(workspace.inputs.stream("scoring_requests"))
    )
    return upsert_stream(
        activity,
        ["hour_start"],
        requests.merge_hours,
        workspace.outputs / "request_monitor",
        every,
    )
