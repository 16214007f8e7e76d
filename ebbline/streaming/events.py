"""Streaming transformations for the main extract.

Each stream has a projection of the incoming rows and a merge function that is independent of arrival order.
The merges pre-aggregate each batch before the shuffle, so heavily duplicated rows and very large clients do not
cause skew.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim
from pyspark.sql.types import StructType

from ebbline.functions import parsing
from ebbline.functions.arithmetic import percent
from ebbline.functions.banking import closed_flag
from ebbline.operators.grouping import first_per, last_per_key, aggregate_distinct_rows
from ebbline.preparation.cleaning import is_event
from ebbline.sources.folder import Folder
from ebbline.sources.schemas import FIELDS
from ebbline.streaming.tables import BatchPartitionedTable, MergedTable

CLIENT_FIELDS = (
    "branch",
    "marital_status",
    "nature_client",
    "partyclass",
    "score_kyc",
    "completed_file",
)


def to_landing_rows(rows: DataFrame) -> DataFrame:
    """Select the rows that have an account and initialise ``copies`` to 1."""
    return rows.filter(is_event()).select(
        "row_no", lit(1).cast("long").alias("copies"), *FIELDS
    )


def merge_repeats(landing_df: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the lowest ``row_no`` and summing ``copies``."""
    return aggregate_distinct_rows(
        landing_df, FIELDS, row_no=F.min("row_no"), copies=F.sum("copies")
    )


def to_client_versions(rows: DataFrame) -> DataFrame:
    """Select the client attributes from rows that have both a customer and an account number."""
    review_date = parsing.day(col("last_review_date")).alias("last_review_date")
    return rows.dropna(subset=["customer_no", "account_no"]).select(
        "customer_no", "row_no", review_date, *CLIENT_FIELDS
    )


def merge_clients(versions: DataFrame) -> DataFrame:
    """Keep each customer's last reviewed version. Null dates rank oldest, as a stream has no final median to impute."""
    return last_per_key(
        versions, "customer_no", ["last_review_date", "row_no"], CLIENT_FIELDS
    )


def to_account_versions(rows: DataFrame) -> DataFrame:
    """Select the account's branch and churn flag from each event row."""
    return rows.filter(is_event()).select(
        "account_no",
        "row_no",
        trim("branch").alias("branch"),
        closed_flag().alias("churn"),
    )


def merge_accounts(versions: DataFrame) -> DataFrame:
    """Keep the version with the lowest ``row_no`` for each account."""
    return first_per(versions, "account_no", ["row_no"], ["branch", "churn"])


class BranchMetrics:
    """Account and churn metrics per branch, written as a full snapshot after each :func:`to_account_versions` batch.

    A late-arriving row with a lower ``row_no`` can change an account's branch or status. Each batch therefore updates
    the previous snapshot by subtracting the old counts of the affected buckets and adding their new counts.
    """

    def __init__(self, folder: Folder) -> None:
        accounts_schema = StructType.fromDDL(
            "account_no string, row_no long, branch string, churn int"
        )
        metrics_schema = StructType.fromDDL(
            "branch string, accounts long, churned long, churn_pct double"
        )
        self._accounts = MergedTable(
            folder / "accounts", accounts_schema, ["account_no"], merge_accounts
        )
        self._figures = BatchPartitionedTable(folder / "figures", metrics_schema)

    def apply(self, versions: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently."""
        self._accounts.apply(versions, batch_id, partial(self._recount, batch_id))

    def _recount(self, batch_id: int, before: DataFrame, after: DataFrame) -> None:
        metrics = (
            self._figures.read(range(batch_id)[-1:])
            .drop("churn_pct")
            .union(before.select("branch", lit(-1), -col("churn")))
            .union(after.select("branch", lit(1), "churn"))
            .groupBy("branch")
            .agg(F.sum("accounts").alias("accounts"), F.sum("churned").alias("churned"))
            .filter(col("accounts") > 0)
        )
        self._figures.write(
            metrics.withColumn("churn_pct", percent(col("churned"), col("accounts"))),
            batch_id,
        )

    def latest(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""
        return self._figures.read(self._figures.batches()[-1:])
