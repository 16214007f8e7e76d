"""Deduplicate events into one canonical record per account and per client.

The dimensions, fact table and reporting table all derive from these records, which keeps account churn
and client segments consistent across them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, every

from ebbline.functions.arithmetic import has_multiple_values
from ebbline.functions.banking import client_age, closed_flag
from ebbline.operators.grouping import first_per, last_per_key, filter_candidate_groups
from ebbline.operators.joins import join_lookups
from ebbline.vocabulary import ACTIVE, CLOSED

ACCOUNT_COLUMNS = (
    "customer_no",
    "account_status",
    "account_category",
    "account_type_desc",
    "currency",
    "acct_opening_date",
    "acct_close_date",
    "next__review_date",
)

CLIENT_ATTRIBUTES = (
    "marital_status",
    "nationality",
    "residence",
    "nature_client",
    "partyclass",
    "lob",
    "industry",
    "score_kyc",
    "completed_file",
)


def resolve_accounts(events: DataFrame) -> DataFrame:
    """Keep each account's first event, add ``churn``, and flag it ``unstable`` if later events differ in status."""
    accounts = first_per(
        events,
        "account_no",
        ["row_no"],
        ACCOUNT_COLUMNS,
        unstable=has_multiple_values(col("account_status")),
    )
    return accounts.withColumn("churn", closed_flag())


def unstable_accounts(events: DataFrame) -> DataFrame:
    """Return accounts with conflicting statuses, along with the ``first_status``, which takes precedence.

    Accounts that are always active or always closed are filtered out first, which requires no sort.
    """
    status = col("account_status")
    may_conflict = ~every(status.eqNullSafe(ACTIVE)) & ~every(status.eqNullSafe(CLOSED))
    candidate_events = filter_candidate_groups(events, ["account_no"], may_conflict)
    return filter_unstable_accounts(
        first_per(
            candidate_events,
            "account_no",
            ["row_no"],
            ["account_status"],
            unstable=has_multiple_values(status),
        )
    )


def filter_unstable_accounts(accounts: DataFrame) -> DataFrame:
    """Return ``account_no`` and ``first_status`` for deduplicated accounts flagged as ``unstable``."""
    return accounts.filter("unstable").select(
        "account_no", col("account_status").alias("first_status")
    )


def with_account_churn(events: DataFrame, unstable: DataFrame) -> DataFrame:
    """Set each event's status to its account's canonical status and add ``churn``.

    Only unstable accounts need a lookup. There are few of them, so the join rarely requires a shuffle.
    """
    return (
        join_lookups(events, {"account_no": unstable}, "row_no")
        .withColumn("account_status", coalesce("first_status", "account_status"))
        .withColumn("churn", closed_flag())
        .drop("first_status")
    )


def resolve_clients(events: DataFrame, as_of: date) -> DataFrame:
    """Keep each client's most recently reviewed event and add their age and account count.

    Accounts are counted separately, on two narrow columns, so that the attributes are shuffled only once.
    """
    client_events = events.dropna(subset=["customer_no"])
    attributes = ["date_of_birth", "cust_opening_date", *CLIENT_ATTRIBUTES]
    clients = last_per_key(
        client_events, "customer_no", ["last_review_date", "row_no"], attributes
    )
    account_counts = client_events.groupBy("customer_no").agg(
        count_distinct("account_no").alias("nb_accounts")
    )
    return clients.join(account_counts.hint("merge"), "customer_no").withColumn(
        "age", client_age(as_of)
    )


def build_account_churn_labels(events: DataFrame) -> DataFrame:
    """Return each account's churn label, event count and distinct status count."""
    accounts = first_per(
        events,
        "account_no",
        ["row_no"],
        ["customer_no", "account_status"],
        events=count("*"),
        statuses=count_distinct("account_status"),
    )
    return accounts.select(
        "account_no",
        "customer_no",
        "account_status",
        closed_flag().alias("churn"),
        "events",
        "statuses",
        (col("statuses") > 1).alias("unstable"),
    )
