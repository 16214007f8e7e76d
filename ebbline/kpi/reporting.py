"""The wide (denormalised) event table and shared measures used by the KPIs.

The client, account and product dimensions have nearly as many rows as the fact table, so joins dominate the
cost of a KPI. The wide table runs those joins once per extract. Each KPI then scans and aggregates only the
columns it needs, and filters on the table apply consistently to all KPIs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ebbline.functions.arithmetic import percent
from ebbline.functions.banking import (
    account_tenure_days,
    calendar_years_since,
    client_tenure_days,
)
from ebbline.operators.frames import alias_columns
from ebbline.operators.joins import join_lookups
from ebbline.warehouse.entities import with_account_churn

DAYS_PER_YEAR = 365

# Wide table columns that do not depend on the client table or on computed statistics.
LABELLED_COLUMNS = (
    "row_no",
    "customer_no",
    "account_no",
    "branch",
    "closure_reason",
    "product_line",
    "product_group",
    "acct_opening_date",
    "acct_balance",
    "acct_tenure_days",
    "account_status",
    "churn",
)

CLIENT_COLUMNS = (
    "age",
    "marital_status",
    "partyclass",
    "lob",
    "industry",
    "score_kyc",
    "completed_file",
    "nb_accounts",
)


def label(events: DataFrame, unstable_accounts: DataFrame, as_of: date) -> DataFrame:
    """Add the account-level status and churn flag, and the event-level account tenure, to each event."""
    return with_account_churn(events, unstable_accounts).withColumn(
        "acct_tenure_days", account_tenure_days(as_of)
    )


def enrich_events(
    events: DataFrame, unstable_accounts: DataFrame, clients: DataFrame, as_of: date
) -> DataFrame:
    """Return labelled events enriched with salary, client tenure and client attributes."""
    labelled_events = label(events, unstable_accounts, as_of).select(
        *LABELLED_COLUMNS,
        "salary",
        client_tenure_days(as_of).alias("client_tenure_days"),
        calendar_years_since("cust_opening_date", as_of).alias("client_calendar_years"),
    )
    return join_lookups(
        labelled_events,
        {"customer_no": clients.select("customer_no", *CLIENT_COLUMNS)},
        "row_no",
    )


def is_churned() -> Column:
    """Return a predicate that is true when the ``churn`` flag is set."""
    return col("churn") == 1


def churn_percent() -> Column:
    """Return an aggregate expression for the percentage of churned rows."""
    return percent(count_if(is_churned()), count("*"))


def aggregate_churn(
    events: DataFrame, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``events``, ``churned``, ``churn_pct`` and any additional measures."""
    return events.groupBy(*keys).agg(
        count("*").alias("events"),
        count_if(is_churned()).alias("churned"),
        churn_percent().alias("churn_pct"),
        *alias_columns(measures),
    )


def aggregate_client_churn(events: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate churn and any additional measures per client. A client is churned if all their accounts are."""
    grouped = events.dropna(subset=["customer_no"]).groupBy("customer_no")
    return grouped.agg(F.min("churn").alias("churn"), *alias_columns(measures))
