"""Build and validate the event-grain fact table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from ebbline.errors import InvalidDataError
from ebbline.functions.banking import (
    account_tenure_days,
    client_tenure_days,
    closed_flag,
)
from ebbline.operators.joins import join_lookups
from ebbline.session import materialise, run_concurrently

logger = logging.getLogger(__name__)

# Maps each foreign key in the fact table to its source column in the cleaned events.
KEY_SOURCE_COLUMNS = {
    "client_key": "customer_no",
    "account_key": "account_no",
    "product_key": "row_no",
    "branch_key": "branch",
    "date_key": "acct_opening_date",
    "closure_key": "closure_reason",
}

# Dimensions used for surrogate key lookups. The events already include product_key.
LOOKUP_DIMENSIONS = (
    "dim_client",
    "dim_account",
    "dim_branch",
    "dim_date",
    "dim_closure",
)


def build_fact(
    events: DataFrame,
    clients: DataFrame,
    dimensions: Mapping[str, DataFrame],
    as_of: date,
) -> DataFrame:
    """Build one fact row per event, with six foreign keys, monetary measures, tenures and account churn.

    Args:
        events: Cleaned events, including ``product_key``.
        clients: Deduplicated clients, used for their account counts.
        dimensions: The ``LOOKUP_DIMENSIONS`` tables, keyed by name.
        as_of: Reference date for tenure calculations.
    """
    client_keys = dimensions["dim_client"].select("customer_no", "client_key")
    # Join the large dimensions first to avoid shuffling the small dimensions' keys.
    key_lookups = {
        "account_no": dimensions["dim_account"].select(
            "account_no", "account_key", closed_flag().alias("churn")
        ),
        "customer_no": materialise(
            client_keys.join(
                clients.select("customer_no", "nb_accounts"), "customer_no"
            )
        ),
        "branch": dimensions["dim_branch"].select("branch", "branch_key"),
        "closure_reason": dimensions["dim_closure"].select(
            "closure_reason", "closure_key"
        ),
        "acct_opening_date": dimensions["dim_date"].select(
            col("full_date").alias("acct_opening_date"), "date_key"
        ),
    }
    return join_lookups(events, key_lookups, "product_key").select(
        *KEY_SOURCE_COLUMNS,
        "acct_balance",
        "salary",
        "amount",
        "fixedrate",
        account_tenure_days(as_of).alias("acct_tenure_days"),
        client_tenure_days(as_of).alias("client_tenure_days"),
        "nb_accounts",
        "churn",
    )


def count_null_source_keys(events: DataFrame) -> DataFrame:
    """Return a single row with the null count of each source column, aliased to its foreign key name."""
    return events.agg(
        *(
            count_if(col(source).isNull()).alias(key)
            for key, source in KEY_SOURCE_COLUMNS.items()
        )
    )


def validate_fact(fact: DataFrame, events: DataFrame, accounts: DataFrame) -> None:
    """Validate the fact table against its source data.

    Log warnings for unmatched key lookups and accounts with conflicting statuses. Raise ``InvalidDataError``
    if an event has an opening date but no date key, since the date dimension should cover every event.
    """
    counts = run_concurrently(
        fact.sparkSession,
        {
            "null_keys": fact.agg(
                *(count_if(col(key).isNull()).alias(key) for key in KEY_SOURCE_COLUMNS)
            ).first,
            "null_sources": count_null_source_keys(events).first,
            "unstable": accounts.filter("unstable").count,
        },
    )
    if counts["unstable"]:
        logger.warning(
            "%d accounts have events that differ in status; the first one counts.",
            counts["unstable"],
        )
    unmatched_counts = {
        key: counts["null_keys"][key] - counts["null_sources"][key]
        for key in KEY_SOURCE_COLUMNS
    }
    for key, row_count in unmatched_counts.items():
        if row_count:
            logger.warning(
                "%d fact rows have no %s although they have a %s.",
                row_count,
                key,
                KEY_SOURCE_COLUMNS[key],
            )
    if unmatched_counts["date_key"]:
        raise InvalidDataError(
            "Null date keys and null opening dates differ in number."
        )
