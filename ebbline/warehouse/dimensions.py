"""Build the six dimension tables and two denormalised variants for reporting.

Surrogate keys are assigned sequentially from 1 in a deterministic order, so the same extract always
produces the same keys.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    greatest,
    least,
    lit,
    month,
    quarter,
    trim,
    year,
)

from ebbline import vocabulary as words
from ebbline.errors import InvalidDataError
from ebbline.functions.arithmetic import flag
from ebbline.functions.banking import (
    account_tenure_days,
    calendar_years_since,
    client_age,
)
from ebbline.functions.labels import bucketise, format_id, ordinal_encode, recode
from ebbline.operators.grouping import first_per
from ebbline.operators.joins import join_lookups
from ebbline.operators.ranking import with_row_number, with_surrogate_key
from ebbline.session import materialise
from ebbline.sources.schemas import DATE_FIELDS, LEGACY_DATE_FIELDS
from ebbline.warehouse import codes
from ebbline.warehouse.entities import CLIENT_ATTRIBUTES

logger = logging.getLogger(__name__)

# Labels for the two placeholder closure reasons added during cleaning.
PLACEHOLDER_CLOSURE_LABELS = {
    words.NOT_CLOSED: "Compte actif (pas de clôture)",
    words.UNKNOWN_REASON: "Clôturé, motif non documenté dans le système source",
}

# Age groups for the reporting client dimension, keyed by inclusive upper bound. Age 0 maps to null.
AGE_GROUP_BY_UPPER_BOUND = {
    0: None,
    18: "<18",
    30: "18-30",
    40: "31-40",
    50: "41-50",
    60: "51-60",
    100: "60+",
}

MAX_EXAMPLES_IN_MESSAGES = 20


def build_client_dimension(clients: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Build the client dimension: one row per deduplicated client, with the industry label."""
    keyed_clients = with_surrogate_key(
        clients, ["last_review_date", "row_no"], "client_key", "CLI_"
    )
    return join_lookups(
        keyed_clients,
        {"industry": codes.get_industry_labels(industry_codes)},
        "customer_no",
    ).select(
        "client_key",
        "customer_no",
        "date_of_birth",
        "age",
        *CLIENT_ATTRIBUTES,
        "cust_opening_date",
        "last_review_date",
        "industry_label",
    )


def build_account_dimension(
    accounts: DataFrame,
    clients: DataFrame,
    category_codes: DataFrame,
    currency_codes: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the account dimension: one row per account, with tenure, the owner's account count and labels."""
    account_counts = clients.select(
        "customer_no", col("nb_accounts").alias("nb_accounts_per_client")
    )
    label_lookups = {
        "account_category": codes.get_category_labels(category_codes),
        "currency": codes.get_currency_labels(currency_codes),
    }
    # Drop customer_no before adding the surrogate key so that neither column is shuffled twice.
    enriched_accounts = materialise(
        join_lookups(accounts, {"customer_no": account_counts}, "row_no").drop(
            "customer_no", "unstable", "churn"
        )
    )
    keyed_accounts = with_surrogate_key(
        enriched_accounts, ["row_no"], "account_key", "ACC_"
    )
    return join_lookups(keyed_accounts, label_lookups, "account_no").select(
        "account_key",
        "account_no",
        "account_status",
        "account_category",
        "account_type_desc",
        "currency",
        "acct_opening_date",
        "acct_close_date",
        account_tenure_days(as_of).alias("acct_tenure_days"),
        "nb_accounts_per_client",
        "next__review_date",
        "category_label",
        "currency_label",
    )


def build_branch_dimension(events: DataFrame) -> DataFrame:
    """Build the branch dimension from each branch's first event. ``region`` is null because the source lacks it."""
    branches = first_per(
        events.dropna(subset=["branch"]), "branch", ["row_no"], ["lob", "partyclass"]
    )
    return with_surrogate_key(
        materialise(branches), ["row_no"], "branch_key", "BRA_"
    ).select(
        "branch_key",
        "branch",
        col("branch").alias("branch_label"),
        lit(None).cast("string").alias("region"),
        trim("lob").alias("lob"),
        trim("partyclass").alias("partyclass"),
    )


def with_product_key(events: DataFrame) -> DataFrame:
    """Add a unique ``product_key`` to each event, since amounts and terms vary by contract."""
    return with_surrogate_key(events, ["row_no"], "product_key", "PROD_")


def build_product_dimension(keyed_events: DataFrame) -> DataFrame:
    """Build the product dimension: one row per contract, with the churn risk level of its product line."""
    return keyed_events.select(
        "product_key",
        "product_group",
        "product_line",
        "product",
        "accountnature",
        "fixedrate",
        "startdate",
        "maturitydate",
        "product_status",
        "amount",
        ordinal_encode(col("product_line"), words.PRODUCT_LINES).alias(
            "product_line_risk"
        ),
    )


def build_closure_dimension(
    events: DataFrame, closure_sheet: DataFrame, bank_name: str
) -> DataFrame:
    """Build the closure dimension: one row per distinct closure reason in the events."""
    reason = col("closure_reason")
    distinct_reasons = materialise(
        events.filter(reason.isNotNull())
        .groupBy(reason)
        .agg(F.min("row_no").alias("row_no"))
    )
    keyed_reasons = with_surrogate_key(
        distinct_reasons, ["row_no"], "closure_key", "CLO_"
    )
    return with_closure_class(keyed_reasons, closure_sheet, bank_name).select(
        "closure_key",
        "closure_reason",
        "closure_label",
        "is_voluntary",
        lit(words.UNKNOWN).alias("closure_category"),
        recode(reason, {words.NOT_CLOSED: words.NOT_APPLICABLE}, words.UNKNOWN).alias(
            "churn_type"
        ),
    )


def with_closure_class(
    reasons: DataFrame, closure_sheet: DataFrame, bank_name: str
) -> DataFrame:
    """Add ``closure_label`` and ``is_voluntary``. Reasons missing from the sheet use their code as the label."""
    descriptions = codes.decode_closure_sheet(closure_sheet, bank_name).select(
        col("closure_code").alias("closure_reason"), "description"
    )
    require_unique(
        descriptions.join(reasons, "closure_reason", "semi"),
        "closure_reason",
        "The closure sheet",
    )

    reason = col("closure_reason")
    label = coalesce("description", reason)
    closure_columns = {
        "closure_label": recode(reason, PLACEHOLDER_CLOSURE_LABELS, label),
        "is_voluntary": recode(
            reason, {words.NOT_CLOSED: False}, codes.is_voluntary(label)
        ),
    }
    return (
        reasons.join(descriptions, "closure_reason", "left")
        .withColumns(closure_columns)
        .drop("description")
    )


def build_date_dimension(events: DataFrame, as_of: date) -> DataFrame:
    """Build the date dimension: one row per day in the events' date range, extended to ``as_of`` if that is later."""
    date_columns = ["date_of_birth", *DATE_FIELDS, *LEGACY_DATE_FIELDS]
    min_date, max_date = events.agg(
        F.min(least(*date_columns)), F.max(greatest(*date_columns))
    ).first()
    num_days = (max(max_date, as_of) - min_date).days + 1 if min_date else 0
    full_date = date_add(lit(min_date or as_of), col("id").cast("int"))
    return events.sparkSession.range(num_days).select(
        format_id("DATE_", col("id") + 1, digits=len(str(num_days))).alias("date_key"),
        full_date.alias("full_date"),
        year(full_date).alias("year"),
        quarter(full_date).alias("quarter"),
        month(full_date).alias("month"),
    )


def build_client_bands(events: DataFrame, as_of: date) -> DataFrame:
    """Derive reporting bands and ordinal levels from each client's first event."""
    clients = first_per(
        events.dropna(subset=["customer_no"]),
        "customer_no",
        ["row_no"],
        [
            "branch",
            "partyclass",
            "score_kyc",
            "date_of_birth",
            "cust_opening_date",
            "completed_file",
        ],
    )
    return clients.select(
        "customer_no",
        "branch",
        "partyclass",
        "score_kyc",
        client_age(as_of).alias("age"),
        bucketise(client_age(as_of), AGE_GROUP_BY_UPPER_BOUND).alias("age_group"),
        calendar_years_since("cust_opening_date", as_of).alias("tenure_years"),
        ordinal_encode(col("score_kyc"), words.KYC_SCORES).alias("kyc_risk"),
        flag(col("completed_file") == words.FILE_COMPLETE).alias("file_ok"),
    )


def build_product_catalogue(events: DataFrame) -> DataFrame:
    """List distinct products. ``distinct_amounts`` shows why the product dimension is at contract grain."""
    natural_key = ["product_line", "product_group", "product"]
    products = events.groupBy(*natural_key).agg(
        F.min("row_no").alias("row_no"),
        count("*").alias("events"),
        count_distinct("amount").alias("distinct_amounts"),
    )
    numbered_products = with_row_number(materialise(products), ["row_no"], "product_id")
    return numbered_products.select(
        "product_id", *natural_key, "events", "distinct_amounts"
    )


def require_unique(table: DataFrame, key: str, table_name: str) -> None:
    """Raise ``InvalidDataError`` with example values if ``key`` has duplicates."""
    duplicates = (
        table.groupBy(key)
        .count()
        .filter(col("count") > 1)
        .orderBy(key)
        .limit(MAX_EXAMPLES_IN_MESSAGES)
    )
    if examples := [str(row[key]) for row in duplicates.collect()]:
        raise InvalidDataError(
            f"{table_name} has several rows for {key} {', '.join(examples)}"
        )


def warn_about_unlabelled_industries(dim_client: DataFrame) -> None:
    """Log a warning if any clients have a known industry code with no label."""
    unlabelled_count = dim_client.filter(
        (col("industry") != words.UNKNOWN) & col("industry_label").isNull()
    ).count()
    if unlabelled_count:
        logger.warning(
            "%d clients have an industry code without a label.", unlabelled_count
        )
