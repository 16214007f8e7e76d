"""Explicit schemas for all inputs. Schemas are never inferred, so codes keep their leading zeros."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 34 fields of the extract, in file order.
FIELDS = (
    "customer_no",
    "account_no",
    "branch",
    "nationality",
    "residence",
    "marital_status",
    "date_of_birth",
    "cust_opening_date",
    "nature_client",
    "partyclass",
    "lob",
    "score_kyc",
    "completed_file",
    "last_review_date",
    "next__review_date",
    "industry",
    "salary",
    "account_status",
    "acct_opening_date",
    "acct_close_date",
    "account_category",
    "account_type_desc",
    "currency",
    "closure_reason",
    "acct_balance",
    "product_group",
    "product_line",
    "product",
    "accountnature",
    "startdate",
    "maturitydate",
    "amount",
    "fixedrate",
    "product_status",
)

# Fields grouped by source format. date_of_birth is a year; all other unlisted fields are plain text.
CODE_FIELDS = ("lob", "industry", "account_category")
NUMBER_FIELDS = ("salary", "acct_balance", "amount", "fixedrate")
DATE_FIELDS = (
    "cust_opening_date",
    "last_review_date",
    "next__review_date",
    "acct_opening_date",
    "acct_close_date",
)
LEGACY_DATE_FIELDS = ("startdate", "maturitydate")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


DELIVERY_SCHEMA = StructType(_string_fields(*FIELDS))

ACCOUNT_EVENTS_SCHEMA = StructType(
    [StructField("row_no", LongType()), *_string_fields(*FIELDS)]
)

CORE_EXTRACT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("row_no", "customer_no", "account_no")]
    + _string_fields(*FIELDS[2:])
)

EXTRACT_LINES_SCHEMA = StructType(
    [StructField("line_id", LongType()), *_string_fields("file_name", "line_text")]
)

SCORING_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("age", IntegerType()),
        StructField("nb_produits", IntegerType()),
        StructField("fixedrate_mean", DoubleType()),
        StructField("amount_total", DoubleType()),
        StructField("salary", DoubleType()),
        StructField("salary_unknown", BooleanType()),
        *_string_fields(
            "marital_status",
            "nature_client",
            "partyclass",
            "score_kyc",
            "completed_file",
        ),
        *_string_fields("lob", "branch", "industry"),
    ]
)

CODE_TABLE_SCHEMAS = {
    "industry_codes": StructType(
        _string_fields("industry_code", "industry_description")
    ),
    "category_codes": StructType(_string_fields("category_id", "category_description")),
    "currency_codes": StructType(_string_fields("currency_code", "ccy_name")),
    "closure_reasons": StructType(_string_fields("recid", "description")),
}

INPUT_TABLE_SCHEMAS = {
    "account_events": ACCOUNT_EVENTS_SCHEMA,
    "core_extract": CORE_EXTRACT_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    **CODE_TABLE_SCHEMAS,
}
