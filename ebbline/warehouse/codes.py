"""Build label lookups for event codes from the code tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, regexp_substr, when

from ebbline.functions import parsing
from ebbline.functions.labels import contains_any, replace_word
from ebbline.vocabulary import MASKED_BANK

# Substrings of a lower-cased closure description that indicate an involuntary closure.
INVOLUNTARY_KEYWORDS = (
    "décéd",
    "decéd",
    "deced",
    "décdé",
    "decde",
    "passed away",
    "faillite",
    "contentieux",
    "gelé",
    "gele",
    "transferred",
    "transferre",
    "undesirable",
    "délictueux",
    "delictueux",
    "refus de crédit",
    "refus de credit",
    "refus d octroi",
    "refus d'octroi",
)

# Substrings that indicate a voluntary closure, i.e. the client chose to leave.
VOLUNTARY_KEYWORDS = (
    "tarification",
    "chère",
    "chere",
    "délais",
    "delais",
    "non respect",
    "personnel non interactif",
    "interactivite",
    "réclamation",
    "reclamation",
    "recherche",
    "convention avec une autre banque",
    "cessation",
    "changement d employeur",
    "changement d'employeur",
    "non satisfied",
    "dissatisfied",
    "customer request",
    "requested",
)


def get_industry_labels(code_table: DataFrame) -> DataFrame:
    """Return one ``industry_label`` per ``industry`` in the code table."""
    return _build_label_lookup(
        code_table, parsing.code(col("industry_code")), "industry_description"
    ).toDF("industry", "industry_label")


def get_category_labels(code_table: DataFrame) -> DataFrame:
    """Return one ``category_label`` per ``account_category`` in the code table."""
    return _build_label_lookup(
        code_table, parsing.code(col("category_id")), "category_description"
    ).toDF("account_category", "category_label")


def get_currency_labels(code_table: DataFrame) -> DataFrame:
    """Return one ``currency_label`` per ``currency`` in the code table."""
    return _build_label_lookup(code_table, col("currency_code"), "ccy_name").toDF(
        "currency", "currency_label"
    )


def _build_label_lookup(
    code_table: DataFrame, code: Column, label_col: str
) -> DataFrame:
    """Return the minimum label per non-null code, so duplicate codes cannot cause join fan-out."""
    return (
        code_table.groupBy(code.alias("code"))
        .agg(F.min(label_col))
        .dropna(subset=["code"])
    )


def is_voluntary(description: Column) -> Column:
    """Return whether a closure was voluntary, or null if no keyword matches. Involuntary keywords take precedence."""
    text = lower(description)
    return when(contains_any(text, INVOLUNTARY_KEYWORDS), False).when(
        contains_any(text, VOLUNTARY_KEYWORDS), True
    )


def decode_closure_sheet(code_table: DataFrame, bank_name: str) -> DataFrame:
    """Return each closure reason with its pseudonymised event code, masked description and ``is_voluntary`` flag."""
    code = regexp_substr("recid", lit(r"REASON\.[0-9]+\z"))
    description = replace_word(col("description"), bank_name, MASKED_BANK)
    return code_table.select(
        "recid",
        concat(lit(f"{MASKED_BANK}."), code).alias("closure_code"),
        description.alias("description"),
        is_voluntary(description).alias("is_voluntary"),
    )
