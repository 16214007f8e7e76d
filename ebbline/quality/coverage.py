"""Referential integrity of event codes against the code tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from ebbline.operators.frames import melt
from ebbline.operators.joins import join_lookups
from ebbline.vocabulary import NOT_CLOSED, UNKNOWN, UNKNOWN_REASON
from ebbline.warehouse import codes


def find_unmatched_codes(
    events_df: DataFrame, code_tables: Mapping[str, DataFrame], bank_name: str
) -> DataFrame:
    """Return the event codes missing from their code table, with counts of the affected events and clients."""
    closure_reasons_df = codes.decode_closure_sheet(
        code_tables["closure_reasons"], bank_name
    )
    lookups = {
        "industry": codes.get_industry_labels(code_tables["industry_codes"]),
        "account_category": codes.get_category_labels(code_tables["category_codes"]),
        "currency": codes.get_currency_labels(code_tables["currency_codes"]),
        "closure_reason": closure_reasons_df.withColumnRenamed(
            "closure_code", "closure_reason"
        ),
    }
    join_key = concat("field", lit("="), "code").alias("entry")
    all_codes_df = reduce(
        DataFrame.union,
        (melt(df, [field], "field", "code") for field, df in lookups.items()),
    )
    known_codes_df = (
        all_codes_df.select(join_key, lit(True).alias("listed")).dropna().distinct()
    )

    long_df = melt(
        events_df, list(lookups), "field", "code", keep=["row_no", "customer_no"]
    )
    event_codes_df = long_df.filter(
        ~col("code").isin(UNKNOWN, UNKNOWN_REASON, NOT_CLOSED)
    ).select("*", join_key)
    return (
        join_lookups(event_codes_df, {"entry": known_codes_df}, "row_no")
        .filter(col("listed").isNull())
        .groupBy("field", "code")
        .agg(count("*").alias("events"), count_distinct("customer_no").alias("clients"))
    )
