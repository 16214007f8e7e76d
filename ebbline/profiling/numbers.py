"""Distributions of the numeric fields. Unparseable values are treated as null; outliers are not removed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from ebbline.functions import parsing
from ebbline.functions.arithmetic import percent
from ebbline.operators.frames import melt, alias_columns, reindex_by_keys
from ebbline.operators.quantiles import SUMMARY_COLUMNS, describe, exact_quantiles
from ebbline.sources.schemas import NUMBER_FIELDS

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)
IQR_MULTIPLIER = 1.5
MIN_BIRTH_YEAR = 1900


def _birth_year() -> Column:
    return parsing.year(col("date_of_birth"))


def profile_numeric_fields(raw_df: DataFrame) -> DataFrame:
    """Compute moments, exact quartiles and skewness for the four monetary and rate fields and the birth year."""
    numeric_cols = {name: parsing.number(col(name)) for name in NUMBER_FIELDS}
    numeric_cols["date_of_birth"] = _birth_year().cast("double")
    stats_df = reindex_by_keys(
        describe(melt(raw_df, numeric_cols), ["column_name"]),
        "column_name",
        numeric_cols,
    ).fillna(0, "n")
    null_pct = percent(col("rows") - col("n"), col("rows"))
    return stats_df.select(
        "column_name", "n", null_pct.alias("null_pct"), *SUMMARY_COLUMNS, "skewness"
    )


def describe_age_and_balance_by_status(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Compute summary statistics for age and balance by raw account status."""
    measures = {
        "age": (as_of.year - _birth_year()).cast("double"),
        "balance": parsing.number(col("acct_balance")),
    }
    long_df = melt(
        raw_df.dropna(subset=["account_status"]),
        measures,
        "measure",
        keep=["account_status"],
    )
    group_keys = ["measure", "account_status"]
    return describe(long_df, group_keys).select(*group_keys, "n", *SUMMARY_COLUMNS)


def compute_quantiles_and_outliers(raw_df: DataFrame, field: str) -> DataFrame:
    """Return a single row with nine exact quantiles of a field, its IQR bounds and its outlier count."""
    long_df = melt(raw_df, {field: parsing.number(col(field))})
    probabilities = {
        f"p{percentile:02d}": percentile / 100 for percentile in PERCENTILES
    }
    quantile_row = exact_quantiles(
        long_df, ["column_name"], probabilities
    ).first() or dict.fromkeys(probabilities)
    quantiles = {name: lit(quantile_row[name]).cast("double") for name in probabilities}

    iqr_margin = IQR_MULTIPLIER * (quantiles["p75"] - quantiles["p25"])
    lower = quantiles["p25"] - iqr_margin
    upper = quantiles["p75"] + iqr_margin
    outlier_count = count_if(~col("value").between(lower, upper))
    return long_df.agg(
        count("value").alias("n"),
        *alias_columns(quantiles),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        outlier_count.alias("outliers"),
        percent(outlier_count, count("value")).alias("outlier_pct"),
    )


def find_invalid_birth_years(raw_df: DataFrame) -> DataFrame:
    """Count the rows and distinct customers for each birth year before ``MIN_BIRTH_YEAR``."""
    return (
        raw_df.filter(_birth_year() < MIN_BIRTH_YEAR)
        .groupBy(_birth_year().alias("birth_year"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_no").alias("customers"),
        )
    )
