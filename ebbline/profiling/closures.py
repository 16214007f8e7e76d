"""Exploratory analysis of factors associated with account closure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, year

from ebbline.functions import parsing
from ebbline.functions.arithmetic import percent
from ebbline.operators.frames import melt, create_small_df
from ebbline.operators.mann_whitney import mann_whitney
from ebbline.vocabulary import ACTIVE, CLOSED

SIGNIFICANCE_LEVEL = 0.05


def compute_closure_rates(raw_df: DataFrame, max_industries: int = 50) -> DataFrame:
    """Compute the percentage of closed rows per value of four factors, and for the industries where it is highest."""
    factors = {
        "marital_status": col("marital_status"),
        "nature_client": col("nature_client"),
        "score_kyc": col("score_kyc"),
        "opening_year": year(parsing.day(col("acct_opening_date"))).cast("string"),
    }
    industry_rates_df = _closure_rate_by_factor(
        raw_df, {"industry": parsing.code(col("industry"))}
    )
    top_industries_df = industry_rates_df.orderBy(
        desc("closed_pct"), asc_nulls_last("item")
    ).limit(max_industries)
    return _closure_rate_by_factor(raw_df, factors).unionByName(top_industries_df)


def _closure_rate_by_factor(raw_df: DataFrame, factors: dict[str, Column]) -> DataFrame:
    closed_count = count_if(col("account_status") == CLOSED)
    melted_df = melt(
        raw_df, factors, value="item", keep=["account_no", "account_status"]
    )
    return melted_df.groupBy("column_name", "item").agg(
        count("*").alias("row_count"),
        count("account_no").alias("with_account"),
        closed_count.alias("closed"),
        percent(closed_count, count("*")).alias("closed_pct"),
    )


def compare_salaries_by_status(raw_df: DataFrame) -> DataFrame:
    """Compare salaries of active and closed rows with the outlier-robust Mann-Whitney U test, returning one row."""
    status = col("account_status")
    result = mann_whitney(
        raw_df, parsing.number(col("salary")), status == ACTIVE, status == CLOSED
    )
    is_significant = (
        None if result.p_value is None else result.p_value < SIGNIFICANCE_LEVEL
    )
    return create_small_df(
        raw_df.sparkSession,
        [(*result, is_significant)],
        "n_active bigint, n_closed bigint, u double, z double, p_value double, significant boolean",
    )
