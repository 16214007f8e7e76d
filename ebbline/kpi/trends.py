"""Churn trends. Growth is strictly year over year, with no fallback when the prior-year period is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, month, posexplode, quarter, when

from ebbline.functions import parsing
from ebbline.functions.arithmetic import growth_percent
from ebbline.kpi.reporting import aggregate_churn
from ebbline.vocabulary import CLOSED


def by_opening_period(events: DataFrame) -> DataFrame:
    """Count total and churned events in the wide event table by account opening year, quarter and month."""
    opening_date = col("acct_opening_date")
    monthly_churn = aggregate_churn(
        events.filter(opening_date.isNotNull()),
        F.year(opening_date).alias("year"),
        quarter(opening_date).alias("quarter"),
        month(opening_date).alias("month"),
    )
    period_columns = ["year", "quarter", "month"]
    grain = (
        when(grouping("quarter") == 1, "year")
        .when(grouping("month") == 1, "quarter")
        .otherwise("month")
    )
    period_totals = monthly_churn.groupingSets(
        [period_columns[:1], period_columns[:2], period_columns], *period_columns
    ).agg(
        grain.alias("grain"),
        F.sum("events").alias("events"),
        F.sum("churned").alias("churned"),
    )
    prior_year_churned = F.max("churned").over(
        Window.partitionBy("quarter", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return period_totals.select(
        "grain",
        *period_columns,
        "events",
        "churned",
        prior_year_churned.alias("previous_churned"),
        growth_percent(col("churned"), prior_year_churned).alias("growth_pct"),
    )


def by_closing_year(raw_df: DataFrame) -> DataFrame:
    """Count closed rows in the raw extract by closing year, with year-over-year growth."""
    closed_df = raw_df.filter(col("account_status") == CLOSED)
    daily_counts = closed_df.groupBy("acct_close_date").count()
    # Explode each daily count into its own year (pos 0) and the next year (pos 1), where it is the baseline.
    year = F.year(parsing.day(col("acct_close_date")))
    exploded = daily_counts.filter(year.isNotNull()).select(
        "count", posexplode(array(year, year + 1))
    )
    yearly_counts = exploded.groupBy(col("col").alias("close_year")).agg(
        F.sum(when(col("pos") == 0, col("count"))).alias("closures"),
        F.sum(when(col("pos") == 1, col("count"))).alias("previous"),
    )
    return yearly_counts.dropna(subset=["closures"]).select(
        "close_year",
        "closures",
        growth_percent(col("closures"), col("previous")).alias("growth_pct"),
    )
