"""Portfolio-level KPIs, computed from the wide event table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from ebbline.functions.arithmetic import percent
from ebbline.kpi.reporting import DAYS_PER_YEAR, aggregate_client_churn, is_churned
from ebbline.operators.frames import melt
from ebbline.operators.quantiles import exact_quantiles
from ebbline.vocabulary import FILE_COMPLETE


def build_overview(events: DataFrame) -> DataFrame:
    """Return a single row with churn at event, account and client grain, plus retention and total balance."""
    dfs_by_grain = {
        "events": events.select("churn", "acct_balance"),
        "accounts": events.select("account_no", "churn").distinct().select("churn"),
        "clients": aggregate_client_churn(events).select("churn"),
    }
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (df.withColumn("grain", lit(grain)) for grain, df in dfs_by_grain.items()),
    )
    totals = unioned.agg(
        *(count_if(col("grain") == grain).alias(grain) for grain in dfs_by_grain),
        *(
            count_if((col("grain") == grain) & is_churned()).alias(f"churned_{grain}")
            for grain in dfs_by_grain
        ),
        F.sum("acct_balance").alias("total_balance"),
    )
    active_events = col("events") - col("churned_events")
    return totals.select(
        "events",
        "churned_events",
        active_events.alias("active_events"),
        "accounts",
        "churned_accounts",
        "clients",
        "churned_clients",
        percent(col("churned_events"), col("events")).alias("event_churn_pct"),
        percent(col("churned_accounts"), col("accounts")).alias("account_churn_pct"),
        percent(col("churned_clients"), col("clients")).alias("client_churn_pct"),
        percent(active_events, col("events")).alias("retention_pct"),
        "total_balance",
    )


def summarise_balance_and_salary_by_status(events: DataFrame) -> DataFrame:
    """Compute mean balance, exact median balance and mean salary by account status."""
    means = events.groupBy("account_status").agg(
        count("*").alias("events"),
        avg("acct_balance").alias("mean_balance"),
        avg("salary").alias("mean_salary"),
    )
    balances = events.withColumn("value", col("acct_balance"))
    medians = exact_quantiles(balances, ["account_status"], {"median_balance": 0.5})
    return means.join(medians, "account_status", "left").select(
        "account_status", "events", "mean_balance", "median_balance", "mean_salary"
    )


def compare_churned_with_active(
    events: DataFrame, default_salary: float | None = None
) -> DataFrame:
    """Compute the means of five measures for churned and active events, and their differences.

    The balance-to-salary ratio is null when salary is null. Pass ``default_salary=0`` to match
    BI tools, which treat nulls as zero.
    """
    salary = coalesce("salary", lit(default_salary))
    measures = {
        "balance": col("acct_balance"),
        "salary": col("salary"),
        "tenure_years": col("client_tenure_days") / DAYS_PER_YEAR,
        "tenure_calendar_years": col("client_calendar_years"),
        "balance_salary_ratio": try_divide("acct_balance", salary + 1),
    }
    means = events.agg(
        *(
            struct(
                avg(when(is_churned(), measure)).alias("mean_churned"),
                avg(when(~is_churned(), measure)).alias("mean_active"),
            ).alias(name)
            for name, measure in measures.items()
        )
    )
    unpivoted = melt(means, list(measures), "measure", "sides").select(
        "measure", "sides.*"
    )
    return unpivoted.withColumn("gap", col("mean_churned") - col("mean_active"))


def compute_file_completeness(events: DataFrame) -> DataFrame:
    """Return a single row with the percentage of events with a complete client file, and churn by completeness."""
    is_complete = col("completed_file").eqNullSafe(FILE_COMPLETE)
    return events.agg(
        count("*").alias("events"),
        count_if(is_complete).alias("complete_events"),
        percent(count_if(is_complete), count("*")).alias("complete_pct"),
        percent(count_if(is_complete & is_churned()), count_if(is_complete)).alias(
            "churn_pct_complete"
        ),
        percent(count_if(~is_complete & is_churned()), count_if(~is_complete)).alias(
            "churn_pct_incomplete"
        ),
    )
