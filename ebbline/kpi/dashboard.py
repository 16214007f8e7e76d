"""Client-level dashboard metrics, computed from the client table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    try_divide,
)

from ebbline.functions.arithmetic import percent
from ebbline.kpi.breakdowns import by_closure_type
from ebbline.kpi.reporting import aggregate_churn
from ebbline.operators.frames import melt
from ebbline.operators.quantiles import exact_quantiles
from ebbline.session import materialise
from ebbline.vocabulary import OTHER_INDUSTRY

FILTER_COLUMNS = ("partyclass", "lob", "score_kyc")
DEFAULT_SEGMENTS = ("Retail", "Elite", "Corporate")
DEFAULT_KYC_SCORES = ("LR", "MR", "H1")
PANEL_COLUMNS = ("partyclass", "score_kyc", "lob", "churn")
INDUSTRY_PANEL_SIZE = 15
INDUSTRY_MIN_CLIENTS = 30


class ClientFilters(TypedDict, total=False):
    """Segments, lines of business and KYC scores to include. A missing or empty list applies no filter."""

    partyclass: Sequence[str]
    lob: Sequence[str]
    score_kyc: Sequence[str]


def passes(filters: Mapping[str, Sequence[str]]) -> Column:
    """Build a predicate requiring each column to match one of its listed values. Empty lists are ignored."""
    return reduce(
        and_,
        (col(column).isin(*values) for column, values in filters.items() if values),
        lit(True),
    )


def get_filter_choices(clients: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each filter column with their client counts."""
    choices = melt(clients, FILTER_COLUMNS, "filter", "item").dropna()
    return choices.groupBy("filter", "item").agg(count("*").alias("clients"))


def build_panels(clients: DataFrame, filters: Mapping[str, Sequence[str]]) -> DataFrame:
    """Compute client count, churn rate and mean salary overall, after filtering, and per filtered panel item.

    The client table is scanned once and pre-aggregated to the combined grain of all panels.
    """
    pre_aggregated = materialise(
        clients.groupBy(
            passes(filters).alias("passes"), *PANEL_COLUMNS, "industry"
        ).agg(
            count("*").alias("n"),
            F.sum("salary").alias("salaries"),
            count("salary").alias("earners"),
        )
    )
    measures = [
        coalesce(F.sum("n"), lit(0)).alias("clients"),
        percent(F.sum(col("n") * col("churn")), F.sum("n")).alias("churn_pct"),
        try_divide(F.sum("salaries"), F.sum("earners")).alias("mean_salary"),
    ]

    def aggregate_total(panel: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(panel).alias("panel"), lit(None).cast("string").alias("item"), *measures
        )

    def aggregate_by_item(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        item_map = create_map(
            *(
                expr
                for name in columns
                for expr in (lit(name), col(name).cast("string"))
            )
        )
        exploded = df.select("*", explode(item_map).alias("panel", "item"))
        return exploded.dropna(subset=["item"]).groupBy("panel", "item").agg(*measures)

    filtered = pre_aggregated.filter("passes")
    industries = (
        aggregate_by_item(
            filtered.filter(col("industry") != OTHER_INDUSTRY), ["industry"]
        )
        .filter(col("clients") >= INDUSTRY_MIN_CLIENTS)
        .orderBy(desc("churn_pct"), "item")
        .limit(INDUSTRY_PANEL_SIZE)
    )
    panels = [
        aggregate_total("all", pre_aggregated),
        aggregate_total("filtered", filtered),
        aggregate_by_item(filtered, PANEL_COLUMNS),
        industries,
    ]
    return reduce(DataFrame.unionByName, panels)


def build_age_histogram(clients: DataFrame, bins: int = 30) -> DataFrame:
    """Count churned and retained clients in equal-width bins between the minimum and maximum age."""
    clients_with_age = clients.dropna(subset=["age"])
    min_age, max_age = (
        clients_with_age.agg(F.min("age"), F.max("age")).fillna(0).first()
    )
    age_range = max_age - min_age
    bin_index = least(
        floor(bins * (col("age") - min_age) / max(age_range, 1)), lit(bins - 1)
    ).cast("int")
    counts = clients_with_age.groupBy(bin_index.alias("bin"), "churn").agg(
        count("*").alias("clients")
    )
    return counts.select(
        "bin",
        "churn",
        (min_age + col("bin") * age_range / bins).alias("age_from"),
        (min_age + (col("bin") + 1) * age_range / bins).alias("age_to"),
        "clients",
    )


def build_detail_panels(
    clients: DataFrame, events: DataFrame, closure_reasons: DataFrame, bank_name: str
) -> DataFrame:
    """Compute counts and churn for clients by age bin, and for events by status, product line and closure type."""
    age_groups = build_age_histogram(clients).groupBy(
        col("bin").cast("string").alias("age"), "age_from", "age_to"
    )
    medians = exact_quantiles(
        events.withColumn("value", col("acct_balance")),
        ["account_status"],
        {"median": 0.5},
    )
    churn_by_status = aggregate_churn(
        events, "account_status", mean_balance=avg("acct_balance")
    )
    panels = {
        "age": age_groups.agg(
            F.sum("clients").alias("members"),
            F.sum(col("clients") * col("churn")).alias("churned"),
        ),
        "account_status": churn_by_status.join(medians, "account_status", "left"),
        "product_line": aggregate_churn(events, "product_line"),
        "closure_type": by_closure_type(events, closure_reasons, bank_name).withColumn(
            "members", col("churned")
        ),
    }
    labelled_panels = (
        df.withColumnsRenamed({panel: "item", "events": "members"}).withColumn(
            "panel", lit(panel)
        )
        for panel, df in panels.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_panels
    ).select(
        "panel",
        "item",
        "members",
        "churned",
        percent(col("churned"), col("members")).alias("churn_pct"),
        "age_from",
        "age_to",
        "mean_balance",
        col("median").alias("median_balance"),
    )
