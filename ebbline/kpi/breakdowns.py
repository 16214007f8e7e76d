"""Churn rates by business dimension, computed from the wide event table. Nulls form their own group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    try_divide,
    when,
)

from ebbline.functions.arithmetic import percent
from ebbline.functions.labels import bucketise, ordinal_encode, recode
from ebbline.kpi.reporting import (
    DAYS_PER_YEAR,
    aggregate_churn,
    churn_percent,
    is_churned,
)
from ebbline.operators.frames import melt, alias_columns, global_aggregate
from ebbline.operators.grouping import top_n
from ebbline.session import materialise
from ebbline.vocabulary import KYC_SCORES, MARITAL_LABELS, OTHER_INDUSTRY, UNKNOWN_LABEL
from ebbline.warehouse.dimensions import with_closure_class

# Report labels. Ages and account counts are keyed by inclusive upper bound, closure types by ``is_voluntary``.
AGE_BANDS = {30: "18-30", 40: "31-40", 50: "41-50", 60: "51-60", math.inf: "60+"}
ACCOUNT_COUNT_BUCKETS = {
    1: "1 produit",
    2: "2 produits",
    3: "3 produits",
    4: "4 produits",
    math.inf: "5+ produits",
}
CLOSURE_TYPES = {True: "Volontaire", False: "Involontaire"}
UNCLASSIFIED_CLOSURE = "Non classifié"


def _build_loss_aggregates() -> dict[str, Column]:
    return {
        "years_to_churn": avg(when(is_churned(), col("acct_tenure_days")))
        / DAYS_PER_YEAR,
        "value_at_risk": F.sum(when(is_churned(), col("acct_balance"))),
    }


def by_segment(events: DataFrame) -> DataFrame:
    """Compute churn, retention, and the mean tenure and total balance of churned accounts per client segment."""
    return aggregate_churn(
        events,
        "partyclass",
        retention_pct=100 - churn_percent(),
        **_build_loss_aggregates(),
    )


def by_product(events: DataFrame) -> DataFrame:
    """Compute churn, time to churn and value at risk per product line, per product group and overall."""
    measure_cols = ["churn", "acct_tenure_days", "acct_balance"]
    melted_df = melt(
        events, ["product_line", "product_group"], "axis", "item", keep=measure_cols
    )
    totals = aggregate_churn(events, **_build_loss_aggregates()).withColumn(
        "axis", lit("all")
    )
    return aggregate_churn(
        melted_df, "axis", "item", **_build_loss_aggregates()
    ).unionByName(totals, allowMissingColumns=True)


def by_kyc(events: DataFrame) -> DataFrame:
    """Compute churn per KYC score, rounded to one decimal.

    Rows are sorted by one-based ``risk_order``, with unrecognised scores last.
    """
    risk_order = (
        coalesce(ordinal_encode(col("score_kyc"), KYC_SCORES), lit(len(KYC_SCORES))) + 1
    )
    rates = aggregate_churn(events, "score_kyc", risk_order.alias("risk_order"))
    return rates.withColumn("churn_pct", F.round("churn_pct", 1)).orderBy(
        "risk_order", "score_kyc"
    )


def by_age_band(events: DataFrame, default_age: int | None = None) -> DataFrame:
    """Compute churn per client age band. Pass ``default_age=0`` to match BI tools that treat blanks as zero."""
    age = coalesce("age", lit(default_age))
    return aggregate_churn(
        events, bucketise(age, AGE_BANDS, UNKNOWN_LABEL).alias("age_band")
    )


def by_marital_status(events: DataFrame) -> DataFrame:
    """Compute churn per marital status. Companies have none and are reported as unknown."""
    return aggregate_churn(
        events,
        recode(col("marital_status"), MARITAL_LABELS, UNKNOWN_LABEL).alias(
            "marital_label"
        ),
    )


def by_profile(events: DataFrame) -> DataFrame:
    """Compute a churn cube over age band, marital status, KYC score and segment, including all subtotals.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up dimension (8, 4, 2, 1). Events are
    pre-aggregated at the finest grain, so the cube never runs on raw rows.
    """
    dimensions = {
        "age_band": bucketise(col("age"), AGE_BANDS, UNKNOWN_LABEL),
        "marital_label": recode(col("marital_status"), MARITAL_LABELS, UNKNOWN_LABEL),
        "score_kyc": col("score_kyc"),
        "partyclass": col("partyclass"),
    }
    pre_agg_df = events.groupBy(*alias_columns(dimensions), "churn").agg(
        count("*").alias("n"),
        F.sum("salary").alias("salaries"),
        count("salary").alias("earners"),
    )

    def mean_salary(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, col("salaries"))),
            F.sum(when(condition, col("earners"))),
        )

    churned = F.sum(col("n") * col("churn"))
    measures = {
        "events": F.sum("n"),
        "churned": churned,
        "churn_pct": percent(churned, F.sum("n")),
        "mean_salary_churned": mean_salary(is_churned()),
        "mean_salary_active": mean_salary(~is_churned()),
    }
    cube = pre_agg_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *alias_columns(measures)
    )
    return cube.select("rolled_up", *dimensions, *measures)


def by_account_count(events: DataFrame) -> DataFrame:
    """Compute churn per client account count, along with the churn rate of each count's bucket."""
    rates = aggregate_churn(
        events,
        "nb_accounts",
        bucketise(col("nb_accounts"), ACCOUNT_COUNT_BUCKETS, UNKNOWN_LABEL).alias(
            "bucket"
        ),
    )
    window = Window.partitionBy("bucket")
    return rates.withColumn(
        "bucket_churn_pct",
        percent(F.sum("churned").over(window), F.sum("events").over(window)),
    )


def by_reason_and_location(events: DataFrame) -> DataFrame:
    """Compute churn per closure reason, per branch and per region.

    The source has no region data, so that dimension yields a single null row.
    """
    df = events.withColumn("region", lit(None).cast("string"))
    return aggregate_churn(
        melt(df, ["closure_reason", "branch", "region"], "axis", "item", ["churn"]),
        "axis",
        "item",
    )


def get_top_churn_industries(
    events: DataFrame, labels: DataFrame, limit: int = 15, min_events: int = 30
) -> DataFrame:
    """Return the industry labels with the highest churn rates, rounded to one decimal.

    Excludes the catch-all industry code and groups with fewer than ``min_events`` events.
    """
    churn_by_code = aggregate_churn(
        events.filter(col("industry") != OTHER_INDUSTRY), "industry"
    )
    churn_by_label = (
        churn_by_code.join(labels, "industry", "left")
        .groupBy("industry_label")
        .agg(F.sum("events").alias("events"), F.sum("churned").alias("churned"))
        .filter(col("events") >= min_events)
        .withColumn("churn_pct", F.round(percent(col("churned"), col("events")), 1))
    )
    label = col("industry_label")
    return top_n(churn_by_label, [-col("churn_pct"), label.isNull(), label], limit)


def by_closure_type(
    events: DataFrame, closure_lookup: DataFrame, bank_name: str
) -> DataFrame:
    """Compute the count and share of churned events per closure type: voluntary, involuntary or unclassified."""
    reason_counts = materialise(
        events.filter(is_churned()).groupBy("closure_reason").count()
    )
    closure_type = recode(col("is_voluntary"), CLOSURE_TYPES, UNCLASSIFIED_CLOSURE)
    return (
        with_closure_class(reason_counts, closure_lookup, bank_name)
        .groupBy(closure_type.alias("closure_type"))
        .agg(F.sum("count").alias("churned"))
        .withColumn(
            "share_pct",
            percent(col("churned"), global_aggregate(reason_counts, F.sum("count"))),
        )
    )
