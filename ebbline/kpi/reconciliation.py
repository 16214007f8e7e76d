"""Reconcile headline churn rates computed independently from two sources.

The direct source uses each cleaned event's own values. The star schema takes status from the account and
attributes from the client. Results differ when events for the same account or client conflict, or when the
load is incorrect, so every mismatch should be investigated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from ebbline.functions.arithmetic import percent
from ebbline.functions.banking import closed_flag
from ebbline.kpi.reporting import is_churned
from ebbline.operators.frames import melt
from ebbline.warehouse.star import StarSchema

DIMENSIONS = ("partyclass", "product_line", "score_kyc")


def reconcile(events: DataFrame, star: StarSchema) -> DataFrame:
    """Compare both sources' event counts and churn rates (to one decimal), overall and per dimension value."""
    direct_events = events.select(
        *DIMENSIONS, closed_flag().alias("churn"), lit("direct").alias("route")
    )
    star_events = star.fact_with(
        dim_client=["partyclass", "score_kyc"], dim_product=["product_line"]
    )
    unioned = direct_events.unionByName(
        star_events.select(*DIMENSIONS, "churn", lit("star").alias("route"))
    )
    dimensions = {
        "all": lit(None).cast("string"),
        **{name: col(name) for name in DIMENSIONS},
    }
    return (
        melt(unioned, dimensions, "axis", "item", keep=["route", "churn"])
        .groupBy("axis", "item")
        .agg(*_figures("direct"), *_figures("star"))
        .withColumn(
            "agrees", expr("direct_events = star_events and direct_pct <=> star_pct")
        )
    )


def _figures(source: str) -> list[Column]:
    is_from_source = col("route") == source
    churn_rate = percent(
        count_if(is_from_source & is_churned()), count_if(is_from_source)
    )
    return [
        count_if(is_from_source).alias(f"{source}_events"),
        F.round(churn_rate, 1).alias(f"{source}_pct"),
    ]
