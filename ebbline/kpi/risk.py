"""Value at risk and rule-based churn risk scoring, computed from the wide event table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    struct,
    when,
)

from ebbline.functions.arithmetic import flag, fraction_or_zero
from ebbline.functions.labels import bucketise, recode
from ebbline.kpi.reporting import is_churned
from ebbline.operators.classification import (
    CONFUSION_COUNTS,
    METRICS,
    confusion_by_threshold,
    with_auc,
    with_metrics,
)
from ebbline.operators.frames import melt
from ebbline.vocabulary import FILE_COMPLETE, KYC_SCORES

# Risk score points by column and value. Unlisted values score 0.
RISK_POINTS = {
    "score_kyc": {"MR": 1, "H1": 2, "H2": 3, "H3": 4},
    "partyclass": {"Retail": 1, "Corporate Small": 1, "Elite": 2, "Corporate": 4},
    "product_line": {"LENDING": 2, "DEPOSITS": 3},
}
INCOMPLETE_FILE_POINTS = 1
MAX_RISK_SCORE = (
    sum(max(points.values()) for points in RISK_POINTS.values())
    + INCOMPLETE_FILE_POINTS
)

# Risk categories, keyed by the inclusive upper bound of their score range.
RISK_CATEGORIES = {3: "Risque Faible", 6: "Risque Moyen", math.inf: "Risque Élevé"}


def exposure_by_scope(events: DataFrame) -> DataFrame:
    """Sum the balances of churned events for four overlapping scopes.

    ``value_at_risk`` is signed, so overdrafts offset deposits; ``positive_part`` sums only positive balances.
    """
    scopes = {
        "total": lit(True),
        "corporate": col("partyclass") == "Corporate",
        "high_kyc": col("score_kyc").isin("H2", "H3"),
        "deposits": col("product_line") == "DEPOSITS",
    }
    balance = col("acct_balance")
    totals = events.filter(is_churned()).agg(
        *(
            struct(
                count_if(in_scope).alias("churned"),
                F.sum(when(in_scope, balance)).alias("value_at_risk"),
                F.sum(when(in_scope & (balance > 0), balance)).alias("positive_part"),
            ).alias(scope)
            for scope, in_scope in scopes.items()
        )
    )
    return melt(totals, list(scopes), "scope", "totals").select("scope", "totals.*")


def exposure_cube(events: DataFrame) -> DataFrame:
    """Build a cube of value at risk over segment, product line and KYC score.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2, 1) that distinguishes subtotals from real nulls.
    """
    dimensions = ["partyclass", "product_line", "score_kyc"]
    # Pre-aggregate to the finest grain first, because the cube expands each input row into eight.
    pre_aggregated = (
        events.filter(is_churned())
        .groupBy(*dimensions)
        .agg(count("*").alias("n"), F.sum("acct_balance").alias("held"))
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("churned"),
        F.sum("held").alias("value_at_risk"),
    )
    return cube.select("rolled_up", *dimensions, "churned", "value_at_risk")


def with_risk_score(events: DataFrame) -> DataFrame:
    """Add each event's ``risk_score`` and ``risk_category``."""
    incomplete_points = (
        flag(~col("completed_file").eqNullSafe(FILE_COMPLETE)) * INCOMPLETE_FILE_POINTS
    )
    score = sum(
        (recode(col(column), points, 0) for column, points in RISK_POINTS.items()),
        incomplete_points,
    )
    return events.withColumn("risk_score", score).withColumn(
        "risk_category", bucketise(col("risk_score"), RISK_CATEGORIES)
    )


def summarise_risk_categories(scored_events: DataFrame) -> DataFrame:
    """Compute event count, distinct client count and total balance by risk category, regardless of churn."""
    return scored_events.groupBy("risk_category").agg(
        count("*").alias("events"),
        count_distinct("customer_no").alias("clients"),
        F.sum("acct_balance").alias("balance"),
    )


def mean_score_matrix(scored_events: DataFrame) -> DataFrame:
    """Pivot the mean risk score to one row per client segment and one column per KYC score."""
    score = col("risk_score")
    return scored_events.groupBy("partyclass").agg(
        *(
            avg(when(col("score_kyc") == kyc, score)).alias(f"kyc_{kyc.lower()}")
            for kyc in KYC_SCORES
        ),
        avg(score).alias("kyc_all"),
    )


def evaluate_risk_score(scored_events: DataFrame) -> DataFrame:
    """Compute churn classification metrics at every risk score threshold, including one with no predicted positives."""
    confusion = confusion_by_threshold(
        scored_events, "risk_score", "churn", also_at=range(MAX_RISK_SCORE + 2)
    )
    return with_metrics(with_auc(confusion)).select(
        col("threshold").cast("int"),
        *CONFUSION_COUNTS,
        *METRICS,
        fraction_or_zero(col("fp"), col("fp") + col("tn")).alias("fpr"),
        "auc",
    )
