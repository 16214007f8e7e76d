"""Pre-modelling diagnostics: class balance, label leakage and feature redundancy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    nanvl,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ebbline.functions.arithmetic import flag, percent
from ebbline.kpi.reporting import churn_percent, aggregate_client_churn, is_churned
from ebbline.operators.frames import (
    melt,
    global_aggregate,
    create_small_df,
    reindex_by_keys,
)
from ebbline.operators.quantiles import SUMMARY_COLUMNS, describe
from ebbline.session import materialise

LEAKAGE_CANDIDATES = ("acct_balance", "salary", "acct_tenure_days")
CORRELATION_COLUMNS = (
    "salary",
    "amount_total",
    "fixedrate_mean",
    "nb_produits",
    "nb_comptes",
    "age",
    "churn",
)


def compute_class_balance(labels: DataFrame) -> DataFrame:
    """Compute each churn class's size and share, the imbalance ratio and the no-churn baseline accuracy."""
    class_counts = labels.agg(
        count_if(~is_churned()).alias("stayed"), count_if(is_churned()).alias("left")
    )
    total = col("stayed") + col("left")
    classes = class_counts.select(
        "*", posexplode(array("stayed", "left")).alias("churn", "clients")
    )
    return classes.filter(col("clients") > 0).select(
        "churn",
        "clients",
        percent(col("clients"), total).alias("share_pct"),
        try_divide(greatest("stayed", "left"), least("stayed", "left")).alias(
            "imbalance_ratio"
        ),
        try_divide("stayed", total).alias("baseline_accuracy"),
    )


def compute_missingness_leakage(events: DataFrame) -> DataFrame:
    """Compare churn rates between clients with a feature missing from every event and all other clients.

    A large difference indicates that the feature's missingness leaks the label.
    """
    clients = aggregate_client_churn(
        events, **{feature: count(feature) == 0 for feature in LEAKAGE_CANDIDATES}
    )
    is_missing = col("missing")
    stats = (
        melt(clients, LEAKAGE_CANDIDATES, "feature", "missing", keep=["churn"])
        .groupBy("feature")
        .agg(
            count_if(is_missing).alias("missing_clients"),
            count_if(~is_missing).alias("present_clients"),
            percent(count_if(is_missing & is_churned()), count_if(is_missing)).alias(
                "churn_pct_missing"
            ),
            percent(count_if(~is_missing & is_churned()), count_if(~is_missing)).alias(
                "churn_pct_present"
            ),
        )
    )
    return reindex_by_keys(stats, "feature", LEAKAGE_CANDIDATES).fillna(
        0, ["missing_clients", "present_clients"]
    )


def churn_by_category(clients: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the client count and churn rate per attribute value, to detect categories that leak the label."""
    melted_df = melt(
        clients,
        {name: col(name).cast("string") for name in attributes},
        "feature",
        "item",
        ["churn"],
    )
    return melted_df.groupBy("feature", "item").agg(
        count("*").alias("clients"), churn_percent().alias("churn_pct")
    )


def compute_correlations(clients: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric columns, using pairwise-complete rows."""
    moments = _compute_moments_by_null_pattern(clients)
    n, window = col("n"), Window.partitionBy("pair")
    for side in "ab":
        mean = col(f"{side}.mean")
        moments = moments.withColumn(
            f"{side}_shift", mean - F.sum(n * mean).over(window) / F.sum(n).over(window)
        )

    def pool_moment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            n * (col(moment_col) + col(f"{left}_shift") * col(f"{right}_shift"))
        )

    denominator = sqrt(pool_moment("a.variance", "a", "a")) * sqrt(
        pool_moment("b.variance", "b", "b")
    )
    both_vary = (F.min("a.least") < F.max("a.most")) & (
        F.min("b.least") < F.max("b.most")
    )
    coefficient = when(
        both_vary, try_divide(pool_moment("covariance", "a", "b"), denominator)
    )
    correlations = moments.groupBy("pair").agg(
        F.sum(n).alias("n"), coefficient.alias("r")
    )
    pairs = [
        (a, b, " ".join(sorted((a, b))))
        for a in CORRELATION_COLUMNS
        for b in CORRELATION_COLUMNS
    ]
    pairs_df = create_small_df(
        clients.sparkSession, pairs, "feature_a string, feature_b string, pair string"
    )
    on_diagonal = col("feature_a") == col("feature_b")
    return pairs_df.join(correlations, "pair", "left").select(
        "feature_a",
        "feature_b",
        coalesce("n", lit(0)).alias("n"),
        when(on_diagonal, F.round("r")).otherwise(col("r")).alias("correlation"),
    )


def _compute_moments_by_null_pattern(clients: DataFrame) -> DataFrame:
    """Compute the moments of each column ``pair``, grouping clients by null pattern.

    A single wide aggregation scans the clients. Only its result, at most 128 rows, is unpivoted by pair.
    """
    names = sorted(CORRELATION_COLUMNS)
    pairs = {f"{a} {b}": (a, b) for a, b in combinations_with_replacement(names, 2)}
    agg_funcs = {"mean": avg, "variance": var_pop, "least": F.min, "most": F.max}
    numeric_df = clients.select(
        *(nanvl(col(name).cast("double"), lit(None)).alias(name) for name in names)
    )
    non_null_mask = sum(
        flag(col(name).isNotNull()) * 2**bit for bit, name in enumerate(names)
    )
    group_stats = numeric_df.groupBy(non_null_mask).agg(
        count("*").alias("n"),
        *(
            struct(
                *(func(name).alias(label) for label, func in agg_funcs.items())
            ).alias(name)
            for name in names
        ),
        *(covar_pop(a, b).alias(pair) for pair, (a, b) in pairs.items()),
    )
    structs = {
        pair: struct(
            col(a).alias("a"), col(b).alias("b"), col(pair).alias("covariance")
        )
        for pair, (a, b) in pairs.items()
    }
    return (
        melt(group_stats, structs, "pair", keep=["n"])
        .select("pair", "n", "value.*")
        .filter("covariance IS NOT NULL")
    )


def compare_contract_and_account_counts(events: DataFrame) -> DataFrame:
    """Return a one-row summary of the per-client difference between contract and account counts.

    If the difference is mostly 0, one of the two counts is redundant.
    """
    count_diff = (count("*") - count_distinct("account_no")).cast("double")
    per_client = (
        events.dropna(subset=["customer_no"])
        .groupBy("customer_no")
        .agg(count_diff.alias("gap"))
    )
    diffs = materialise(melt(per_client, ["gap"]))
    return reindex_by_keys(
        describe(diffs, ["column_name"]), "column_name", ["gap"]
    ).select(
        coalesce("n", lit(0)).alias("clients"),
        global_aggregate(diffs, avg((col("value") == 0).cast("int"))).alias(
            "equal_share"
        ),
        *SUMMARY_COLUMNS,
    )
