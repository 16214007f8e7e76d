"""Approximate profiles of a new extract. Each scans the data once and shuffles only fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)

from ebbline.functions import parsing
from ebbline.functions.arithmetic import array_constant
from ebbline.operators.frames import melt, alias_columns, reindex_by_keys
from ebbline.profiling.numbers import PERCENTILES
from ebbline.sources.schemas import FIELDS
from ebbline.vocabulary import ACTIVE, NO_PRODUCT_LINE

MONEY_FIELDS = ("salary", "acct_balance", "amount")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
NUM_MERGE_GROUPS = 1000

# A quantile sketch has a relative rank error of at most 1 / RANK_ACCURACY and is queried at RANK_STEPS evenly
# spaced probabilities. The combined rank error is within 0.07%.
RANK_ACCURACY = 5000
RANK_STEPS = 4000


def _merge_group_id() -> Column:
    return spark_partition_id() % NUM_MERGE_GROUPS


def _distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a column. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_BITS
    )


def estimate_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each field."""
    sketches = {
        name: struct(count(name).alias("n"), _distinct_sketch(name).alias("sketch"))
        for name in FIELDS
    }
    per_group_df = (
        raw_df.withColumn("group", _merge_group_id())
        .groupBy("group")
        .agg(*alias_columns(sketches))
    )
    per_field_df = (
        melt(per_group_df, FIELDS)
        .groupBy("column_name")
        .agg(
            F.sum("value.n").alias("filled"),
            hll_sketch_estimate(hll_union_agg("value.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )
    return reindex_by_keys(per_field_df, "column_name", FIELDS).fillna(0)


def estimate_money_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate nine quantiles of salary, balance and amount by raw account status.

    Each merge group reduces its sketches to evenly spaced quantiles. These are weighted by group size and combined
    to approximate the overall distribution.
    """
    keys = ["column_name", "account_status"]
    long_df = melt(
        raw_df,
        {name: parsing.number(col(name)) for name in MONEY_FIELDS},
        keep=["account_status"],
    )
    probabilities = array_constant(
        [step / RANK_STEPS for step in range(1, RANK_STEPS + 1)], "double"
    )
    grouped = (
        long_df.dropna(subset=["value"])
        .withColumn("group", _merge_group_id())
        .groupBy(*keys, "group")
    )
    sketches_df = grouped.agg(
        count("*").alias("size"),
        percentile_approx("value", probabilities, RANK_ACCURACY).alias("marks"),
    )
    weighted_df = (
        sketches_df.withColumn("value", explode("marks"))
        .groupBy(*keys, "value")
        .agg(F.sum("size").alias("weight"))
    )

    window = Window.partitionBy(*keys)
    weight_sum = F.sum("weight")
    cumulative_df = weighted_df.withColumns(
        {
            "so_far": weight_sum.over(window.orderBy("value")),
            "total": weight_sum.over(window),
        }
    )
    candidates_df = cumulative_df.withColumn(
        "percent", explode(lit(list(PERCENTILES)))
    ).filter("so_far >= total / 100 * percent")
    return candidates_df.groupBy(*keys, "percent").agg(
        F.max(expr(f"total div {RANK_STEPS}")).alias("n"),
        F.min("value").alias("estimate"),
    )


def estimate_clients_by_slice(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct client counts over a cube of branch, product line and account status.

    Distinct counts are not additive, but sketches are mergeable: rows are aggregated only at the finest grain, and
    subtotals are unions of those sketches. ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2, 1).
    """
    dimensions = {
        "branch": trim("branch"),
        "product_line": coalesce("product_line", lit(NO_PRODUCT_LINE)),
        "account_status": coalesce("account_status", lit(ACTIVE)),
    }
    valid_df = raw_df.dropna(subset=["account_no", "customer_no"]).withColumn(
        "group", _merge_group_id()
    )
    sketches_df = valid_df.groupBy(*alias_columns(dimensions), "group").agg(
        _distinct_sketch("customer_no").alias("clients")
    )
    cube_df = sketches_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("clients_estimate"),
    )
    return cube_df.select("rolled_up", *dimensions, "clients_estimate")
