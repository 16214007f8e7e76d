"""Exact quantiles at any scale.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module instead
range-partitions the value counts and sorts only the few ranges that contain a target rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exists,
    floor,
    lit,
    skewness,
    sqrt,
    stddev_samp,
    when,
)

from ebbline.functions.arithmetic import has_multiple_values
from ebbline.operators.frames import melt
from ebbline.operators.ranking import with_range_id
from ebbline.session import materialise

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
SUMMARY_COLUMNS = ("mean", "std", "min", "q25", "median", "q75", "max")


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of the ``value`` column per group, ignoring nulls, with one output column per quantile.

    Quantile p is at 0-based position p x (n - 1) of the sorted values, with linear interpolation.
    Groups with no values or with a null key are omitted.
    """
    counts_df = materialise(
        df.filter(col("value").isNotNull()).groupBy(*group_cols, "value").count()
    )
    counts_df = with_range_id(counts_df, [*group_cols, "value"], "range")
    ranges_df = _find_quantile_ranges(counts_df, group_cols, list(quantiles.values()))

    window = Window.partitionBy(*group_cols, "range").orderBy("value")
    ranked_df = counts_df.join(ranges_df, [*group_cols, "range"]).withColumn(
        "through", col("before") + F.sum("count").over(window)
    )
    return ranked_df.groupBy(*group_cols).agg(
        *(_interpolate(p).alias(name) for name, p in quantiles.items())
    )


def _find_quantile_ranges(
    counts_df: DataFrame, group_cols: Sequence[str], probabilities: list[float]
) -> DataFrame:
    """Return the ranges around each quantile position, with their group size ``n`` and starting offset ``before``."""
    window = Window.partitionBy(*group_cols)
    range_sizes_df = counts_df.groupBy(*group_cols, "range").agg(
        F.sum("count").alias("size")
    )
    offsets_df = range_sizes_df.withColumns(
        {
            "n": F.sum("size").over(window),
            "before": F.sum("size").over(window.orderBy("range")) - col("size"),
        }
    )
    lower = col("before") - 1
    upper = col("before") + col("size")
    return offsets_df.filter(
        exists(lit(probabilities), lambda p: (p * (col("n") - 1)).between(lower, upper))
    )


def _interpolate(probability: float) -> Column:
    position = probability * (col("n") - 1)
    lower = F.min(when(col("through") > floor(position), col("value")))
    upper = F.min(when(col("through") > ceil(position), col("value")))
    interpolated = lower + (upper - lower) * F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(interpolated)


def column_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return one exact quantile of a double column, or None if all its values are null."""
    quantile_df = exact_quantiles(
        melt(df, [column]), ["column_name"], {"quantile": probability}
    )
    return dict(quantile_df.collect()).get(column)


def describe(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute summary statistics of the double column ``value`` per group.

    Returns the row count ``rows``, the non-null count ``n``, the ``SUMMARY_COLUMNS`` (with the sample standard
    deviation and exact quartiles) and the adjusted Fisher-Pearson ``skewness``.
    """
    value = col("value")
    n = count(value).cast("double")
    stats_df = df.groupBy(*group_cols).agg(
        count("*").alias("rows"),
        count(value).alias("n"),
        avg(value).alias("mean"),
        when(has_multiple_values(value), stddev_samp(value))
        .when(n > 1, 0.0)
        .alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        when(
            has_multiple_values(value) & (n > 2),
            skewness(value) * sqrt(n * (n - 1)) / (n - 2),
        ).alias("skewness"),
    )
    return stats_df.join(
        exact_quantiles(df, group_cols, QUARTILES), list(group_cols), "left"
    )
