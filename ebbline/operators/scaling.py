"""Standardise vectors by the population standard deviation. Spark ML's scaler uses the sample standard deviation."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, transform

from ebbline.functions.arithmetic import array_constant

DIGITS = 11


@dataclass(frozen=True)
class ScalingStats:
    """Per-feature means and standard deviations. Constant features use a standard deviation of 1."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features_col: str) -> ScalingStats:
        """Compute the scaling statistics of an array column in a single pass.

        Floating-point sums depend on row order, which would break distance ties differently from run to run.
        Both statistics are therefore rounded at ``DIGITS`` significant digits of the standard deviation.
        """
        summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
            array_to_vector(features_col)
        )
        means, stddevs = [], []
        for count, *metrics in (
            df.groupBy(lit(True))
            .agg(summary.alias("summary"))
            .select("summary.*")
            .collect()
        ):
            for mean, variance, min_value, max_value in zip(
                *(metric.toArray().tolist() for metric in metrics)
            ):
                stddev = (
                    math.sqrt(variance * (count - 1) / count)
                    if min_value < max_value
                    else 0
                )
                decimals = DIGITS - math.ceil(math.log10(stddev or 1))
                means.append(round(mean, decimals) if stddev else min_value)
                stddevs.append(round(stddev, decimals) if stddev else 1.0)
        return cls(means, stddevs)

    def apply(self, features_col: str) -> Column:
        """Return the standardised array column."""
        means = array_constant(self.means, "double")
        stddevs = array_constant(self.deviations, "double")
        return transform(features_col, lambda value, i: (value - means[i]) / stddevs[i])
