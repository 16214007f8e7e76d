"""A distributed Mann-Whitney U test for samples of any size."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ebbline.operators.ranking import with_running_totals
from ebbline.session import materialise


class MannWhitneyResult(NamedTuple):
    """``u`` is the first sample's U statistic. ``z`` and ``p_value`` are None if a sample is empty or all rows tie."""

    first_size: int
    second_size: int
    u: float
    z: float | None
    p_value: float | None


def mann_whitney(
    df: DataFrame, value: Column, in_first: Column, in_second: Column
) -> MannWhitneyResult:
    """Run a two-sided Mann-Whitney U test using the normal approximation with tie and continuity corrections.

    U is computed from cumulative counts per distinct value, which avoids ranking individual rows.
    """
    counts_df = materialise(
        df.filter(value.isNotNull() & (in_first | in_second))
        .groupBy(value.alias("value"))
        .agg(count_if(in_first).alias("first"), count_if(in_second).alias("second"))
    )
    cumulative_df = with_running_totals(
        counts_df, ["value"], {"second_through": col("second")}
    )
    tie_count = (col("first") + col("second")).cast("double")
    totals_df = cumulative_df.agg(
        count("*").alias("distinct"),
        F.sum("first").alias("first"),
        F.sum("second").alias("second"),
        F.sum(col("first") * (col("second_through") - col("second") / 2)).alias("u"),
        F.sum(tie_count**3 - tie_count).alias("ties"),
    )
    num_distinct, n1, n2, u, tie_term = totals_df.fillna(0).first()
    num_pairs, n = n1 * n2, n1 + n2
    if not num_pairs or num_distinct == 1:
        return MannWhitneyResult(n1, n2, u, None, None)
    variance = num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    z = max(0.0, abs(u - num_pairs / 2) - 0.5) / math.sqrt(variance)
    return MannWhitneyResult(n1, n2, u, z, math.erfc(z / math.sqrt(2)))
