"""Profile nulls, duplicates and frequent values in the raw fields."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from ebbline.functions import parsing
from ebbline.functions.arithmetic import percent
from ebbline.operators.frames import (
    melt,
    global_aggregate,
    create_small_df,
    reindex_by_keys,
)
from ebbline.operators.grouping import (
    most_frequent,
    aggregate_distinct_rows,
    top_n_per_group,
)
from ebbline.session import materialise, get_shuffle_partitions
from ebbline.sources.schemas import FIELDS

KEY_CATEGORICAL_COLUMNS = (
    "account_status",
    "marital_status",
    "nature_client",
    "account_type_desc",
    "product_status",
    "industry",
    "partyclass",
)


def build_column_profile(raw_df: DataFrame) -> DataFrame:
    """Return each field's non-null, null and distinct counts, and its most frequent value."""
    value_counts_df = melt(raw_df, FIELDS).groupBy("column_name", "value").count()
    non_null_count = when(col("value").isNotNull(), col("count")).otherwise(0)
    null_count = F.sum(col("count") - non_null_count)
    profile_df = value_counts_df.groupBy("column_name").agg(
        F.sum(non_null_count).alias("filled"),
        null_count.alias("missing"),
        percent(null_count, F.sum("count")).alias("missing_pct"),
        count("value").alias("distinct_values"),
        most_frequent("value", "count").alias("top_value"),
        F.max(non_null_count).alias("top_count"),
    )
    return reindex_by_keys(profile_df, "column_name", FIELDS).fillna(
        0, ["filled", "missing", "distinct_values", "top_count"]
    )


def count_missing_per_row(raw_df: DataFrame) -> DataFrame:
    """Return the distribution of the number of null fields per row."""
    null_count = sum(col(name).isNull().cast("int") for name in FIELDS)
    counts_df = raw_df.groupBy(null_count.alias("missing_fields")).agg(
        count("*").alias("row_count")
    )
    return counts_df.withColumn(
        "share_pct", percent(col("row_count"), global_aggregate(raw_df, count("*")))
    )


def repeats(raw_df: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicates and duplicate customer-account pairs."""
    deduplicated_df = aggregate_distinct_rows(raw_df, FIELDS, copies=count("*"))
    pair_counts_df = deduplicated_df.groupBy("customer_no", "account_no").agg(
        F.sum("copies").alias("rows"), count("*").alias("distinct_rows")
    )
    row_count = col("rows")
    is_duplicate_pair = col("rows") > 1
    duplicate_count = F.sum(row_count - col("distinct_rows"))
    return pair_counts_df.agg(
        F.sum(row_count).alias("row_count"),
        duplicate_count.alias("strict_duplicates"),
        percent(duplicate_count, F.sum(row_count)).alias("strict_pct"),
        count_if(is_duplicate_pair).alias("repeated_pairs"),
        F.sum(when(is_duplicate_pair, row_count)).alias("rows_in_repeated_pairs"),
    ).fillna(0, ["row_count", "strict_duplicates", "rows_in_repeated_pairs"])


def get_frequent_values(raw_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent values of each key categorical column, with their percentage of its non-null rows."""
    values_df = melt(
        raw_df.withColumn("industry", parsing.code(col("industry"))),
        KEY_CATEGORICAL_COLUMNS,
    ).dropna()
    value_counts_df = values_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    non_null_counts_df = value_counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("filled")
    )
    top_values_df = top_n_per_group(
        value_counts_df, ["column_name"], [desc("row_count"), "value"], limit
    )
    return top_values_df.join(non_null_counts_df, "column_name").select(
        "column_name",
        "position",
        "value",
        "row_count",
        percent(col("row_count"), col("filled")).alias("share_pct"),
    )


def crosstab(raw_df: DataFrame, row_field: str, column_field: str) -> DataFrame:
    """Build a contingency table of two fields with counts and row percentages, including zero-count cells.

    Rows with a null in either field are dropped, so that null can represent a marginal total.
    """
    cells_df = materialise(
        raw_df.select(row_field, column_field)
        .dropna()
        .groupBy(row_field, column_field)
        .count()
    )
    counts_df = cells_df.cube(row_field, column_field).agg(
        F.sum("count").alias("row_count")
    )
    zero_total_df = create_small_df(
        raw_df.sparkSession, [(None, 0)], f"{row_field} string, count long"
    )
    row_totals_df = (
        cells_df.rollup(row_field)
        .sum("count")
        .union(zero_total_df)
        .groupBy(row_field)
        .agg(F.sum("sum(count)").alias("line_total"))
    )
    column_values_df = (
        cells_df.select(column_field).union(zero_total_df.select(row_field)).distinct()
    )

    cell_key = struct(row_field, column_field).alias("cell")
    grid_df = _tiled_cross_join(
        row_totals_df, row_field, column_values_df, column_field
    ).select(cell_key, "line_total")
    crosstab_df = grid_df.join(
        counts_df.select(cell_key, "row_count"), "cell", "left"
    ).fillna(0, ["row_count"])
    return crosstab_df.select(
        "cell.*",
        "row_count",
        percent(col("row_count"), col("line_total")).alias("row_pct"),
    )


def _tiled_cross_join(
    left_df: DataFrame, left_key: str, right_df: DataFrame, right_key: str
) -> DataFrame:
    """Cross join over a square grid of hash buckets, so that neither side has to fit in one task."""
    num_buckets = math.isqrt(get_shuffle_partitions(left_df.sparkSession))
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))
    tiled_left_df = left_df.withColumns(
        {"y": pmod(F.hash(left_key), lit(num_buckets)), "x": all_buckets}
    )
    tiled_right_df = right_df.withColumns(
        {"y": all_buckets, "x": pmod(F.hash(right_key), lit(num_buckets))}
    )
    return tiled_left_df.join(tiled_right_df, ["x", "y"])
