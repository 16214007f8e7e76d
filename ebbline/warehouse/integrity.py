"""Audit the star schema's primary and foreign keys, since file storage does not enforce constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from ebbline.operators.frames import melt, reindex_by_keys
from ebbline.warehouse.fact import KEY_SOURCE_COLUMNS, count_null_source_keys
from ebbline.warehouse.star import DIMENSION_KEYS, FACT_TABLE, StarSchema


def compute_key_stats(star: StarSchema) -> DataFrame:
    """Compute dimension and fact key statistics per ``key_name``. Missing tables are treated as empty.

    Keys from all tables are unpivoted, unioned and counted together. This checks six primary and six foreign
    keys in one pre-aggregated shuffle and avoids joins that a hot key could skew.
    """
    unpivoted_keys = [
        melt(
            table,
            list(KEY_SOURCE_COLUMNS) if name == FACT_TABLE else [DIMENSION_KEYS[name]],
            "key_name",
            "key",
        ).withColumn("from_fact", lit(name == FACT_TABLE))
        for name, table in star.tables.items()
    ]
    key_counts = (
        reduce(DataFrame.unionByName, unpivoted_keys)
        .groupBy("key_name", "key")
        .agg(
            count_if(~col("from_fact")).alias("listed"),
            count_if("from_fact").alias("used"),
        )
    )
    has_key = col("key").isNotNull()
    dimension_count = col("listed")
    fact_count = col("used")
    key_stats = key_counts.groupBy("key_name").agg(
        F.sum(dimension_count).alias("dimension_rows"),
        count_if(has_key & (dimension_count > 0)).alias("dimension_keys"),
        count_if(has_key & (dimension_count > 1)).alias("duplicate_keys"),
        F.sum(fact_count).alias("fact_rows"),
        count_if(has_key & (fact_count > 0)).alias("used_keys"),
        F.sum(when(has_key & (dimension_count == 0), fact_count)).alias("orphans"),
        F.sum(when(~has_key, fact_count)).alias("null_keys"),
    )
    return reindex_by_keys(key_stats, "key_name", KEY_SOURCE_COLUMNS).fillna(0)


def audit_key_integrity(star: StarSchema, events: DataFrame) -> DataFrame:
    """Check each key for uniqueness, referential integrity and a null count matching its source column."""
    expected_nulls = melt(
        count_null_source_keys(events),
        list(KEY_SOURCE_COLUMNS),
        "key_name",
        "null_sources",
    )
    return (
        compute_key_stats(star)
        .join(expected_nulls, "key_name")
        .select(
            "key_name",
            "duplicate_keys",
            "orphans",
            "null_keys",
            "null_sources",
            "used_keys",
        )
        .withColumn(
            "ok",
            expr("duplicate_keys = 0 and orphans = 0 and null_keys = null_sources"),
        )
    )
