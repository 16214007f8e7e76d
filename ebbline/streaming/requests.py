"""Streaming transformations for scoring form requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    spark_partition_id,
    when,
    window,
)

from ebbline.features.requests import is_valid
from ebbline.operators.grouping import last_per_key

DEDUP_SALTS = 64


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, keeping the first arrival and dropping duplicates however late they are.

    Streaming deduplication shuffles every row by key. To avoid skew from a form that keeps retrying, a first pass
    salts the key by input partition, so the second pass receives at most one row per request and salt.
    """
    salted_df = requests.withColumn("salt", spark_partition_id() % DEDUP_SALTS)
    return (
        salted_df.dropDuplicates(["request_id", "salt"])
        .drop("salt")
        .dropDuplicates(["request_id"])
    )


def aggregate_hourly_activity(requests: DataFrame) -> DataFrame:
    """Count total, invalid and unknown-salary requests per UTC hour, and average the age over valid requests."""
    hourly_df = requests.groupBy(window("requested_at", "1 hour")).agg(
        count("*").alias("requests"),
        count_if(~is_valid()).alias("invalid"),
        count_if("salary_unknown").alias("salary_unknown"),
        avg(when(is_valid(), col("age"))).alias("mean_age"),
    )
    return hourly_df.select(
        col("window.start").alias("hour_start"), *hourly_df.columns[1:]
    )


def merge_hours(versions: DataFrame) -> DataFrame:
    """Keep the latest :func:`aggregate_hourly_activity` row per hour, i.e. the one with the highest request count."""
    return last_per_key(
        versions, "hour_start", ["requests"], ["invalid", "salary_unknown", "mean_age"]
    )
