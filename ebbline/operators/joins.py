"""Join lookup tables of any size to a large table, handling skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from ebbline.session import (
    get_broadcast_limit,
    materialise,
    run_concurrently,
    get_shuffle_partitions,
)

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 4
MIN_ROWS_PER_SALT = 32

# Lookup joins estimate key frequencies from a sample, and use more salts to compensate for the sampling error.
LOOKUP_SAMPLE_FRACTION = 0.01
LOOKUP_SALTS_PER_TASK = 32

_WORD_BYTES = 8


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], row_id_col: str
) -> DataFrame:
    """Left-join each lookup table to ``df`` on its join key.

    Each table is measured first and broadcast only if it fits the session's broadcast limit. Larger tables use
    a shuffle join, with hot and null keys salted across all tasks.

    Args:
        df: The large side of the join. All its rows are preserved.
        lookups: Mapping from join key column to a table with at most one row per key.
        row_id_col: A column that distinguishes rows with the same key. Salts are derived from it, so
            partitioning is deterministic across task retries.
    """
    table_bytes = run_concurrently(
        df.sparkSession, {key: partial(size_in_bytes, lookups[key]) for key in lookups}
    )
    joined_df = df
    for key, table in lookups.items():
        if table_bytes[key] <= get_broadcast_limit(df.sparkSession):
            joined_df = joined_df.join(broadcast(table), key, "left")
        else:
            joined_df = _shuffle_join_lookup(
                joined_df, table, df.select(key), row_id_col
            )
    return joined_df


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size of a table of scalars, strings and numeric arrays."""
    fixed_bytes = lit(_WORD_BYTES * (len(table.columns) + 1)).cast("long")
    return (
        table.agg(
            F.sum(sum(map(_variable_length_bytes, table.schema), fixed_bytes))
        ).first()[0]
        or 0
    )


def _variable_length_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, ArrayType):
        return coalesce(array_size(field.name) * _WORD_BYTES, lit(0))
    return lit(0)


def skew_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "inner",
    sizes: DataFrame | None = None,
    salts_per_task: int = SALTS_PER_TASK,
    hint: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table with one row per key, salting the hot keys.

    Rows with a hot key are split across several salts, and the matching row of ``table`` is replicated for each. A
    key is hot if it has over ``1 / (salts_per_task * partitions)`` of the rows, which bounds the broadcast key list.

    Args:
        salt_by: Distinguishes rows with the same key. Salts are derived from it, so task retries are deterministic.
        how: ``inner`` or ``left``.
        sizes: Precomputed row counts per key, with ``key`` and ``size`` columns.
        hint: Join strategy hint for ``table``. By default, Spark chooses the strategy.
    """
    sizes = df.groupBy(key).agg(count("*").alias("size")) if sizes is None else sizes
    total_salts = salts_per_task * get_shuffle_partitions(df.sparkSession)
    total_rows, max_key_rows = (
        value or 0 for value in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    rows_per_salt = max(math.ceil(total_rows / total_salts), MIN_ROWS_PER_SALT)
    if max_key_rows <= rows_per_salt:
        return df.join(table.hint(hint) if hint else table, key, how)
    size = col("size")
    hot_keys_df = (
        sizes.filter(size > rows_per_salt)
        .select(key, ceil(size / rows_per_salt))
        .toDF("_large", "_salts")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            broadcast(hot_keys_df), col(key).eqNullSafe(col("_large")), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_large", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_df = add_salt(
        table, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint(hint) if hint else replicated_df, [key, "_salt"], how
    ).drop("_salt")


def _shuffle_join_lookup(
    df: DataFrame, table: DataFrame, keys_df: DataFrame, row_id_col: str
) -> DataFrame:
    (key,) = keys_df.columns
    sample_counts_df = (
        keys_df.sample(LOOKUP_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .filter("count > 1")
    )
    key_counts_df = materialise(
        sample_counts_df.select(
            key, (col("count") / LOOKUP_SAMPLE_FRACTION).alias("size")
        )
    )
    # The table exceeds the broadcast limit. The hint stops Spark from broadcasting it based on its compressed size.
    return skew_join(
        df,
        table,
        key,
        col(row_id_col),
        "left",
        key_counts_df,
        LOOKUP_SALTS_PER_TASK,
        hint="merge",
    )
