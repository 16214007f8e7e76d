"""Helpers for reshaping DataFrames and transferring small, bounded results between Spark and Python."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def melt(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str],
    var_name: str = "column_name",
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns or named expressions of one type, keeping nulls, so all can be aggregated in one pass."""
    if isinstance(values, Mapping):
        df = df.select(*keep, *alias_columns(values))
    return df.unpivot(list(keep), list(values), var_name, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def reindex_by_keys(
    report_df: DataFrame, key_col: str, expected_keys: Iterable[str]
) -> DataFrame:
    """Reindex a report to exactly one row per expected key, with null values for missing keys."""
    keys_df = create_small_df(
        report_df.sparkSession, [(key,) for key in expected_keys], f"{key_col} string"
    )
    return keys_df.join(report_df, key_col, "left")


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the whole DataFrame as a scalar subquery."""
    return df.agg(agg_expr).scalar()
