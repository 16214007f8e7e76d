"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ebbline.functions.draws import random_fraction
from ebbline.session import get_checkpoint_dir
from ebbline.sources.folder import Folder
from ebbline.sources.inputs import InputTables


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a data directory without enforcing a schema."""
    folder = Folder(spark, str(data_dir))
    return folder.read_table(InputTables(folder).require(name))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_storage(rows: DataFrame, name: str) -> DataFrame:
    """Materialise ``rows`` as compressed Parquet in shared storage, so the result survives executor loss."""
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bounded_sample(
    rows: DataFrame, max_rows: int, total_rows: int, seed: int, id_col: str
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows out of ``total_rows``, using a hash of ``id_col``.

    Pre-filters to about twice the sample size so that each partition does not send ``max_rows`` rows to the
    final limit.
    """
    sample_key = random_fraction(seed, "sample", id_col)
    return (
        rows.filter(sample_key * total_rows < 2 * max_rows)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def pack_columns(rows: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add working columns without risking name collisions."""
    columns = (
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in working_cols.items()
    )
    return rows.select(struct("*").alias("row"), *columns)


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse :func:`pack_columns`. Each result column replaces the input column of the same name or is appended."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
