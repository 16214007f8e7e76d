"""Copy the warehouse into a SQL database, for reporting tools that cannot read Parquet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ebbline.warehouse.star import FACT_TABLE, TABLES, StarSchema

# Cap write parallelism: Spark opens one connection per task, so a large cluster would overload the database.
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000"}


def copy_to_database(
    star: StarSchema, url: str, options: Mapping[str, str] | None = None
) -> None:
    """Overwrite the seven warehouse tables at the given JDBC URL. The driver JAR must be on Spark's classpath.

    The fact table is emptied first and loaded last, so it never references dimensions from a different load.
    ``options`` are passed to Spark's JDBC data source, e.g. ``user`` and ``password``.
    """

    def overwrite_table(name: str, df: DataFrame) -> None:
        df.write.jdbc(url, name, "overwrite", {**DEFAULT_OPTIONS, **(options or {})})

    overwrite_table(FACT_TABLE, star.fact.limit(0))
    for name in TABLES:
        overwrite_table(name, star.tables[name])
