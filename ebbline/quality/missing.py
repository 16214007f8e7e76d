"""Audit the nulls that remain after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, exists, inline, lit, struct

from ebbline.sources.schemas import FIELDS

# Intentionally nullable columns: either no value exists, or imputing one would be misleading.
NULLABLE_COLUMNS = (
    "salary",
    "acct_balance",
    "amount",
    "startdate",
    "maturitydate",
    "acct_opening_date",
    "acct_close_date",
)


def audit_nulls(events_df: DataFrame) -> DataFrame:
    """Count nulls per column and flag unexpected ones. ``all_ok`` is true if no non-nullable column has nulls."""
    null_counts = {name: count_if(col(name).isNull()) for name in FIELDS}
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count.alias("null_count"),
            lit(name in NULLABLE_COLUMNS).alias("tolerated"),
            ((count > 0) & (name not in NULLABLE_COLUMNS)).alias("unplanned"),
        )
        for name, count in null_counts.items()
    ]
    audit_df = events_df.agg(array(*column_stats).alias("columns"))
    return audit_df.select(
        inline("columns"),
        (~exists("columns", lambda column: column.unplanned)).alias("all_ok"),
    )
