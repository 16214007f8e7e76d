"""Star schema definition and query helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbline.operators.joins import join_lookups

FACT_TABLE = "fact_account_event"

# Maps each dimension, in load order, to its foreign key in the fact table.
DIMENSION_KEYS = {
    "dim_client": "client_key",
    "dim_branch": "branch_key",
    "dim_account": "account_key",
    "dim_product": "product_key",
    "dim_closure": "closure_key",
    "dim_date": "date_key",
}

# The product dimension has one row per event, so its key also identifies a fact row.
FACT_KEY = "product_key"

TABLES = (*DIMENSION_KEYS, FACT_TABLE)


@dataclass(frozen=True)
class StarSchema:
    """The warehouse tables, keyed by name."""

    tables: Mapping[str, DataFrame]

    @property
    def fact(self) -> DataFrame:
        """The event-grain fact table."""
        return self.tables[FACT_TABLE]

    def fact_with(self, **dimension_columns: Sequence[str]) -> DataFrame:
        """Join the given columns of each named dimension to the fact table, e.g. ``dim_client=["age"]``."""
        lookups = {
            DIMENSION_KEYS[name]: self.tables[name].select(
                DIMENSION_KEYS[name], *columns
            )
            for name, columns in dimension_columns.items()
        }
        return join_lookups(self.fact, lookups, FACT_KEY)

    def events(self) -> DataFrame:
        """Return each fact row with its natural keys and account opening date, joined from the dimensions."""
        joined = self.fact_with(
            dim_client=["customer_no"],
            dim_account=["account_no"],
            dim_branch=["branch"],
            dim_product=["product"],
            dim_date=["full_date"],
        )
        return joined.withColumnRenamed("full_date", "acct_opening_date").select(
            FACT_KEY,
            "customer_no",
            "account_no",
            "branch",
            "product",
            "acct_opening_date",
            "churn",
        )

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name, table in self.tables.items():
            table.createOrReplaceTempView(name)
