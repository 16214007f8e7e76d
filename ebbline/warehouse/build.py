"""Build the star schema from the cleaned events."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ebbline.session import materialise
from ebbline.settings import Settings
from ebbline.warehouse import dimensions
from ebbline.warehouse.entities import CLIENT_ATTRIBUTES
from ebbline.warehouse.fact import build_fact, validate_fact
from ebbline.warehouse.star import FACT_TABLE

# Columns used only by the client and account dimensions, so they can be dropped from the keyed events.
_ENTITY_ATTRIBUTES = (
    *CLIENT_ATTRIBUTES,
    "date_of_birth",
    "last_review_date",
    "next__review_date",
    "account_status",
    "account_category",
    "account_type_desc",
    "currency",
)


@dataclass(frozen=True)
class StarSchemaBuilder:
    """Builder for the fact table and its six dimensions.

    Attributes:
        events: The cleaned events.
        accounts: The accounts resolved from the events.
        clients: The clients resolved from the events.
        code_tables: The four code tables keyed by name. Missing tables are empty DataFrames.
        settings: Run settings that provide the extract date and bank name.
    """

    events: DataFrame
    accounts: DataFrame
    clients: DataFrame
    code_tables: Mapping[str, DataFrame]
    settings: Settings

    @cached_property
    def _keyed_events(self) -> DataFrame:
        """Events with product keys, checkpointed so the product dimension and fact table share one ranking pass."""
        return materialise(
            dimensions.with_product_key(self.events.drop(*_ENTITY_ATTRIBUTES))
        )

    def dimension(self, name: str) -> DataFrame:
        """Build the dimension with the given table name."""
        code_tables = self.code_tables
        as_of = self.settings.as_of
        builders: dict[str, Callable[[], DataFrame]] = {
            "dim_client": lambda: dimensions.build_client_dimension(
                self.clients, code_tables["industry_codes"]
            ),
            "dim_branch": lambda: dimensions.build_branch_dimension(self.events),
            "dim_account": lambda: dimensions.build_account_dimension(
                self.accounts,
                self.clients,
                code_tables["category_codes"],
                code_tables["currency_codes"],
                as_of,
            ),
            "dim_product": lambda: dimensions.build_product_dimension(
                self._keyed_events
            ),
            "dim_closure": lambda: dimensions.build_closure_dimension(
                self.events, code_tables["closure_reasons"], self.settings.bank_name
            ),
            "dim_date": lambda: dimensions.build_date_dimension(self.events, as_of),
        }
        return builders[name]()

    def fact(self, dimension_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Build the fact table against the given dimensions."""
        return build_fact(
            self._keyed_events, self.clients, dimension_tables, self.settings.as_of
        )

    def check(self, name: str, table: DataFrame) -> None:
        """Validate a built table: warn on unlabelled industries, and fail if the fact does not match its sources."""
        if name == "dim_client":
            dimensions.warn_about_unlabelled_industries(table)
        elif name == FACT_TABLE:
            validate_fact(table, self.events, self.accounts)
