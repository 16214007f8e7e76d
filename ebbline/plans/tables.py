"""Tables shared between jobs, from the raw extract to the warehouse and the client table.

    get_raw_rows -> get_typed_rows -> clean_events -> accounts, clients

    accounts, clients -+-> reporting_events
                       +-> get_star_schema -> get_warehouse_clients -> get_exported_clients
                       +-> get_client_table

Tables are built on demand, and only missing or stale dependencies are rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame

from ebbline.features.clients import (
    export_csv,
    build_from_events,
    build_from_star_schema,
)
from ebbline.kpi.reporting import LABELLED_COLUMNS, label, enrich_events
from ebbline.plans.workspace import EXTRACT_TABLE, Workspace
from ebbline.preparation import cleaning
from ebbline.preparation.rules import (
    FIXED_RULES,
    MEDIAN_IMPUTED_COLUMNS,
    MODE_IMPUTED_COLUMNS,
    Rule,
    learn_fills,
    learn_outliers,
)
from ebbline.session import (
    WIDE_ROW_OPTIONS,
    bounded_task_options,
    default_options,
    run_concurrently,
)
from ebbline.sources.delivery import read_extract
from ebbline.sources.schemas import CODE_TABLE_SCHEMAS
from ebbline.warehouse import entities, load
from ebbline.warehouse.build import StarSchemaBuilder
from ebbline.warehouse.star import StarSchema

WAREHOUSE_DIR = "warehouse"
STAR_INPUTS = (EXTRACT_TABLE, *CODE_TABLE_SCHEMAS)
EXPORTS_DIR = "exports"
CLIENT_EXPORT = "client_features"

TableLoader = Callable[[Workspace], DataFrame]


def get_raw_rows(workspace: Workspace) -> DataFrame:
    """Return the raw extract. CSV input is first given row numbers and staged as Parquet."""
    filename = workspace.inputs.require("account_events", ("parquet", "csv"))
    if filename.endswith(".parquet"):
        return workspace.inputs.table("account_events")
    return workspace.table(
        "raw_rows",
        lambda: read_extract(
            workspace.spark, workspace.inputs.folder.path_of(filename)
        ),
    )


def get_task_options(workspace: Workspace) -> dict[str, str]:
    """Return the session options that keep each partition of this extract small enough for task memory."""
    return bounded_task_options(
        workspace.spark,
        workspace.value("extract_size", lambda: get_raw_rows(workspace).count()),
    )


def use_task_options(workspace: Workspace) -> AbstractContextManager[None]:
    """Apply :func:`get_task_options` within a ``with`` block. DataFrames evaluated after it exits are unaffected."""
    return default_options(workspace.spark, get_task_options(workspace))


def _get_or_build_table(
    workspace: Workspace, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    return workspace.table(name, build, get_task_options(workspace))


def get_typed_rows(workspace: Workspace) -> DataFrame:
    """Return the deduplicated, parsed extract before any cleaning rules are applied."""

    def build() -> DataFrame:
        return cleaning.distinct_typed_rows(get_raw_rows(workspace), workspace.settings)

    return workspace.table(
        "typed_rows", build, WIDE_ROW_OPTIONS | get_task_options(workspace)
    )


def _get_or_learn_rules(
    workspace: Workspace, name: str, learn_rules: Callable[[DataFrame], list[Rule]]
) -> list[Rule]:
    cached_rules = workspace.value(
        name, lambda: learn_rules(get_typed_rows(workspace).filter(cleaning.is_event()))
    )
    return [Rule(*rule) for rule in cached_rules]


def _get_imputation_rules(workspace: Workspace) -> list[Rule]:
    return [*FIXED_RULES, *_get_or_learn_rules(workspace, "fill_rules", learn_fills)]


def get_cleaning_rules(workspace: Workspace) -> list[Rule]:
    """Return all cleaning rules, including those derived from this extract's statistics."""
    return [
        *_get_or_learn_rules(workspace, "outlier_rules", learn_outliers),
        *_get_imputation_rules(workspace),
    ]


def repaired_events(workspace: Workspace) -> DataFrame:
    """Return the event columns that can be cleaned without statistics, for jobs that need no others."""
    return cleaning.apply_rules(get_typed_rows(workspace), FIXED_RULES).drop(
        *MODE_IMPUTED_COLUMNS, *MEDIAN_IMPUTED_COLUMNS, "salary"
    )


def filled_events(workspace: Workspace) -> DataFrame:
    """Return the cleaned events without ``salary``, whose outlier threshold is the most expensive statistic."""
    return cleaning.apply_rules(
        get_typed_rows(workspace), _get_imputation_rules(workspace)
    ).drop("salary")


def clean_events(workspace: Workspace) -> DataFrame:
    """Return the cleaned events. They are a projection of the typed rows, so they are not stored again."""
    return cleaning.apply_rules(
        get_typed_rows(workspace), get_cleaning_rules(workspace)
    )


def accounts(workspace: Workspace) -> DataFrame:
    """Return one resolved record per account."""
    return _get_or_build_table(
        workspace,
        "accounts",
        lambda: entities.resolve_accounts(filled_events(workspace)),
    )


def clients(workspace: Workspace) -> DataFrame:
    """Return one resolved record per client."""
    as_of = workspace.settings.as_of
    return _get_or_build_table(
        workspace,
        "clients",
        lambda: entities.resolve_clients(filled_events(workspace), as_of),
    )


def unstable_accounts(workspace: Workspace) -> DataFrame:
    """Return the few accounts with conflicting statuses. Reuse the cached accounts, if any, to avoid a shuffle."""

    def build() -> DataFrame:
        if workspace.is_current("accounts"):
            return entities.filter_unstable_accounts(accounts(workspace))
        return entities.unstable_accounts(repaired_events(workspace))

    return _get_or_build_table(workspace, "unstable_accounts", build)


def _load_tables_concurrently(
    workspace: Workspace, *loaders: TableLoader
) -> list[DataFrame]:
    get_typed_rows(workspace)
    return list(
        run_concurrently(
            workspace.spark, {loader: partial(loader, workspace) for loader in loaders}
        ).values()
    )


def reporting_events(workspace: Workspace) -> DataFrame:
    """Return the events pre-joined to their account and client, so each KPI needs only a scan and an aggregation."""

    def build() -> DataFrame:
        return enrich_events(
            *_load_tables_concurrently(
                workspace, clean_events, unstable_accounts, clients
            ),
            workspace.settings.as_of,
        )

    return _get_or_build_table(workspace, "reporting_events", build)


def get_labelled_events(workspace: Workspace) -> DataFrame:
    """Return the reporting events without client attributes. This reuses the cached table but does not build it."""
    if workspace.is_current("reporting_events"):
        return reporting_events(workspace).select(*LABELLED_COLUMNS)
    labelled_df = label(
        repaired_events(workspace),
        unstable_accounts(workspace),
        workspace.settings.as_of,
    )
    return labelled_df.select(*LABELLED_COLUMNS)


def get_star_builder(workspace: Workspace) -> StarSchemaBuilder:
    """Return a star schema builder for this extract."""
    source_dfs = _load_tables_concurrently(workspace, clean_events, accounts, clients)
    return StarSchemaBuilder(
        *source_dfs, workspace.inputs.code_tables(), workspace.settings
    )


def load_warehouse(workspace: Workspace) -> list[load.TableStatus]:
    """Load this extract into the workspace's warehouse, regardless of the warehouse's current state."""
    with workspace.lock(WAREHOUSE_DIR), default_options(
        workspace.spark, get_task_options(workspace)
    ):
        return load.load_star(
            get_star_builder(workspace),
            workspace.publishing(WAREHOUSE_DIR),
            workspace.version(STAR_INPUTS),
        )


def _warehouse_is_current(workspace: Workspace) -> bool:
    return load.get_loaded_version(workspace.root / WAREHOUSE_DIR) == workspace.version(
        STAR_INPUTS
    )


def get_star_schema(workspace: Workspace) -> StarSchema:
    """Read the star schema, loading the warehouse first if it is missing, incomplete or stale."""
    with workspace.lock(WAREHOUSE_DIR):
        if not _warehouse_is_current(workspace):
            load.require_loaded(load_warehouse(workspace))
        return load.read_star(workspace.root / WAREHOUSE_DIR)


def get_warehouse_clients(workspace: Workspace) -> DataFrame:
    """Return one row per client, aggregated from the warehouse."""
    return _get_or_build_table(
        workspace,
        "warehouse_clients",
        lambda: build_from_star_schema(get_star_schema(workspace)),
    )


def get_exported_clients(workspace: Workspace, refresh: bool = False) -> DataFrame:
    """Read the CSV export of warehouse clients used by dashboards, writing it first if it is missing or stale."""
    exports_dir = workspace.root / EXPORTS_DIR

    def export() -> str:
        clients_df = get_warehouse_clients(workspace)
        export_csv(clients_df, workspace.publishing(EXPORTS_DIR), CLIENT_EXPORT)
        return clients_df.schema.toDDL()

    schema = workspace.value(
        "client_export", export, refresh or not exports_dir.has(CLIENT_EXPORT)
    )
    return exports_dir.read_csv(CLIENT_EXPORT, schema)


def get_client_table(workspace: Workspace) -> DataFrame:
    """Return one row per client for modelling and segmentation.

    The rows come from the warehouse if it is up to date. Otherwise the same rows are built directly from the
    cleaned events, which is much cheaper than loading the warehouse.
    """
    if _warehouse_is_current(workspace):
        return get_warehouse_clients(workspace)
    loaders = clean_events, unstable_accounts, clients
    return _get_or_build_table(
        workspace,
        "client_table",
        lambda: build_from_events(*_load_tables_concurrently(workspace, *loaders)),
    )
