"""Read and write the star schema in a warehouse directory using blue-green deployment.

Every load regenerates the surrogate keys, so joining a stale fact table to new dimensions would silently give
incorrect results. The warehouse therefore has two slots. Readers use the active slot, whose manifest has the higher
load number. A load writes to the standby slot and adds its manifest only after all seven tables pass key validation.
A failed or interrupted load leaves the previous one active, and the next load overwrites its partial output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ebbline.errors import EbblineError, LoadFailedError, MissingInputError
from ebbline.operators.frames import create_small_df
from ebbline.session import run_concurrently
from ebbline.sources.folder import Folder
from ebbline.warehouse.build import StarSchemaBuilder
from ebbline.warehouse.fact import LOOKUP_DIMENSIONS
from ebbline.warehouse.integrity import compute_key_stats
from ebbline.warehouse.star import (
    DIMENSION_KEYS,
    FACT_TABLE,
    FACT_KEY,
    TABLES,
    StarSchema,
)

logger = logging.getLogger(__name__)

DEPLOYMENT_SLOTS = ("blue", "green")
MANIFEST = "_manifest.json"
STATUS_SCHEMA = "table_name string, row_count bigint, distinct_keys bigint, loaded boolean, problem string"

Sink = Callable[[str, DataFrame], DataFrame]


class TableStatus(NamedTuple):
    """Load result for one table: its counts, whether it was written and validated, and any failure reason."""

    table_name: str
    row_count: int
    distinct_keys: int
    loaded: bool
    problem: str | None


def load_star(
    builder: StarSchemaBuilder, warehouse: Folder, version: str = ""
) -> list[TableStatus]:
    """Write the six dimensions, then the fact table, and activate the load if all pass validation.

    A failed table does not stop the others. ``version`` records the input version in the manifest so that readers
    can detect a stale load.
    """
    standby = clear_standby(warehouse)
    star, statuses = _build_and_load_tables(builder, standby.write_table)
    if all(status.loaded for status in statuses):
        release(warehouse, star, version)
    return statuses


def dry_run_load(builder: StarSchemaBuilder) -> list[TableStatus]:
    """Build and validate all seven tables without writing them. ``loaded`` means the table could be loaded."""
    return _build_and_load_tables(builder, lambda _, table: table)[1]


def clear_standby(warehouse: Folder) -> Folder:
    """Clear the standby slot's manifest, truncate its fact table and return the slot."""
    standby, _ = _get_standby_and_active_slots(warehouse)[0]
    standby.write_json(MANIFEST, None)
    if standby.has(FACT_TABLE):
        standby.write_table(
            FACT_TABLE, create_small_df(warehouse.spark, [], f"{FACT_KEY} string")
        )
    return standby


def release(warehouse: Folder, star: StarSchema, version: str) -> None:
    """Promote the standby slot to active by writing its manifest. ``star`` must already be stored there."""
    (standby, _), (_, active_manifest) = _get_standby_and_active_slots(warehouse)
    schemas = {name: table.schema.jsonValue() for name, table in star.tables.items()}
    standby.write_json(
        MANIFEST,
        {
            "load": active_manifest.get("load", 0) + 1,
            "version": version,
            "tables": schemas,
        },
    )


def require_loaded(statuses: Sequence[TableStatus]) -> None:
    """Raise ``LoadFailedError`` if any tables failed to load, listing each with its failure reason."""
    if failures := [
        f"{status.table_name} ({status.problem})"
        for status in statuses
        if not status.loaded
    ]:
        raise LoadFailedError(f"Not loaded: {'; '.join(failures)}")


def get_loaded_version(warehouse: Folder) -> str | None:
    """Return the input version of the active load, or None if the warehouse has no complete load."""
    return _get_standby_and_active_slots(warehouse)[1][1].get("version")


def read_star(warehouse: Folder) -> StarSchema:
    """Read the star schema from the latest complete load."""
    active_slot, manifest = _get_standby_and_active_slots(warehouse)[1]
    if not manifest:
        raise MissingInputError(
            f"The warehouse at {warehouse.path} holds no complete load."
        )
    return StarSchema(
        {
            name: active_slot.read_table(
                name, StructType.fromJson(manifest["tables"][name])
            )
            for name in TABLES
        }
    )


def _get_standby_and_active_slots(warehouse: Folder) -> list[tuple[Folder, dict]]:
    """Return ``(slot, manifest)`` pairs, standby first and active second. A missing manifest is an empty dict."""
    slots = [
        (slot, slot.read_json(MANIFEST) or {})
        for slot in (warehouse / name for name in DEPLOYMENT_SLOTS)
    ]
    return sorted(slots, key=lambda entry: entry[1].get("load", 0))


def _build_and_load_tables(
    builder: StarSchemaBuilder, sink: Sink
) -> tuple[StarSchema, list[TableStatus]]:
    built_tables: dict[str, DataFrame] = {}
    stored_tables: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}

    def try_load_table(name: str, build: Callable[[], DataFrame]) -> None:
        try:
            built_tables[name] = build()
            stored_tables[name] = sink(name, built_tables[name])
            builder.check(name, stored_tables[name])
        except (EbblineError, PySparkException, Py4JJavaError, OSError) as error:
            logger.error("Table %s was not loaded: %s", name, error)
            errors[name] = str(error).partition("\n")[0]

    dimension_tasks = {
        name: partial(try_load_table, name, partial(builder.dimension, name))
        for name in DIMENSION_KEYS
    }
    run_concurrently(builder.events.sparkSession, dimension_tasks)
    if missing_dimensions := [
        name for name in LOOKUP_DIMENSIONS if name not in built_tables
    ]:
        errors[FACT_TABLE] = f"it takes keys from {', '.join(missing_dimensions)}"
    else:
        try_load_table(
            FACT_TABLE, partial(builder.fact, {**built_tables, **stored_tables})
        )
    return StarSchema(stored_tables), _validate_keys(StarSchema(stored_tables), errors)


def _validate_keys(star: StarSchema, errors: dict[str, str]) -> list[TableStatus]:
    if not star.tables:
        return [TableStatus(name, 0, 0, False, errors[name]) for name in TABLES]
    key_stats = {row.key_name: row for row in compute_key_stats(star).collect()}

    def build_status(
        name: str, row_count: int, distinct_keys: int, foreign_keys_valid: bool = True
    ) -> TableStatus:
        error = errors.get(
            name,
            (
                None
                if row_count == distinct_keys and foreign_keys_valid
                else "its keys repeat or lead nowhere"
            ),
        )
        return TableStatus(name, row_count, distinct_keys, error is None, error)

    no_orphans = not any(row.orphans for row in key_stats.values())
    return [
        *(
            build_status(
                name, key_stats[key].dimension_rows, key_stats[key].dimension_keys
            )
            for name, key in DIMENSION_KEYS.items()
        ),
        build_status(
            FACT_TABLE,
            key_stats[FACT_KEY].fact_rows,
            key_stats[FACT_KEY].used_keys,
            no_orphans,
        ),
    ]
