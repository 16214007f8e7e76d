"""Manage job inputs, cached intermediate results and published outputs."""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline import __version__
from ebbline.session import get_checkpoint_dir, default_options
from ebbline.settings import WORKSPACE_KEY, Settings
from ebbline.sources.folder import Folder
from ebbline.sources.inputs import InputTables

logger = logging.getLogger(__name__)

EXTRACT_TABLE = "account_events"

_locks: dict[str, threading.RLock] = {}


class Workspace:
    """The inputs, settings and storage shared by jobs that run on one data directory.

    Cleaning the extract is the expensive part of nearly every job, so intermediate tables are cached on disk
    with a fingerprint of the extract and settings they were built from, and rebuilt when these change. Only
    the warehouse also depends on the code tables.

    Batch jobs overwrite their previous output, and streams resume. With ``spark.ebbline.workspace`` set,
    everything persists in that directory across applications, and only one application should write there at
    a time. Without the option, or with ``scratch``, data is stored under the checkpoint directory and lasts
    only for the current application.

    Attributes:
        inputs: The input tables in the data directory.
        root: The directory containing the warehouse, the saved model and the intermediate tables.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, scratch: bool = False
    ) -> None:
        self.spark = spark
        self.settings = Settings.from_session(spark)
        self.inputs = InputTables(Folder(spark, str(data_dir)))
        self._lasting = None if scratch else spark.conf.get(WORKSPACE_KEY, None)
        self.root = Folder(
            spark,
            self._lasting
            or f"{get_checkpoint_dir(spark)}/workspace-{_digest(str(data_dir))}",
        )
        self.staging = self.root / "staging"
        self._versions: dict[tuple[str, ...], str] = {}

    @cached_property
    def outputs(self) -> Folder:
        """The output directory for reports, scores and streams."""
        return self.publishing("outputs")

    def publishing(self, name: str) -> Folder:
        """Return the directory for a published artifact, logging a warning if the workspace is temporary."""
        if not self._lasting:
            logger.warning(
                "The %s will last only for this application. Set %s to keep it.",
                name,
                WORKSPACE_KEY,
            )
        return self.root / name

    def version(self, table_names: tuple[str, ...] = (EXTRACT_TABLE,)) -> str:
        """Return a fingerprint of the given input tables, the settings and the library version."""
        if table_names not in self._versions:
            self.inputs.require(EXTRACT_TABLE, ("parquet", "csv"))
            self._versions[table_names] = _digest(
                f"{self.inputs.version(table_names)} {self.settings} {__version__}"
            )
        return self._versions[table_names]

    def lock(self, name: str) -> threading.RLock:
        """Return the lock that prevents this application's threads from building the same artifact concurrently."""
        return _locks.setdefault(self.root.path_of(name), threading.RLock())

    def is_current(self, name: str) -> bool:
        """Return whether the named value or table is cached and up to date."""
        return self._current_stamp(name) is not None

    def value(
        self, name: str, compute: Callable[[], Any], refresh: bool = False
    ) -> Any:
        """Return a small, cached JSON-serialisable value, computing it if missing or stale, or if ``refresh`` is set."""
        with self.lock(name):
            cache_entry = None if refresh else self._current_stamp(name)
            if cache_entry is None:
                version = self.version()
                logger.info("Building %s.", name)
                # Invalidate the entry first, so partial output is not treated as complete if compute() is interrupted.
                self.staging.write_json(f"{name}.json", None)
                cache_entry = {"version": version, "value": compute()}
                self.staging.write_json(f"{name}.json", cache_entry)
            return cache_entry["value"]

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read an intermediate table, first building and writing it as Parquet if it is missing or stale.

        The session ``options`` apply only during the build, while every thread that needs the table is blocked.
        """

        def build_and_write() -> dict[str, Any]:
            with default_options(self.spark, options or {}):
                return self.staging.write_table(name, build()).schema.jsonValue()

        with self.lock(name):
            schema = self.value(
                name, build_and_write, refresh=not self.staging.has_finished_table(name)
            )
        return self.staging.read_table(name, StructType.fromJson(schema))

    def _current_stamp(self, name: str) -> dict[str, Any] | None:
        cache_entry = self.staging.read_json(f"{name}.json")
        return (
            cache_entry
            if cache_entry and cache_entry["version"] == self.version()
            else None
        )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
