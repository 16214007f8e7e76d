"""Batch and streaming readers for the input tables in a data folder."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbline.errors import MissingInputError
from ebbline.operators.frames import create_small_df
from ebbline.sources.folder import Folder
from ebbline.sources.schemas import CODE_TABLE_SCHEMAS, INPUT_TABLE_SCHEMAS

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class InputTables:
    """The input tables in a data folder. Each is stored as ``NAME.parquet``, either a file or a directory."""

    folder: Folder

    def table(self, name: str) -> DataFrame:
        """Read a required input table."""
        return self.folder.read_table(self.require(name), INPUT_TABLE_SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a streaming file source."""
        entry = self.require(name)
        reader = self.folder.spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
        # The file source requires a directory or a glob, so wrap a single file name in glob braces.
        source_pattern = entry if self.folder.has_directory(entry) else f"{{{entry}}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            self.folder.path_of(source_pattern)
        )

    def code_table(self, name: str) -> DataFrame:
        """Read a code table from Parquet, falling back to ``NAME.csv``.

        Labels are optional, so if the table is missing, log a warning and return an empty DataFrame.
        """
        schema = CODE_TABLE_SCHEMAS[name]
        if self.folder.has(f"{name}.parquet"):
            return self.table(name)
        if self.folder.has(f"{name}.csv"):
            csv_df = self.folder.read_csv(f"{name}.csv")
            normalised_columns = [
                column.strip().lower().replace(" ", "_") for column in csv_df.columns
            ]
            return csv_df.toDF(*normalised_columns).select(*schema.names)
        logger.warning(
            "Code table %s is missing from %s; going on without its labels.",
            name,
            self.folder.path,
        )
        return create_small_df(self.folder.spark, [], schema.toDDL())

    def code_tables(self) -> dict[str, DataFrame]:
        """Return all four code tables, keyed by name."""
        return {name: self.code_table(name) for name in CODE_TABLE_SCHEMAS}

    def require(self, name: str, formats: Sequence[str] = ("parquet",)) -> str:
        """Return the table's entry name in the first available format, or raise ``MissingInputError``."""
        entries = [f"{name}.{suffix}" for suffix in formats]
        for entry in entries:
            if self.folder.has(entry):
                return entry
        raise MissingInputError(
            f"Input table {name} not found: expected {' or '.join(entries)} in {self.folder.path}"
        )

    def version(self, names: Iterable[str]) -> int:
        """Return a fingerprint that changes whenever a file in these tables is added, removed or rewritten.

        Only file paths, sizes and modification times are read.
        """
        entries = [
            f"{name}.{suffix}" for name in names for suffix in ("parquet", "csv")
        ]
        paths = [
            self.folder.path_of(entry) for entry in entries if self.folder.has(entry)
        ]
        files = (
            self.folder.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        return (
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
            or 0
        )
