"""Read and write tables and small JSON documents in a folder on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Folder:
    """A directory of named entries. Each write overwrites only the target entry."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path.rstrip('/')}/{name}"

    def exists(self) -> bool:
        """Return whether the folder itself exists."""
        return self.has("")

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def has_directory(self, name: str) -> bool:
        """Return whether the entry exists and is a directory."""
        file_system, path = self._locate(name)
        return file_system.isDirectory(path)

    def has_finished_table(self, name: str) -> bool:
        """Return whether the entry has the ``_SUCCESS`` marker of a completed :meth:`write_table`."""
        return self.has(f"{name}/_SUCCESS")

    def entries(self) -> list[str]:
        """Return all entry names, or an empty list if the folder does not exist."""
        file_system, path = self._locate("")
        return (
            [status.getPath().getName() for status in file_system.listStatus(path)]
            if self.exists()
            else []
        )

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet in overwrite mode and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").option(_SUCCESS_MARKER_KEY, True).parquet(
            self.path_of(name), compression="zstd"
        )
        return self.read_table(name, df.schema)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV in overwrite mode, one file per partition, each with a header."""
        df.write.mode("overwrite").options(header=True, **CSV_DIALECT).csv(
            self.path_of(name)
        )

    def read_csv(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read CSV files with a header, either as strings or with a schema that every header must match."""
        reader = self.spark.read.options(
            header=True, multiLine=True, enforceSchema=False, **CSV_DIALECT
        )
        # Use a null sentinel that never occurs, so missing values read as null and quoted empty strings are kept.
        return reader.csv(self.path_of(name), schema, nullValue=uuid.uuid4().hex)

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document, overwriting any existing file."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any | None:
        """Read a small JSON document. Return None if it is missing or invalid, e.g. after an interrupted write."""
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def _locate(self, name: str) -> tuple[Any, Any]:
        file_system, path_class = self._hadoop
        return file_system, path_class(self.path_of(name))

    @cached_property
    def _hadoop(self) -> tuple[Any, Any]:
        """The folder's Hadoop ``FileSystem`` and the ``Path`` class. PySpark has no public API for these."""
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return (
            path_class(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration()),
            path_class,
        )
