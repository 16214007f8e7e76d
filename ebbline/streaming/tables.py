"""Parquet table sinks for streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ebbline.session import (
    ROWS_PER_TASK,
    default_options,
    materialise,
    get_shuffle_partitions,
)
from ebbline.sources.folder import Folder

TABLE = "table"
JOURNAL = "journal"
BUCKET = "bucket"
MIN_BUCKETS = 8

# Streaming state grows without bound when there is no watermark, so keep it on disk in RocksDB, not on the heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_PARTITION_PREFIX = "batch="
# Batches alternate between these files so that an interrupted write never loses the previous state.
_STATE_FILES = ("state-even.json", "state-odd.json")

MergeFunction = Callable[[DataFrame], DataFrame]
ChangeCallback = Callable[[DataFrame, DataFrame], None]


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A Parquet table with one partition per micro-batch.

    Writes are idempotent: a batch replayed after a restart overwrites its own partition with the same rows, so
    no data is lost or duplicated.
    """

    folder: Folder
    schema: StructType

    def write(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame backed by the written files."""
        return self.folder.write_table(
            f"{_PARTITION_PREFIX}{batch_id}", batch_df.select(*self.schema.names)
        )

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the partitions for the given batch IDs."""
        paths = [
            self.folder.path_of(f"{_PARTITION_PREFIX}{batch_id}")
            for batch_id in batch_ids
        ]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def batches(self) -> range:
        """Return the IDs of fully written batches. Batches run sequentially, so only the last can be incomplete."""
        batch_ids = [
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in self.folder.entries()
            if name.startswith(_PARTITION_PREFIX)
        ]
        last_id = max(batch_ids, default=0)
        return range(
            last_id + 1
            if self.folder.has_finished_table(f"{_PARTITION_PREFIX}{last_id}")
            else last_id
        )


@dataclass(frozen=True)
class MergedTable:
    """A plain Parquet table at ``folder/table`` that holds one row per key after every batch.

    The table is hash-partitioned into buckets by key, and each batch reads and rewrites only the affected
    buckets. Merged rows are written to a write-ahead journal before being copied into the table. Replaying a
    journalled batch repeats only the copy, so no data is lost or merged twice.

    Attributes:
        key: The columns that uniquely identify a row.
        merge: Reduces rows to one per key. Must be commutative and associative.
    """

    folder: Folder
    schema: StructType
    key: Sequence[str]
    merge: MergeFunction

    def apply(
        self,
        batch_df: DataFrame,
        batch_id: int,
        on_change: ChangeCallback | None = None,
    ) -> None:
        """Upsert one batch. ``on_change`` receives the affected buckets' old and new rows before publishing."""
        # A replayed batch must still be computed, or the streaming query's state would not advance.
        updates = materialise(self.merge(batch_df))
        state = self._state()
        if batch_id > state["journalled"]:
            if state["journalled"] < 0:
                state["buckets"] = max(
                    state["buckets"], math.ceil(updates.count() / ROWS_PER_TASK)
                )
            bucket = pmod(xxhash64(*self.key), lit(state["buckets"])).cast("int")
            before, after = self.current(), updates
            if self.folder.has(TABLE):
                affected_buckets = [
                    bucket_id
                    for (bucket_id,) in updates.select(bucket).distinct().collect()
                ]
                before = (
                    self._read(TABLE)
                    .filter(col(BUCKET).isin(affected_buckets))
                    .drop(BUCKET)
                )
                after = self.merge(before.unionByName(updates))
            after = after.select(
                *self.schema.names, bucket.alias(BUCKET)
            ).repartitionById(state["buckets"], BUCKET)
            after.write.parquet(self.folder.path_of(JOURNAL), "overwrite", BUCKET)
            if on_change:
                on_change(before, self._read(JOURNAL).drop(BUCKET))
            self.folder.write_json(
                _STATE_FILES[batch_id % 2], {**state, "journalled": batch_id}
            )
        self.publish()

    def publish(self) -> None:
        """Copy the journal's buckets into the table using dynamic partition overwrite."""
        writer = self._read(JOURNAL).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path_of(TABLE), "overwrite", BUCKET)

    def current(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._read(TABLE).drop(BUCKET)

    def _read(self, name: str) -> DataFrame:
        paths = [self.folder.path_of(name)] if self.folder.has(name) else []
        return self.folder.spark.read.schema(
            StructType(list(self.schema)).add(BUCKET, "integer")
        ).parquet(*paths)

    def _state(self) -> dict[str, int]:
        """Return the last journalled batch ID and the bucket count, which is fixed by the first batch."""
        initial_state = {
            "journalled": -1,
            "buckets": max(get_shuffle_partitions(self.folder.spark), MIN_BUCKETS),
        }
        return max(
            filter(None, map(self.folder.read_json, _STATE_FILES)),
            key=itemgetter("journalled"),
            default=initial_state,
        )


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    folder: Folder,
    trigger_interval: str | None,
) -> None:
    """Pass a stream's new and updated rows to ``on_batch``, resuming from the checkpoint in ``folder``.

    Return once all available input is processed, unless ``trigger_interval`` is set (e.g. '1 minute'), in which
    case the query keeps polling for new input.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", folder.path_of("checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_options(stream.sparkSession, STATE_STORE_OPTIONS):
        query = writer.foreachBatch(on_batch).start()
    query.awaitTermination()


def upsert_stream(
    stream: DataFrame,
    key: Sequence[str],
    merge: MergeFunction,
    folder: Folder,
    trigger_interval: str | None,
) -> DataFrame:
    """Upsert a stream into the table in ``folder`` and return that table once the query terminates."""
    table = MergedTable(folder, stream.schema, key, merge)
    run_stream(stream, table.apply, folder, trigger_interval)
    return table.current()
