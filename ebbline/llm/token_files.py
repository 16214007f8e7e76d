"""Write and read a corpus as flat token id files that a trainer can memory-map.

A folder contains shards in ascending ``doc_id`` order. All numbers are little-endian.

    NNNNN.tokens    concatenated token ids of the shard's documents: uint16 if they fit, otherwise uint32
    NNNNN.offsets   each document's start offset in tokens, followed by the final end offset: uint64
    NNNNN.ids       each document's ``doc_id``: int64
    manifest.json   the token dtype, and each shard with its ``base``, the token count of all preceding shards

Executors read and write shards directly, so the folder must be on a shared mount or a filesystem that Arrow
supports. Each file is written to a temporary path and renamed once complete, task retries write identical bytes,
and the manifest is written last.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import accumulate, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from ebbline.errors import ConfigurationError, InvalidDataError, MissingInputError
from ebbline.llm.batches import (
    BroadcastModel,
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from ebbline.llm.pieces import SLICE_BYTES, PieceEncoder, packed_ids
from ebbline.llm.text import text_or_empty
from ebbline.operators.ranking import with_range_id
from ebbline.sources.folder import Folder

MANIFEST_FILE = "manifest.json"
TOKENS_PER_READ = 2**21

_SHARD_SCHEMA = "shard int, documents long, null_ids long, tokens long"


class Shard:
    """Reader for one shard. Files on a local or mounted disk are memory-mapped and loaded on demand.

    Attributes:
        doc_ids: The id of each document.
        offsets: Each document's start offset in the shard's tokens, followed by the final end offset.
    """

    def __init__(self, folder: str, entry: dict, dtype: str) -> None:
        """Open the shard described by a manifest entry and validate its file sizes."""
        files = {
            suffix: _open(folder, entry["shard"], suffix)
            for suffix in ("tokens", "offsets", "ids")
        }
        self._tokens = files["tokens"]
        self._dtype = np.dtype(dtype)
        expected_sizes = [
            entry["tokens"] * self._dtype.itemsize,
            8 * (entry["documents"] + 1),
            8 * entry["documents"],
        ]
        if [file.size() for file in files.values()] != expected_sizes:
            raise InvalidDataError(
                f"Shard {entry['shard']} in {folder} has not the size that the manifest states."
            )
        self.offsets = np.frombuffer(files["offsets"].read_buffer(), "<i8")
        doc_ids = np.frombuffer(files["ids"].read_buffer(), "<i8")
        self.doc_ids = pa.array(
            doc_ids, mask=np.arange(len(doc_ids)) < entry["null_ids"]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents at indices ``[start, stop)``."""
        start_byte, end_byte = (
            int(self.offsets[index]) * self._dtype.itemsize for index in (start, stop)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), self._dtype
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    split_on_spaces: bool = True,
) -> dict:
    """Encode every ``text``, append ``end_id``, write the shards to a new folder and return the manifest.

    Null text is treated as empty and encoded as just ``end_id``. All rows are written, sorted by ``doc_id`` with
    nulls first and the text hash as a tie-breaker. Empty input produces a manifest with no shards.

    Args:
        tokenizer_file: Path to a tokenizer definition for the ``tokenizers`` library. Only read on the driver.
        split_on_spaces: See :class:`PieceEncoder`.
    """
    output_folder = Folder(docs.sparkSession, folder)
    if output_folder.entries():
        raise ConfigurationError(f"The folder {folder} is not empty.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )
    encoder = BroadcastModel(
        docs.sparkSession,
        PieceEncoder(lambda: Tokenizer.from_str(tokenizer_json), split_on_spaces),
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        token_ids = encoder.value.encode(texts)
        lengths = token_ids.value_lengths().to_numpy()
        terminated_ids = np.insert(
            token_ids.flatten().to_numpy().astype(dtype), np.cumsum(lengths), end_id
        )
        return [
            from_byte_buffer(
                terminated_ids.view(np.uint8),
                lengths_to_offsets(lengths + 1) * terminated_ids.itemsize,
                pa.binary(),
            )
        ]

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in groupby(
            _split_batches_by_shard(batches), key=itemgetter(0)
        ):
            yield _write_shard(
                folder,
                shard_id,
                (batch for _, batch in shard_batches),
                np.dtype(dtype).itemsize,
            )

    keyed_df = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )
    sharded_df = with_range_id(keyed_df, ["doc_id", "version"], "shard")
    encoded_df = map_texts(
        sharded_df,
        text_or_empty(),
        encode,
        "tokens binary",
        ["shard", "doc_id", "version"],
        SLICE_BYTES,
    )
    sorted_df = encoded_df.repartition("shard").sortWithinPartitions(
        "shard", "doc_id", "version"
    )
    shards = sorted(sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA).collect())
    base_offsets = accumulate((shard.tokens for shard in shards), initial=0)
    entries = [
        {**shard.asDict(), "base": base_offset}
        for shard, base_offset in zip(shards, base_offsets)
    ]
    manifest = {"dtype": dtype, "end_id": end_id, "shards": entries}
    output_folder.write_json(MANIFEST_FILE, manifest)
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Args:
        packed: Return the token ids as a binary value of little-endian uint32 integers instead of an array.
    """
    manifest = Folder(spark, folder).read_json(MANIFEST_FILE)
    if manifest is None:
        raise MissingInputError(f"{folder} holds no finished token files.")
    entries = manifest["shards"]
    dtype = manifest["dtype"]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (
            entries[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            yield from _read_shard(Shard(folder, entry, dtype), entry["base"], packed)

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return spark.range(len(entries), numPartitions=max(len(entries), 1)).mapInArrow(
        read_partition, schema
    )


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shard_ids, starts, row_counts = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard_id, start, row_count in zip(shard_ids.tolist(), starts, row_counts):
            yield shard_id, batch.slice(start, row_count)


def _write_shard(
    folder: str, shard_id: int, batches: Iterable[pa.RecordBatch], bytes_per_token: int
) -> pa.RecordBatch:
    doc_count = null_id_count = token_count = 0
    with ExitStack() as stack:
        files = {
            suffix: stack.enter_context(_open_atomic_output(folder, shard_id, suffix))
            for suffix in ("tokens", "offsets", "ids")
        }
        files["offsets"].write(np.zeros(1, "<u8"))
        for batch in batches:
            data, offsets = to_byte_buffer(batch["tokens"].cast(pa.binary()))
            files["tokens"].write(data)
            files["offsets"].write(
                (offsets[1:] // bytes_per_token).astype("<u8") + token_count
            )
            files["ids"].write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            doc_count += batch.num_rows
            null_id_count += batch["doc_id"].null_count
            token_count += len(data) // bytes_per_token
    counts = {
        "documents": [doc_count],
        "null_ids": [null_id_count],
        "tokens": [token_count],
    }
    return pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **counts})


def _read_shard(
    shard: Shard, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(shard.offsets[:-1] // TOKENS_PER_READ, prepend=-1)
    ).tolist()
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(shard.doc_ids)]):
        offsets = shard.offsets[start : stop + 1]
        token_ids = to_list_array(
            shard.tokens(start, stop).astype(np.int32), offsets - offsets[0]
        )
        columns = [
            shard.doc_ids[start:stop],
            base_offset + offsets[:-1],
            np.diff(offsets),
            packed_ids(token_ids) if packed else token_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])


@contextmanager
def _open_atomic_output(
    folder: str, shard_id: int, suffix: str
) -> Iterator[pa.NativeFile]:
    filesystem, path = _locate(folder, shard_id, suffix)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def _open(folder: str, shard_id: int, suffix: str) -> pa.NativeFile:
    filesystem, path = _locate(folder, shard_id, suffix)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _locate(folder: str, shard_id: int, suffix: str) -> tuple[fs.FileSystem, str]:
    path = f"{folder.rstrip('/')}/{shard_id:05d}.{suffix}".removeprefix(
        "file://"
    ).removeprefix("file:")
    return (
        fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    )
