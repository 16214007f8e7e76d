"""Apply NumPy and Arrow functions to a DataFrame text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ebbline.llm.frames import unpack_columns

SLICE_BYTES = 2 * 2**20

Model = TypeVar("Model")


class BroadcastModel(Generic[Model]):
    """A size-bounded model, broadcast with its code and deserialised once per Python worker."""

    def __init__(self, spark: SparkSession, model: Model) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(model)}
        )

    @property
    def value(self) -> Model:
        cache = self._broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache["pickled"])
        return cache["model"]


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded word tokens for a batch of texts.

    Attributes:
        distinct: The vocabulary of unique tokens.
        codes: The index into ``distinct`` of each token, in text order.
        counts: The number of tokens in each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenise texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty_mask = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(non_empty_mask).dictionary_encode()
        counts = sum_segments(
            non_empty_mask.to_numpy(zero_copy_only=False),
            tokens.value_lengths().to_numpy(),
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)


def map_texts(
    docs: DataFrame,
    text: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_columns: Sequence[str | Column],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts, returning ``passthrough_columns`` and the computed ``schema`` columns.

    A computed column replaces a passthrough column of the same name.
    """
    inputs = docs.select(struct(*passthrough_columns).alias("row"), text.alias("text"))
    result_schema = StructType.fromDDL(schema)
    names = result_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            results = batch_fn(get_text_array(batch))
            columns = [
                to_arrow(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.record_batch([batch["row"], *columns], ["row", *names])

    mapped = inputs.mapInArrow(
        process_batches, StructType([inputs.schema["row"], *result_schema])
    )
    return unpack_columns(mapped, **{name: col(name) for name in names})


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` holds at most ``max_bytes`` plus one value. Values are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_offsets // max_bytes, prepend=-1)
        ).tolist()
        for start, stop in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def get_text_array(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """Return a text column with 32-bit offsets, regardless of the session's Arrow string layout."""
    return batch[column].cast(pa.string())


def to_arrow(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Convert an Arrow array, NumPy array or list to an Arrow array of the given type."""
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and the offsets of its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Rebuild an Arrow array from the output of :func:`to_byte_buffer` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to a segment ID for each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values over consecutive segments of the given lengths."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80
