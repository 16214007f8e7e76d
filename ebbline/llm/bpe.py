"""Encode text to token ids with byte-level byte-pair encoding (BPE), and decode ids back to text.

The ``tokenizers`` library merges characters, so each of the 256 byte values is mapped to a printable character.
Decoding maps a token's characters back to bytes. A token may contain only part of a multi-byte character, so the
bytes of all tokens are concatenated before they are decoded as UTF-8.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ebbline.errors import InvalidDataError
from ebbline.llm.batches import (
    BroadcastModel,
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    is_utf8_start_byte,
)
from ebbline.llm.frames import unpack_columns
from ebbline.llm.pieces import SLICE_BYTES, PieceEncoder, packed_ids
from ebbline.llm.text import text_or_empty

# Pre-tokenization pattern: contractions, words, numbers, symbols and whitespace. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

OUTPUTS = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "offsets": "array<struct<start: int, end: int>>",
    "packed_ids": "binary",
    "decoded": "binary",
}

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def build_byte_to_unicode_table() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


class ByteBpe:
    """A byte-level BPE vocabulary that encodes and decodes Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidDataError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        byte_to_char = build_byte_to_unicode_table()
        self._unknown = max(ranks.values()) + 1
        tokens: list[str | None] = [None] * (self._unknown + 1)
        for token, rank in ranks.items():
            tokens[rank] = "".join(byte_to_char[byte] for byte in token)
        self._encoder = PieceEncoder(
            partial(_build_tokenizer_from_ranks, pa.array(tokens))
        )
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        self._token_bytes = pa.array(
            bytes(map(char_to_byte.get, token)) if token else _REPLACEMENT
            for token in tokens
        )

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBpe:
        """Load a file with one Base64-encoded token and its rank per line. Executors do not need the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Special token strings are treated as ordinary text."""
        return self._encoder.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes. Null or unknown ids decode to U+FFFD, and null lists to empty bytes."""
        data, token_offsets = to_byte_buffer(self._token_bytes.take(self._known(ids)))
        return from_byte_buffer(
            data, token_offsets[lengths_to_offsets(_get_list_lengths(ids))], pa.binary()
        )

    def offsets(self, texts: pa.Array, ids: pa.ListArray) -> pa.ListArray:
        """Return each token's code point span in its text. Tokens that split a character overlap on it."""
        data, text_offsets = to_byte_buffer(texts)
        char_offsets = lengths_to_offsets(is_utf8_start_byte(data))
        bounds = lengths_to_offsets(
            pc.binary_length(self._token_bytes).to_numpy()[ids.flatten().to_numpy()]
        )
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], _get_list_lengths(ids))
        starts = char_offsets[bounds[:-1] + 1] - 1 - text_starts
        ends = char_offsets[bounds[1:]] - text_starts
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return to_list_array(spans, lengths_to_offsets(_get_list_lengths(ids)))

    def _known(self, ids: pa.ListArray) -> np.ndarray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        return np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteBpe,
    outputs: Sequence[str] = ("n_tokens", "token_ids", "offsets"),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize the ``text`` column without truncation. Requires no shuffle.

    Returns one row per input row, including duplicates. Null text is treated as empty and produces no tokens.

    Args:
        outputs: Columns to add to ``keep``, replacing any with the same name. Options are ``n_tokens``,
            ``token_ids``, ``offsets`` (in code points), ``packed_ids`` (little-endian unsigned 32-bit
            integers) and ``decoded`` (the bytes decoded from the ids, for a round-trip check in the same pass).
    """
    broadcast_vocabulary = BroadcastModel(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        codec = broadcast_vocabulary.value
        ids = codec.encode(texts)
        output_builders = {
            "n_tokens": ids.value_lengths,
            "token_ids": lambda: ids,
            "offsets": lambda: codec.offsets(texts, ids),
            "packed_ids": lambda: packed_ids(ids),
            "decoded": lambda: codec.decode(ids),
        }
        return [output_builders[name]() for name in outputs]

    schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return map_texts(docs, text_or_empty(), encode_batch, schema, keep, SLICE_BYTES)


def decode_documents(
    df: DataFrame, vocabulary: ByteBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into raw bytes (``decoded``) and a UTF-8 string (``text``).

    A slice of a longer id sequence may start or end mid-character. Partial characters become U+FFFD in ``text``,
    as do null or unknown ids. A null list decodes to an empty string.
    """
    broadcast_vocabulary = BroadcastModel(df.sparkSession, vocabulary)
    input_df = df.select(struct(*keep).alias("row"), "token_ids")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["row"], broadcast_vocabulary.value.decode(batch["token_ids"])],
                ["row", "decoded"],
            )

    decoded_df = input_df.mapInArrow(
        decode_batches,
        StructType([input_df.schema["row"]]).add("decoded", BinaryType()),
    )
    return unpack_columns(
        decoded_df,
        decoded=col("decoded"),
        text=make_valid_utf8(col("decoded").cast("string")),
    )


def _build_tokenizer_from_ranks(tokens: pa.Array) -> Tokenizer:
    """Build a BPE tokenizer whose merges are ordered by the rank (index in ``tokens``) of the merged token."""
    vocabulary = {token: rank for rank, token in enumerate(tokens.to_pylist()) if token}
    splits = (
        (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in splits
        if left in vocabulary and right in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    regex_splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([regex_splitter, byte_level])
    return tokenizer


def _get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
