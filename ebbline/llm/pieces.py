"""Speed up a ``tokenizers`` tokenizer by deduplicating words and caching their token ids.

The library encodes about a megabyte per second, and most words in a corpus are repeats. Texts are therefore
split at spaces and the pieces deduplicated with Arrow. Only cache misses are tokenized, and the token ids are
then reassembled for each text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbline.errors import ConfigurationError
from ebbline.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

SLICE_BYTES = 8 * 2**20
REMEMBERED_PIECES = 350_000
MAX_CACHED_PIECE_LENGTH = 48
PIECES_PER_CALL = 200

_SPACE_BYTE = 0x20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class PieceEncoder:
    """Encodes arrays of texts, caching the token ids of the most frequent pieces.

    Args:
        make_tokenizer: Called lazily on first use, so that the tokenizer is only built on the workers.
        cut_at_spaces: Whether to split texts at spaces. Must be false if tokens can span the space before a word,
            or if the tokenizer handles the start of a text specially.
    """

    def __init__(
        self, make_tokenizer: Callable[[], Tokenizer], cut_at_spaces: bool = True
    ) -> None:
        self.make_tokenizer = make_tokenizer
        self.cut_at_spaces = cut_at_spaces
        self._tokenizer: Tokenizer | None = None
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        data, text_offsets = to_byte_buffer(texts)
        is_split_point = self._safe_cuts(data, text_offsets)
        is_split_point[text_offsets] = True
        piece_offsets = np.flatnonzero(is_split_point)
        num_cached = len(self._pieces)
        # Put the cached pieces first so that they keep their dictionary indices.
        encoded = pa.concat_arrays(
            [self._pieces, from_byte_buffer(data, piece_offsets, pa.string())]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._ask_library(encoded.dictionary[num_cached:])]
        )
        codes = encoded.indices[num_cached:]
        ids_by_piece = ids.take(codes)
        self._remember(encoded.dictionary, ids, codes.to_numpy())
        return to_list_array(
            ids_by_piece.values,
            ids_by_piece.offsets.to_numpy()[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def _ask_library(self, pieces: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            self._tokenizer = self.make_tokenizer()
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        (data, offsets), char_offsets = to_byte_buffer(pieces), lengths_to_offsets(
            pc.utf8_length(pieces).to_numpy()
        )
        ids = [np.zeros(0, np.int32)]
        token_ends = [np.zeros(0, np.int64)]
        # Encoding concatenated pieces is faster, but a piece can only be appended if it starts at a safe split point.
        can_append = self._safe_cuts(data, offsets)[offsets]
        can_append[::PIECES_PER_CALL] = False
        for start, stop in pairwise(np.flatnonzero(~can_append).tolist()):
            joined = str(data[offsets[start] : offsets[stop]], "utf-8")
            encoding = self._tokenizer.encode(joined, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
            token_ends.append(
                char_offsets[start]
                + np.fromiter(map(itemgetter(1), encoding.offsets), np.int64)
            )
        return to_list_array(
            np.concatenate(ids),
            np.searchsorted(np.concatenate(token_ends), char_offsets, side="right"),
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag safe split points: spaces followed, within the same text, by a byte that cannot start whitespace."""
        space_indices = np.flatnonzero((data[:-1] == _SPACE_BYTE) & self.cut_at_spaces)
        next_bytes = data[space_indices + 1]
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[space_indices] = (next_bytes > _SPACE_BYTE) & ~np.isin(
            next_bytes, _UNICODE_SPACE_LEAD_BYTES
        )
        is_split_point[offsets - 1] = False
        return is_split_point

    def _remember(self, pieces: pa.Array, ids: pa.ListArray, codes: np.ndarray) -> None:
        counts = np.bincount(codes, minlength=len(pieces))
        counts[: len(self._uses)] += self._uses
        retained = np.flatnonzero(
            np.diff(to_byte_buffer(pieces)[1]) <= MAX_CACHED_PIECE_LENGTH
        )
        if len(retained) > REMEMBERED_PIECES:
            retained = retained[
                np.argsort(-counts[retained], kind="stable")[:REMEMBERED_PIECES]
            ]
        self._pieces, self._ids, self._uses = (
            pieces.take(retained),
            ids.take(retained),
            counts[retained],
        )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not directory:
        raise ConfigurationError(
            f"Name the folder that holds {filename}, or set {TOKENIZER_DIR_VARIABLE}."
        )
    return os.path.join(directory, filename)


def packed_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids as little-endian unsigned 32-bit integers."""
    data = ids.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8)
    return from_byte_buffer(
        data, 4 * lengths_to_offsets(ids.value_lengths().to_numpy()), pa.binary()
    )
