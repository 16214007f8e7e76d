"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

Shingles use sublinear term frequency weights, ``1 + log(count)``, so a heavily repeated phrase cannot make two
otherwise different texts similar. When no shingle repeats, the similarity equals the standard Jaccard index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ebbline.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

MAX_ARRIVALS_PER_STEP = 32

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, stored in flat arrays.

    Attributes:
        hashes: Shingle hashes, sorted in ascending order within each text.
        weights: Shingle weights, normalised to sum to 1 within each text.
        offsets: Start offset of each text, followed by the end offset of the last.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Build lowercase shingles of ``shingle_size`` words. A shorter or empty text produces a single shingle."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        padded_counts = np.maximum(words.counts, shingle_size)
        starts = lengths_to_offsets(padded_counts)
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(shingle_size):
            window_hashes = (
                window_hashes * _GOLDEN_GAMMA
                + padded[shift : shift + len(window_hashes)]
            )

        counts = padded_counts - shingle_size + 1
        hashes = mix64(window_hashes[concat_ranges(starts[:-1], counts)])
        bounds = lengths_to_offsets(counts)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:stop].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[bounds[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        weights = 1 + np.log(np.diff(first_indices, append=len(hashes)))
        offsets = np.searchsorted(first_indices, bounds)
        weights /= np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
        return cls(hashes[first_indices], weights, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights for the text at the given index."""
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return lengths_to_segment_ids(np.diff(self.offsets))


def compute_signatures(shingles: Shingles, num_hashes: int) -> np.ndarray:
    """Compute a ProbMinHash signature (Ertl, 2020) of ``num_hashes`` shingle hashes for each text.

    The chance that two signatures match in a given slot equals the texts' probability Jaccard similarity.

    Each shingle generates Poisson arrivals at a rate equal to its weight and assigns them to random slots. Each slot
    keeps the shingle that arrives first. Arrivals are seeded only by the shingle's hash. A shingle stops once its
    arrival time reaches the largest slot minimum of its text, which usually takes a single arrival.
    """
    min_times = np.full(len(shingles) * num_hashes, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes = shingles.hashes
    inv_weights = 1 / shingles.weights
    text_ids = shingles.owners()
    last_times = np.zeros(len(hashes))
    total_arrivals = 0
    while len(hashes):
        step_arrivals = min(total_arrivals // 2 + 1, MAX_ARRIVALS_PER_STEP)
        bits = mix64(
            hashes
            + _GOLDEN_GAMMA
            * np.arange(
                total_arrivals + 1, total_arrivals + step_arrivals + 1, dtype=np.uint64
            )[:, None]
        )
        exponential_draws = -np.log(
            ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
        )
        times = last_times + np.cumsum(exponential_draws, axis=0) * inv_weights
        slots = text_ids * num_hashes + (
            (bits & np.uint64(2**24 - 1)).view(np.int64) * num_hashes >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = times == min_times[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(hashes, times.shape)[
            is_earliest
        ]

        is_active = times[-1] < min_times.reshape(-1, num_hashes).max(axis=1)[text_ids]
        hashes = hashes[is_active]
        inv_weights = inv_weights[is_active]
        text_ids = text_ids[is_active]
        last_times = times[-1][is_active]
        total_arrivals += step_arrivals
    return signatures.reshape(-1, num_hashes)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded by band index so keys differ across bands."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for band_rows in signatures.reshape(len(signatures), num_bands, -1).transpose(
        2, 0, 1
    ):
        keys = mix64(keys * _GOLDEN_GAMMA + band_rows)
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``. With the shared shingles
    sorted by ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term after it, so cumulative sums
    replace the inner sum.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    right_indices = np.minimum(
        np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[right_indices] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[right_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
