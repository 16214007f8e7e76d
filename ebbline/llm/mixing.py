"""Interleave sources so that every prefix of the stream matches the target weights.

Uses proportionate-fair (Pfair) scheduling (Baruah et al., 1996). Each source is shuffled and split into blocks.
Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` with deadline ``ceil((j + 1) / w)``,
and each slot is assigned to the released block with the earliest deadline. After ``t`` slots, a source's block
count differs from ``w * t`` by less than one.

The schedule is periodic, so only one period is computed. A document's slot is derived from its rank within its
source. Ranking uses range partitioning, so it tolerates arbitrarily skewed source sizes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    nullif,
    when,
    xxhash64,
)

from ebbline.errors import ConfigurationError
from ebbline.functions.arithmetic import array_constant
from ebbline.functions.draws import seeded_hash
from ebbline.llm.frames import pack_columns, unpack_columns
from ebbline.operators.frames import create_small_df
from ebbline.operators.ranking import with_running_totals
from ebbline.session import materialise

MAX_PERIOD = 100_000
# Sources below this share are pooled into ``others`` in computed weights, which bounds the number of listed sources.
MIN_LISTED_SHARE = 1e-4


@dataclass(frozen=True)
class MixWeights:
    """Relative mixing weights, which need not sum to 1.

    Attributes:
        weights: Weight per source. The ``None`` key applies to documents with a null source.
        others: Combined weight of all unlisted sources, which are mixed as a single source.
    """

    weights: Mapping[str | None, float]
    others: float = 0.0

    def slots_per_period(self) -> list[int]:
        """Return integer slot counts proportional to the weights, with ``others`` last.

        Counts are rounded down if the exact ratio does not fit in :data:`MAX_PERIOD`, because rounding up would
        exhaust a small source early and end the mix.
        """
        weights = [*self.weights.values(), self.others]
        if min(weights) < 0 or not 0 < sum(weights) < math.inf:
            raise ConfigurationError(
                "Mixing weights must be finite, not negative, and not all zero."
            )
        total = sum(map(Fraction, weights))
        shares = [Fraction(weight) / total for weight in weights]
        approx_shares = [share.limit_denominator(MAX_PERIOD) for share in shares]
        period = math.lcm(*(share.denominator for share in approx_shares))
        if period <= MAX_PERIOD and sum(approx_shares) == 1:
            return [int(share * period) for share in approx_shares]
        return [math.floor(share * MAX_PERIOD) for share in shares]


def compute_tempered_weights(
    docs: DataFrame, power: float = 0.5, size: Column | None = None
) -> MixWeights:
    """Compute target weights that prevent large sources from dominating the mix.

    Up to the median source size, weight equals size. Above it, weight grows as size raised to ``power``.
    As a result, no source is oversampled and a tiny source does not end the mix early.
    """
    amount = col("amount")
    sizes = materialise(
        docs.groupBy(col("source").cast("string")).agg(
            F.sum(_document_size(size)).alias("amount")
        )
    )
    median = sizes.agg(F.median(amount)).first()[0] or 1.0
    weights = sizes.select(
        "source", least(amount, median * F.pow(amount / median, power)).alias("weight")
    )
    is_listed = col("weight") >= MIN_LISTED_SHARE * (
        weights.agg(F.sum("weight")).first()[0] or 0
    )
    pooled = weights.groupBy(
        is_listed.alias("listed"), when(is_listed, col("source")).alias("source")
    ).sum("weight")
    rows = sorted(
        pooled.collect(), key=lambda row: (row.source is None, row.source or "")
    )
    others = sum(weight for listed, _, weight in rows if not listed)
    return MixWeights(
        {source: weight for listed, source, weight in rows if listed},
        others if rows else 1.0,
    )


def assign_mix_positions(
    docs: DataFrame,
    targets: MixWeights,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mixed stream.

    Produces one row per input row, and duplicate rows get distinct positions. A null ``source`` is treated as its
    own source. Sources with zero weight get no slots. Deadline ties go to the source that is listed first.

    Args:
        block_size: Size of a block, in units of ``size``. A document belongs to the block that it starts in.
        size: Size of a document, such as its token count, clamped to at least 1. Defaults to 1 per document.
        seed: Random seed for the order within each source.

    Returns:
        All input columns plus the following, which overwrite columns of the same name: the source's
        ``target_share``; ``source_offset``, the total size of the preceding documents in that source; ``block``; the
        block's ``release``, ``deadline`` and ``slot``; and ``in_mix``, which is false from the first slot whose source
        is exhausted, as the weights cannot be met beyond it. Stream order is ``slot``, then ``source_offset``.
    """
    positions = _assign_positions(docs, targets, block_size, size, seed)
    return unpack_columns(
        positions, **{name: col(name) for name in positions.columns if name != "row"}
    )


def build_mixed_stream(
    docs: DataFrame,
    targets: MixWeights,
    block_size: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`assign_mix_positions` marks as ``in_mix``, unchanged and in stream order."""
    return unpack_columns(
        _assign_positions(docs, targets, block_size, size, seed)
        .filter("in_mix")
        .orderBy("slot", "source_offset")
    )


def build_pfair_schedule(slot_counts: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period, given the number of slots per source."""
    period = sum(slot_counts)
    schedule = [[] for _ in slot_counts]
    released = []
    pending = [(0, source_idx) for source_idx, count in enumerate(slot_counts) if count]
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source_idx = heapq.heappop(pending)
            heapq.heappush(
                released,
                (
                    _ceil_div(
                        (len(schedule[source_idx]) + 1) * period,
                        slot_counts[source_idx],
                    ),
                    source_idx,
                ),
            )
        _, source_idx = heapq.heappop(released)
        schedule[source_idx].append(slot)
        heapq.heappush(
            pending,
            (len(schedule[source_idx]) * period // slot_counts[source_idx], source_idx),
        )
    return schedule


def _assign_positions(
    docs: DataFrame,
    targets: MixWeights,
    block_size: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    slot_counts = targets.slots_per_period()
    period = sum(slot_counts)
    schedule = build_pfair_schedule(slot_counts)
    indexed = _with_source_index(
        pack_columns(
            docs, source=col("source").cast("string"), amount=_document_size(size)
        ),
        targets,
    )

    totals = (
        indexed.groupBy("lane")
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("rows"))
        .collect()
    )
    source_sizes = [0] * len(slot_counts)
    for total in totals:
        source_sizes[total.lane] = total.amount
    block_counts = [_ceil_div(source_size, block_size) for source_size in source_sizes]
    end_slot = min(
        count // len(slots) * period + slots[count % len(slots)]
        for count, slots in zip(block_counts, schedule)
        if slots
    )

    sort_keys = ["lane", seeded_hash(seed, "mixing", "row.doc_id"), _tie_breaker(docs)]
    ranked = with_running_totals(
        indexed,
        sort_keys,
        {"so_far": col("amount")},
        sum(total.rows for total in totals),
    )
    source_starts = array_constant(list(accumulate(source_sizes, initial=0)), "bigint")
    offsets = ranked.select(
        "row",
        "lane",
        (col("so_far") - col("amount") - get(source_starts, "lane")).alias(
            "source_offset"
        ),
        nullif(get(array_constant(slot_counts, "bigint"), "lane"), lit(0)).alias(
            "share"
        ),
    ).withColumn("block", expr(f"source_offset div {block_size:d}"))

    scheduled = _with_slot_in_period(
        offsets.withColumn("turn", col("block") % col("share")), schedule
    )
    slot = expr("block div share") * period + col("slot_in_period")
    return scheduled.select(
        "row",
        coalesce(col("share") / period, lit(0.0)).alias("target_share"),
        "source_offset",
        "block",
        expr(f"block * {period} div share").alias("release"),
        expr(f"((block + 1) * {period} + share - 1) div share").alias("deadline"),
        slot.alias("slot"),
        coalesce(slot < end_slot, lit(False)).alias("in_mix"),
    )


def _with_source_index(df: DataFrame, targets: MixWeights) -> DataFrame:
    """Add ``lane``, the index of each row's source in ``targets``. All unlisted sources share the last index."""
    source_lookup = create_small_df(
        df.sparkSession, enumerate(targets.weights), "lane int, listed string"
    )
    joined = df.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("listed")), "left"
    )
    return joined.select(
        "row", "amount", coalesce("lane", lit(len(targets.weights))).alias("lane")
    )


def _with_slot_in_period(df: DataFrame, schedule: Sequence[Sequence[int]]) -> DataFrame:
    """Add ``slot_in_period`` by broadcast-joining the schedule, which has at most :data:`MAX_PERIOD` rows."""
    slot_lookup = {
        "lane": [
            source_idx for source_idx, slots in enumerate(schedule) for _ in slots
        ],
        "turn": [slot_idx for slots in schedule for slot_idx in range(len(slots))],
        "slot_in_period": [slot for slots in schedule for slot in slots],
    }
    return df.join(
        broadcast(df.sparkSession.createDataFrame(pa.table(slot_lookup))),
        ["lane", "turn"],
        "left",
    )


def _tie_breaker(docs: DataFrame) -> Column:
    """Hash row content to break ties between equal ids, keeping the ranking deterministic across task retries."""
    hashable_columns = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*(col("row")[name] for name in hashable_columns))


def _document_size(size: Column | None) -> Column:
    return (lit(1) if size is None else greatest(size, lit(1))).cast("long")


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)
