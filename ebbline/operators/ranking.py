"""Compute global row numbers, running totals and slices without a single-partition sort.

Rows are split into ranges of roughly equal size using a sample of the sort keys. Each range is sorted
independently and offset by the totals of the preceding ranges. The boundaries are embedded in the query plan as
literals, so a row's range depends only on its key and is deterministic across task retries.

Sorting is always ascending with nulls first; negate a numeric key to sort descending. Sort keys must be unique,
which also prevents a frequent leading value from skewing one range.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    lit,
    sort_array,
    struct,
    to_json,
)

from ebbline.functions.arithmetic import array_constant, flag
from ebbline.functions.labels import format_id

SortOrder = Sequence[Column | str]

ROWS_PER_RANGE = 500_000
MIN_RANGES = 32
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16


def with_range_id(
    rows: DataFrame, order: SortOrder, output_col: str, size: int | None = None
) -> DataFrame:
    """Add each row's 0-based range ID. Pass ``size`` if the row count is already known."""
    size = rows.count() if size is None else size
    num_ranges = min(max(math.ceil(size / ROWS_PER_RANGE), MIN_RANGES), MAX_RANGES)
    sample_df = rows.sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / max(size, 1)), seed=0
    )
    return _assign_ranges(
        rows,
        order,
        _get_range_boundaries(sample_df, order, keep_every=SAMPLES_PER_RANGE),
        output_col,
    )


def with_running_totals(
    rows: DataFrame,
    order: SortOrder,
    counts: Mapping[str, Column],
    size: int | None = None,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression in ``counts``."""
    ranged_df = with_range_id(rows, order, "_range", size)
    return _add_running_totals(
        ranged_df, order, counts, _get_range_offsets(ranged_df, counts)
    )


def with_row_number(
    rows: DataFrame, order: SortOrder, output_col: str, size: int | None = None
) -> DataFrame:
    """Add a consecutive, 1-based row number."""
    return with_running_totals(rows, order, {output_col: lit(1)}, size)


def with_surrogate_key(
    rows: DataFrame, order: SortOrder, output_col: str, prefix: str
) -> DataFrame:
    """Add a surrogate key made of ``prefix`` and the row number, zero-padded to the width of the row count."""
    row_count = rows.count()
    numbered_df = with_row_number(rows, order, output_col, row_count)
    return numbered_df.withColumn(
        output_col, format_id(prefix, col(output_col), digits=len(str(row_count)))
    )


def with_slice_id(
    rows: DataFrame, order: SortOrder, sizes: Sequence[int], output_col: str
) -> DataFrame:
    """Add a 0-based slice ID that splits the ordered rows into consecutive slices of exactly the given sizes.

    The sizes must sum to the row count. Only the keys in ranges that contain a slice boundary are sorted; the
    rows themselves are not shuffled.
    """
    slice_ends = [end for end in accumulate(sizes[:-1]) if end > 0]
    row_counter = {"_position": lit(1)}
    ranged_df = with_range_id(rows, order, "_range", sum(sizes))
    offsets = _get_range_offsets(ranged_df, row_counter)
    in_boundary_range = col("_range").isin(
        [bisect_left(offsets["_position"], end) - 1 for end in slice_ends]
    )
    numbered_df = _add_running_totals(
        ranged_df.filter(in_boundary_range), order, row_counter, offsets
    )

    # Emit a boundary row once for each slice that ends at it, so that empty slices keep their IDs.
    matching_ends = F.filter(
        array_constant(slice_ends, "bigint"), lambda end: end == col("_position")
    )
    boundaries = _get_range_boundaries(
        numbered_df.withColumn("_end", explode(matching_ends)), order, keep_every=1
    )
    num_leading_empty = len(sizes) - 1 - len(slice_ends)
    return _assign_ranges(rows, order, boundaries, output_col).withColumn(
        output_col, col(output_col) + num_leading_empty
    )


def _sort_key(order: SortOrder) -> Column:
    sort_cols = (col(column) if isinstance(column, str) else column for column in order)
    return struct(
        *(column.alias(f"k{index}") for index, column in enumerate(sort_cols))
    )


def _get_range_boundaries(
    small_df: DataFrame, order: SortOrder, keep_every: int
) -> list[dict]:
    """Collect every ``keep_every``-th sort key, in order. The input must be of bounded size."""
    sorted_keys = sort_array(collect_list(_sort_key(order)))
    boundaries = F.filter(sorted_keys, lambda _, index: (index + 1) % keep_every == 0)
    return json.loads(small_df.agg(to_json(boundaries)).first()[0])


def _assign_ranges(
    rows: DataFrame, order: SortOrder, boundaries: list[dict], output_col: str
) -> DataFrame:
    """Count the boundaries that sort before each row, using a binary search with one projection per step."""
    search_df = rows.withColumns({"_key": _sort_key(order), output_col: lit(0)})
    key_type = search_df.schema["_key"].dataType.simpleString()
    for height in reversed(range(len(boundaries).bit_length())):
        pivots = array_constant(
            boundaries[2**height - 1 :: 2 ** (height + 1)], key_type
        )
        search_df = search_df.withColumn(
            output_col,
            2 * col(output_col) + flag(get(pivots, output_col) < col("_key")),
        )
    # The explode blocks predicate pushdown. A filter pushed through these projections would double in size at each.
    return search_df.withColumn(output_col, explode(array(output_col))).drop("_key")


def _get_range_offsets(
    ranged_df: DataFrame, counts: Mapping[str, Column]
) -> dict[str, list[int]]:
    """Return the exclusive prefix sums of each count, indexed by range ID."""
    totals_df = ranged_df.groupBy("_range").agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )
    totals_by_range = {row["_range"]: row for row in totals_df.collect()}
    range_ids = range(max(totals_by_range, default=0) + 1)
    return {
        name: list(
            accumulate(
                (
                    totals_by_range[r][name] if r in totals_by_range else 0
                    for r in range_ids
                ),
                initial=0,
            )
        )
        for name in counts
    }


def _add_running_totals(
    ranged_df: DataFrame,
    order: SortOrder,
    counts: Mapping[str, Column],
    offsets: Mapping[str, list[int]],
) -> DataFrame:
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: get(array_constant(offsets[name], "bigint"), "_range")
        + F.sum(count).over(window)
        for name, count in counts.items()
    }
    return ranged_df.withColumns(running_totals).drop("_range")
