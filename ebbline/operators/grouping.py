"""Select rows and values per group.

Each operator partially aggregates within every input partition before the shuffle, so even a heavily skewed
group shuffles no more data than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    first,
    get,
    is_valid_utf8,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from ebbline.operators.frames import alias_columns
from ebbline.session import materialise

_SEPARATOR, _NULL = "\x1f", "\x1e"

# Maximum number of 64-bit words in the hash bitmap, which is broadcast to every executor.
_BITMAP_WORDS = 2**20


def filter_candidate_groups(
    rows: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Prefilter to the groups that may satisfy ``condition``, keeping all rows of each.

    Only key hashes are shuffled, and the matching ones are recorded in a bounded bitmap, as in a Bloom filter. Hash
    collisions cause false positives, so a saturated bitmap costs time but never drops a matching group.

    Args:
        condition: A monotonic boolean aggregate: once true for a group, it stays true as rows are added.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    word_index = pmod(shiftright("_hash", 6), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    candidates_df = (
        hashed_df.groupBy("_hash").agg(condition.alias("_suspect")).filter("_suspect")
    )
    bitmap_df = materialise(
        candidates_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_marks")
        )
    )
    joined_df = hashed_df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    is_candidate = coalesce("_marks", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_candidate).select(*rows.columns)


def aggregate_distinct_rows(
    rows: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Group by many string columns, treating nulls as equal, and return the aggregates followed by the columns.

    The columns are packed into one delimited string, which halves memory use and shuffle size compared with dozens
    of short strings. Rows that would not round-trip through this encoding also carry their original columns.

    Aggregating a struct makes Spark use sort-based aggregation. List low-cardinality columns first so that
    similar rows are adjacent and compress much better, both in this shuffle and downstream.
    """
    raw_text = concat_ws(" ", *columns)
    is_unsafe = (
        raw_text.contains(_SEPARATOR)
        | raw_text.contains(_NULL)
        | ~is_valid_utf8(raw_text)
    )
    packed_key = concat_ws(
        _SEPARATOR, *(coalesce(name, lit(_NULL)) for name in columns)
    )
    packed_df = rows.withColumns(
        {"_text": packed_key, "_unsafe": when(is_unsafe, struct(*columns))}
    )
    aggregated_df = packed_df.groupBy("_text", "_unsafe").agg(
        first("_unsafe").alias("_whole"), *alias_columns(aggregates)
    )
    split_df = aggregated_df.select(
        *aggregates, "_whole", split("_text", _SEPARATOR).alias("_parts")
    )

    def unpack_column(index: int, name: str) -> Column:
        original = col("_whole")
        part = get("_parts", index)
        return (
            when(original.isNotNull(), original[name])
            .when(part != _NULL, part)
            .alias(name)
        )

    return split_df.select(
        *aggregates, *(unpack_column(index, name) for index, name in enumerate(columns))
    )


def first_per(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``order`` and ``columns`` from the first row per key, sorted by ``order``, plus any aggregates."""
    return _select_row_per_key(rows, key, F.min(struct(*order, *columns)), aggregates)


def last_per_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`first_per`, but return the last row per key. Nulls sort first."""
    return _select_row_per_key(rows, key, F.max(struct(*order, *columns)), aggregates)


def _select_row_per_key(
    rows: DataFrame, key: str, row_selector: Column, aggregates: dict[str, Column]
) -> DataFrame:
    aggregated_df = rows.groupBy(key).agg(
        row_selector.alias("_picked"), *alias_columns(aggregates)
    )
    return aggregated_df.select(key, "_picked.*", *aggregates)


def most_frequent(value: str, count: str) -> Column:
    """Aggregate value counts to their mode, ignoring nulls and breaking ties by the smallest value."""
    sort_key = struct((-col(count)).alias("rarity"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), sort_key))["value"]


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark applies this rank filter both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", row_number).filter(col("position") <= limit)


def top_n(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted ascending by ``order``, with a 1-based ``position`` column."""
    entry = struct(struct(*order).alias("order"), struct(*rows.columns).alias("row"))
    top_df = (
        rows.orderBy(*order)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_df.select(posexplode("entries")).select(
        (col("pos") + 1).alias("position"), "col.row.*"
    )
