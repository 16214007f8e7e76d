"""Column expressions over documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sequence,
    transform,
    when,
)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this binding, an expression used inside an array function's lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def indices(start: Column | int, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(
        array().cast("array<int>")
    )
