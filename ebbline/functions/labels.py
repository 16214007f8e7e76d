"""Column expressions for recoding values, bucketing numbers and transforming strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    regexp_replace,
    upper,
    when,
)


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching case, like a searched SQL ``CASE`` expression."""
    (condition, value), *remaining_cases = cases
    expr = when(condition, value)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def recode(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Replace values using ``mapping``. Null and unmapped values become ``default``."""
    return case_when(((value == old, new) for old, new in mapping.items()), default)


def ordinal_encode(value: Column, levels: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``levels``, or null if it is not listed."""
    return recode(value, {level: index for index, level in enumerate(levels)})


def bucketise(
    value: Column,
    labels_by_upper_bound: Mapping[float, str],
    default: str | None = None,
) -> Column:
    """Return the label of the first bucket whose upper bound is greater than or equal to the value."""
    return case_when(
        ((value <= bound, label) for bound, label in labels_by_upper_bound.items()),
        default,
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings."""
    return text.rlike("|".join(re.escape(substring) for substring in substrings))


def replace_word(text: Column, word: str, replacement: str) -> Column:
    """Replace whole-word matches, ignoring case. Letters, digits and underscores count as word characters."""
    word_character = r"[\p{L}\p{N}_]"
    pattern = f"(?iu)(?<!{word_character}){re.escape(word)}(?!{word_character})"
    # A substring check is much cheaper than the regex and rules out nearly every row.
    may_match = upper(text).contains(word.upper())
    return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(text)


def format_id(prefix: str, number: Column, digits: int) -> Column:
    """Format an ID as the prefix plus the number, zero-padded to at least ``digits`` digits and never truncated."""
    text = number.cast("string")
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(digits)), "0"))
