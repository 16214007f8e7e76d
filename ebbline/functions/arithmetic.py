"""Rate and arithmetic helpers that are safe to use on empty groups."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def fraction_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is zero or null."""
    return percent(current - previous, previous)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving ``log1p`` transform, symmetric around zero."""
    return signum(value) * log1p(F.abs(value))


def split_for_stable_sum(value: Column) -> tuple[Column, Column]:
    """Split a double into a multiple of 1/1024 and a residual, to be summed separately and then added.

    A floating-point sum rounds at every step, so its last digits depend on row order. For monetary amounts,
    each part has few enough significant digits to be summed exactly, which makes the total deterministic.
    """
    coarse = rint(value * 1024) / 1024
    return coarse, nanvl(value - coarse, lit(0.0))


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate expression that checks whether a group has more than one distinct value.

    Standard deviation is unreliable for this because merging partial aggregates introduces rounding error.
    """
    return F.min(value) < F.max(value)


def array_constant(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON string, which is much cheaper than one literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
