"""Deterministic pseudo-random values derived from a seed and a row's key columns.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
Use a different ``salt`` for each use case to keep the values independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash for use as a pseudo-random sort key."""
    return xxhash64(lit(seed), lit(salt), *key_cols)


def random_int_below(
    upper_bound: int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a pseudo-random integer in ``[0, upper_bound)``."""
    return pmod(seeded_hash(seed, salt, *key_cols), lit(upper_bound))


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random double in ``[0, 1)``."""
    return shiftrightunsigned(
        seeded_hash(seed, salt, *key_cols), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)
