"""Deterministic random numbers derived from a seed and a row key.

Spark's ``rand`` depends on partitioning and row order, so task retries or a different file layout
can change its output. These hash-based values are stable in both cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 12345

_HEX_DIGITS = 13


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) from the first 52 bits of ``md5("salt:seed:key")``.

    Different salts give independent values, and any SQL engine can reproduce them.
    """
    digest = F.md5(F.concat_ws(":", F.lit(f"{salt}:{seed}"), *key_cols))
    return (
        F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
        / 16.0**_HEX_DIGITS
    )


def random_bits(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash for use as a random sort key or a per-row RNG seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
