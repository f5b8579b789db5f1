"""Seeded, partition-independent pseudo-random numbers.

Spark's ``rand`` depends on partitioning and row order, so shuffles, cuts and
batch positions are drawn from an md5 of the seed, a purpose tag and the row's
key instead.  The same key and seed always give the same value, whatever the
cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 15 hex digits fit a positive signed 64-bit integer.
_HEX_DIGITS = 15
_HASH_RANGE = float(16**_HEX_DIGITS)


def stable_hash(seed: int, tag: str, *keys) -> Column:
    """Non-negative bigint from md5(seed, tag, keys)."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [
        F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("\u0000"))
        for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")


def seeded_uniform(seed: int, tag: str, *keys) -> Column:
    """Uniform double in [0, 1) from the stable hash."""
    return stable_hash(seed, tag, *keys).cast("double") / F.lit(_HASH_RANGE)
