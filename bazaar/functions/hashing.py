"""Stable keyed uniform numbers for randomisation and sampling.

``u = int(first 16 hex digits of sha256(f"{seed}:{key}"), 16) / 2**64``.  The value depends
only on the seed and the key text, so every run and every cluster draws the same number.
The hex prefix is converted with ``conv`` to an unsigned decimal string and cast straight
to double: a ``bigint`` cast would overflow for half of all keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_64 = 18446744073709551616.0


def hash_uniform(key: Column | str, seed: int | str) -> Column:
    """Uniform number in [0, 1) from ``seed`` and the key's text; NULL for a NULL key."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), k.cast("string")), 256)
    unsigned = F.conv(F.substring(digest, 1, 16), 16, 10)
    return unsigned.cast("double") / F.lit(TWO_POW_64)
