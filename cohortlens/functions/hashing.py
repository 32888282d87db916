"""Deterministic per-row draws.

All randomness in the library is a hash of ``salt:key``: the first eight hex
digits of its MD5, read as an unsigned 32-bit integer.  A draw therefore
depends only on the row's key, never on partitioning, task order or retries,
which keeps splits and samples identical across reruns and executor losses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(salt: str, key: Column | str) -> Column:
    """``int('0x' + md5(salt + ':' + key)[:8])`` as a long in [0, 2^32)."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def uniform01(salt: str, key: Column | str) -> Column:
    """``hash32(salt, key) / 2^32``, a draw in [0, 1)."""
    return hash32(salt, key) / F.lit(float(2 ** 32))
