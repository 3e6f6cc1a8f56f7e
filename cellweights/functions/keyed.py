"""Keyed draws: random numbers that depend only on a row key, never on partitioning.

Every random choice of the jobs (sampling a row, a cell's starting weight, the draws
of the weight search, a row's bucket) is derived from the MD5 of a text key, so that a
rerun, a different partitioning, or another SQL engine reproduces it exactly.

* ``h(t)``  the first 8 hex digits of ``md5(t)`` read as an unsigned 32-bit integer.
* sampling draw of a row:   ``u = (h('<seed>:s:<id>') + 0.5) / 2**32``
* start state of a cell:    ``x0 = h('<seed>:w:<id>:<feature_idx>') mod (2**31 - 2) + 1``
* later draws of a cell:    Park–Miller, ``x' = 48271 * x mod (2**31 - 1)``, ``u = x / (2**31 - 1)``
* bucket of a row:          ``h('<seed>:b:<id>') mod B``
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Park–Miller "minimal standard" generator constants (modulus 2^31 - 1, multiplier 48271).
PM_MODULUS = 2147483647
PM_MULTIPLIER = 48271
TWO_POW_32 = 4294967296.0


def key_text(seed: int, tag: str, *parts: Column) -> Column:
    """``'<seed>:<tag>:<part>:<part>…'``; NULL if any part is NULL."""
    pieces: list[Column] = [F.lit(f"{seed}:{tag}")]
    for p in parts:
        pieces.append(F.lit(":"))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)


def key_hash(text: Column) -> Column:
    """``h(t)``: first 8 hex digits of the MD5 of ``t`` as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def sample_draw(seed: int, key: Column) -> Column:
    """Uniform draw in (0, 1) for sampling the row with id ``key``."""
    return (key_hash(key_text(seed, "s", key)) + F.lit(0.5)) / F.lit(TWO_POW_32)


def cell_start_state(seed: int, key: Column, feature_idx: Column | int) -> Column:
    """Park–Miller start state ``x0`` in [1, 2^31 - 2] of one cell."""
    idx = feature_idx if isinstance(feature_idx, Column) else F.lit(int(feature_idx))
    return F.pmod(key_hash(key_text(seed, "w", key, idx)), F.lit(PM_MODULUS - 1)) + F.lit(1)


def start_weight(x0: Column) -> Column:
    """Weight ``x0 / (2^31 - 1)`` in (0, 1) of a start state."""
    return x0.cast("double") / F.lit(float(PM_MODULUS))


def bucket_of(seed: int, key: Column, n_buckets: int) -> Column:
    """Bucket ``h('<seed>:b:<id>') mod B`` of a row."""
    return F.pmod(key_hash(key_text(seed, "b", key)), F.lit(int(n_buckets))).cast("int")


def key_hash_text(text: str) -> int:
    """Python twin of :func:`key_hash` for tests and small checks."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
