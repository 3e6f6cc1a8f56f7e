"""Sorted hash arrays in a folder that all workers see, looked up through memory maps.

Hashes have 48 bits.  They are spread over shards by range, and each shard is one sorted array, so a
lookup is a binary search.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

import numpy as np

HASH_BITS = 48


def shared_folder(path: str) -> str:
    """The mounted folder that ``path``, a plain path or a ``file:`` URI, names; made if missing."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory maps need a folder mounted on every worker, not {path}")
    folder = unquote(parts.path)
    os.makedirs(folder, exist_ok=True)
    return folder


def short(hashes: np.ndarray) -> bytes:
    """``hashes`` in six bytes each."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def long(data: bytes) -> np.ndarray:
    """Undo :func:`short`."""
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard that holds each hash."""
    return ((hashes >> np.uint64(16)) * np.uint64(shards) >> np.uint64(HASH_BITS - 16)).astype(np.int64)


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct ``keys``, the row each first stood in, and sums of ``values`` per key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], order[first], *[np.add.reduceat(v[order], first) if len(keys) else v for v in values]


def save_shard(folder: str, kind: str, shard: int, **arrays: np.ndarray) -> None:
    """Write the arrays of one shard; a task that runs twice writes the same again."""
    for name, array in arrays.items():
        path = os.path.join(folder, f"{kind}-{shard:06d}-{name}.npy")
        part = f"{path}.{uuid.uuid4().hex}"
        with open(part, "wb") as file:
            np.save(file, array)
        os.replace(part, path)


def load_array(folder: str, kind: str, name: str, shard: int) -> np.ndarray:
    """The memory-mapped array ``name`` of one shard of ``kind``."""
    return np.load(os.path.join(folder, f"{kind}-{shard:06d}-{name}.npy"), mmap_mode="r")


def load_arrays(folder: str, kind: str, name: str, shards: int) -> list[np.ndarray]:
    """The memory-mapped array ``name`` of every shard of ``kind``."""
    return [load_array(folder, kind, name, i) for i in range(shards)]


class SortedShards:
    """Rows of values by sorted keys, in shards."""

    def __init__(self, folder: str, kind: str, values: str, shards: int):
        self.keys = load_arrays(folder, kind, "keys", shards)
        self.values = load_arrays(folder, kind, values, shards)

    def find(self, keys: np.ndarray, shard: np.ndarray, unknown: int = 0) -> np.ndarray:
        """The row of each of ``keys`` in its ``shard``; filled with ``unknown`` where there is none."""
        out = np.full((len(keys), *self.values[0].shape[1:]), unknown, np.int64)
        order = np.lexsort((keys, shard))
        for i, rows in enumerate(np.split(order, np.searchsorted(shard[order], np.arange(1, len(self.keys))))):
            known, wanted = self.keys[i], keys[rows]
            if len(rows) and len(known):
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                hit = known[at] == wanted
                out[rows[hit]] = self.values[i][at[hit]]
        return out
