"""Hash the words of many texts at once (NumPy over Arrow string columns)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Texts(NamedTuple):
    """Row values of a key column and the UTF-8 bytes of its texts, text i at ``offsets[i:i + 2]``."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def texts_of(batch: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Column 0 and the texts of column 1 (without NULLs) in slices of about ``most_bytes``.

    A longer text is a slice of its own.
    """
    column = batch.column(1).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield Texts(ids[at:end], data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2^64."""
    if len(_powers[0]) <= n:
        for i, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4 + 1, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes ``values[start:end]``, equal for equal contents wherever they stand."""
    powers, inverses = _powers_up_to(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words after lower-casing A-Z, and where each text's words begin.

    Words are runs of bytes other than ASCII white space; text i has the words
    ``begin[i]:begin[i + 1]``.
    """
    space = SPACE[texts.data]
    edge = np.ones(len(space) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[texts.offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    words = ~space[starts]
    starts, ends = starts[words], ends[words]
    return span_hashes(LOWER[texts.data], starts, ends), np.searchsorted(starts, texts.offsets)
