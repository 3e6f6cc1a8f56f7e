"""Suffix arrays of byte strings and their common prefixes (NumPy)."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, most: int | None = None) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in lexical order, an end before any byte.

    Suffixes that share their first ``most`` bytes may stand in any order.

    Larsson-Sadakane refinement: suffixes are sorted by their first bytes, and each group that is
    still tied is sorted by the ranks of what follows, which doubles the length compared.  A
    suffix's rank is the place where its group begins, so sorted suffixes are not touched again.
    """
    n = len(text)
    digits = np.zeros(n + 8, np.uint64)
    digits[:n] = text.astype(np.uint64) + np.uint64(1)
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = key << np.uint64(9) | digits[i : i + n]
    order = np.argsort(key)
    ranks = np.zeros(2 * n + 8, np.int64)

    def rank(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank the suffixes at ``places`` by sorted ``keys``; the places still tied."""
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = np.flatnonzero(new)
        ranks[order[places]] = places[first][np.cumsum(new) - 1] + 1
        return places[np.repeat(np.diff(np.r_[first, len(keys)]) > 1, np.diff(np.r_[first, len(keys)]))]

    tied, compared = (rank(np.arange(n), key[order]) if n else np.zeros(0, np.int64)), 7
    while len(tied) and (most is None or compared < most):
        suffixes = order[tied]
        keys = ranks[suffixes] << 31 | ranks[np.minimum(suffixes + compared, n)]
        sort = np.argsort(keys)
        order[tied] = suffixes[sort]
        tied, compared = rank(tied, keys[sort]), 2 * compared
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, lanes: int | None = None, most: int | None = None) -> np.ndarray:
    """For each place of the suffix array ``order``, the bytes shared with the suffix before it.

    Kasai's method: going through the text, a suffix shares at most one byte less than the one
    that starts a byte earlier did, so the comparison goes on from there.  ``lanes`` stretches of
    the text advance side by side.  With ``most``, no more bytes than that are compared or counted, and
    neighbours are compared eight bytes at a time instead.
    """
    n = len(text)
    if most is not None:
        return _common_prefixes_up_to(text, order, most)
    lanes = lanes or max(64, n // 512)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    padded = np.r_[text.astype(np.int16), np.full(1, -1, np.int16)]
    steps = -(-n // lanes)
    shared, by_start = np.zeros(lanes, np.int64), np.zeros(n, np.int64)
    for step in range(steps):
        at = np.arange(step, n, steps)
        shared = np.maximum(shared[: len(at)] - 1, 0)
        other, going = before[at], np.arange(len(at))
        while len(going):
            a, b = at[going] + shared[going], other[going] + shared[going]
            going = going[(np.maximum(a, b) < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])]
            shared[going] += 1
        by_start[at] = shared
    return by_start[order]


def _common_prefixes_up_to(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    n = len(text)
    eight = np.ndarray(n, "<u8", np.r_[text, np.zeros(8, np.uint8)], strides=(1,))
    shared = np.zeros(n, np.int64)
    # The later of two suffixes in the text is the shorter one, and ends what they can share.
    room = np.minimum(n - np.maximum(order[1:], order[:-1]), most)
    going = np.arange(1, n)
    for done in range(0, most, 8):
        going = going[room[going - 1] > done]
        differ = eight[order[going] + done] ^ eight[order[going - 1] + done]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64) >> 3)
        shared[going] = np.minimum(done + equal, room[going - 1])
        going = going[differ == 0]
    return shared
