"""Karmarkar-Karp differencing: split numbers into ``k`` sets of nearly equal sums."""

from __future__ import annotations

import heapq
from itertools import count


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Partition ``range(len(sizes))`` into ``k`` sets with nearly equal sums of ``sizes``.

    Each number starts as a partial partition with one filled set.  The two partial
    partitions with the widest spread between largest and smallest set are merged again
    and again, the largest sets of one meeting the smallest of the other.  Only filled
    sets are stored, largest first.  No sizes give ``k`` empty sets; ties are broken by order.
    """
    order = count()
    heap = [(-size, next(order), [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        ours, theirs = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(ours) + len(theirs) - k)
        at = len(ours) - shared
        met = [
            (a[0] + b[0], (a[1], b[1]))
            for a, b in zip(ours[at:], reversed(theirs[len(theirs) - shared :]), strict=True)
        ]
        merged = sorted(ours[:at] + met + theirs[: len(theirs) - shared], key=lambda s: -s[0])
        least = merged[-1][0] if len(merged) == k else 0
        if least:
            merged = [(size - least, members) for size, members in merged]
        heapq.heappush(heap, (-merged[0][0], next(order), merged))
    found = [_flat(members) for _, members in heap[0][2]] if heap else []
    return found + [[] for _ in range(k - len(found))]


def _flat(members: tuple) -> list[int]:
    out, stack = [], [members]
    while stack:
        top = stack.pop()
        for x in top:
            if isinstance(x, tuple):
                stack.append(x)
            else:
                out.append(x)
    return out


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal sets of ``sizes`` of at most ``capacity`` each, as few as the differencing finds.

    The count starts at the least that could hold everything and rises, by the share that the
    fullest window exceeds the capacity, until every window fits.
    """
    k = -(-sum(sizes) // capacity)
    while True:
        found = difference(sizes, k)
        fullest = max((sum(sizes[i] for i in w) for w in found), default=0)
        if fullest <= capacity:
            return [w for w in found if w]
        k += max(1, int(k * (fullest / capacity - 1) / 2))
