"""Random mutation hill climbing (RMHC) instance selection, bucket by bucket.

RMHC keeps a fixed-size subset ``S`` of labelled rows: start from ``ceil(fraction * n)``
rows; in each iteration swap one member of ``S`` for one row outside it and keep the
swap only if the k-nearest-neighbour accuracy of ``S`` on all rows improves (a row never
counts itself as a neighbour).  The first accuracy needs the distances of every row to every
member, so the table is split into hashed buckets of bounded size and each bucket is
selected on its own (``groupBy(bucket).applyInPandas``): work per task is bounded by
the bucket size, not by the table.  A swap changes one member, so every later trial measures only
the distances to that one and corrects each row's list of nearest members.

All choices are keyed draws on the seed, bucket and iteration, so the result does not
depend on partitioning.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.functions.keyed import bucket_of
from cellweights.operators.neighbours import k_smallest, squared_distances

TILE_CELLS = 4_000_000
SPARE_NEIGHBOURS = 8


def _h(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


@dataclass(frozen=True)
class Nearest:
    """The first nearest members of every row, by ``(distance, id)``: row indexes and distances.

    Lists are a little longer than the votes need, so that most outlast a few lost members.  Behind
    the last one known, ``distance`` is infinite.
    """

    member: np.ndarray
    distance: np.ndarray

    @staticmethod
    def of(x: np.ndarray, ids: np.ndarray, members: np.ndarray, k: int, rows: np.ndarray | None = None) -> Nearest:
        """Measured from scratch for ``rows`` (all rows unless given)."""
        rows = np.arange(len(ids)) if rows is None else rows
        width = k + SPARE_NEIGHBOURS
        member, distance = np.zeros((len(rows), width), np.int64), np.full((len(rows), width), np.inf)
        step = max(1, TILE_CELLS // max(1, len(members)))
        for s in range(0, len(rows), step):
            some = rows[s:s + step]
            d = squared_distances(x[some], x[members])
            d[some[:, None] == members[None, :]] = np.inf
            order = k_smallest(d, ids[members], width)
            member[s:s + step, :order.shape[1]] = members[order]
            distance[s:s + step, :order.shape[1]] = np.take_along_axis(d, order, axis=1)
        return Nearest(member, distance)

    def swapped(self, x: np.ndarray, ids: np.ndarray, members: np.ndarray, gone: int, new: int, k: int) -> Nearest:
        """The lists after member ``gone`` made way for ``new``; ``members`` are those after the swap."""
        kept = np.where(self.member == gone, np.inf, self.distance)
        d = squared_distances(x, x[[new]])[:, 0]
        d[new] = np.inf
        # Members beyond the last known one are unknown, so a new one farther than that has no sure place.
        known = np.isfinite(kept)
        last = np.where(known.any(axis=1), kept.shape[1] - 1 - known[:, ::-1].argmax(axis=1), 0)[:, None]
        last_d, last_id = np.take_along_axis(kept, last, axis=1)[:, 0], ids[np.take_along_axis(self.member, last, axis=1)[:, 0]]
        fits = known.any(axis=1) & ((d < last_d) | ((d == last_d) & (ids[new] < last_id)))
        distance = np.column_stack([kept, np.where(fits, d, np.inf)])
        member = np.column_stack([self.member, np.full(len(ids), new)])
        order = np.lexsort((ids[member], distance), axis=1)[:, :kept.shape[1]]
        member, distance = np.take_along_axis(member, order, axis=1), np.take_along_axis(distance, order, axis=1)
        short = np.flatnonzero(~np.isfinite(distance[:, k - 1]))
        if len(short):
            again = Nearest.of(x, ids, members, k, short)
            member[short], distance[short] = again.member, again.distance
        return Nearest(member, distance)

    def accuracy(self, labels: np.ndarray, k: int) -> float:
        """Share of rows whose k nearest members vote their label."""
        votes = np.isfinite(self.distance[:, :k]) & (labels[self.member[:, :k]] == labels[:, None])
        return float(np.sum(votes.sum(axis=1) >= k // 2 + 1)) / len(labels)


def rmhc_bucket(ids: np.ndarray, labels: np.ndarray, x: np.ndarray, fraction: float, iterations: int, k: int,
                seed: int, bucket: int) -> np.ndarray:
    """Indexes of the rows RMHC selects in one bucket (rows given in ascending id order)."""
    n = len(ids)
    m = min(n, max(1, math.ceil(fraction * n)))
    draws = np.array([_h(f"{seed}:r:{i}") for i in ids], dtype=np.int64)
    selected = np.sort(np.lexsort((ids, draws))[:m])
    if m == n:
        return selected
    near = Nearest.of(x, ids, selected, k)
    best = near.accuracy(labels, k)
    for t in range(iterations):
        outside = np.setdiff1d(np.arange(n), selected)
        pos = _h(f"{seed}:m:{bucket}:{t}") % m
        cand = outside[_h(f"{seed}:c:{bucket}:{t}") % len(outside)]
        trial = selected.copy()
        trial[pos] = cand
        trial.sort()
        swapped = near.swapped(x, ids, trial, selected[pos], cand, k)
        acc = swapped.accuracy(labels, k)
        if acc > best:
            selected, best, near = trial, acc, swapped
    return selected


def rmhc_select(rows: DataFrame, fraction: float = 0.15, iterations: int = 5, k: int = 3, seed: int = 172134,
                bucket_rows: int = 5_000) -> DataFrame:
    """``(vector_id, label, features, bucket)`` of the rows selected in every bucket.

    ``rows`` has ``vector_id``, ``label`` and ``features`` without NULLs.  There are
    ``max(1, ceil(n / bucket_rows))`` buckets, a row's bucket being a keyed hash of its id.
    """
    n = rows.count()
    buckets = max(1, math.ceil(n / bucket_rows))
    tagged = rows.select("vector_id", "label", "features").withColumn(
        "bucket", bucket_of(seed, F.col("vector_id"), buckets)
    )

    def select(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vector_id", kind="stable")
        ids = pdf["vector_id"].to_numpy(dtype=np.int64)
        labels = pdf["label"].to_numpy(dtype=np.float64)
        x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        bucket = int(pdf["bucket"].iloc[0])
        keep = rmhc_bucket(ids, labels, x, fraction, iterations, k, seed, bucket)
        return pd.DataFrame({"vector_id": ids[keep], "label": labels[keep], "features": list(x[keep]),
                             "bucket": np.full(len(keep), bucket, np.int32)})

    return tagged.groupBy("bucket").applyInPandas(select, "vector_id bigint, label double, features array<double>, bucket int")
