"""Learn a partitioning of vectors and a classifier that routes queries to it (NumPy).

The nearest-neighbour graph of a sample is cut into balanced parts so that neighbours stay
together.  A small neural network then learns, from a vector alone, in which parts its
neighbours lie.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Router(NamedTuple):
    """One hidden layer over standardized vectors; ``probes`` is how many parts a query should visit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    probes: int

    def parts(self, x: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of every row, most probable first."""
        inner = np.maximum((x - self.mean) / self.scale @ self.hidden + self.hidden_bias, 0)
        return np.argsort(-(inner @ self.out + self.out_bias), axis=1, kind="stable")[:, :n]


def neighbour_graph(x: np.ndarray, k: int, block: int = 512) -> np.ndarray:
    """Row numbers of the ``k`` nearest other rows of every row."""
    squares, found = (x * x).sum(1), []
    for at in range(0, len(x), block):
        far = squares - 2 * x[at : at + block] @ x.T
        far[np.arange(len(far)), at + np.arange(len(far))] = np.inf
        found.append(np.argpartition(far, k, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for every row, none over a twentieth above the mean size, with few edges cut.

    Starts from halves along the widest direction, then moves rows, surest first, to the part
    that most of their neighbours are in while it has room.
    """
    labels, todo = np.zeros(len(x), np.int64), [(np.arange(len(x)), 0, parts)]
    while todo:
        rows, first, n = todo.pop()
        if n == 1:
            labels[rows] = first
            continue
        centred = x[rows] - x[rows].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, half = rows[np.argsort(along, kind="stable")], n // 2
        cut = len(rows) * half // n
        todo += [(order[:cut], first, half), (order[cut:], first + half, n - half)]
    room = int(np.ceil(1.05 * len(x) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), np.float32)
        for column in graph.T:
            np.add.at(votes, (np.arange(len(x)), labels[column]), 1)
        votes[np.arange(len(x)), labels] += 0.5
        ranked = np.argsort(-votes, axis=1, kind="stable")
        surest = np.argsort(-votes.max(1), kind="stable")
        sizes = np.zeros(parts, np.int64)
        for row in surest:
            part = next(p for p in ranked[row] if sizes[p] < room)
            labels[row] = part
            sizes[part] += 1
    return labels


def fit_router(x: np.ndarray, parts: int, k: int = 10, recall: float = 0.97, width: int = 128, epochs: int = 25, seed: int = 3) -> Router:
    """Router over ``parts`` parts, learned from the rows of ``x``.

    An eighth of the rows, at most 512, is kept apart.  ``probes`` is the least number of parts that holds
    ``recall`` of their ``k`` nearest neighbours in the sample.  With too few rows to learn from,
    every query visits every part.
    """
    mean, scale = x.mean(0), x.std(0) + 1e-9
    rng = np.random.default_rng(seed)
    dims = x.shape[1]
    hidden, out = rng.normal(0, dims**-0.5, (dims, width)), np.zeros((width, parts))
    weights = [hidden, np.zeros(width), out, np.zeros(parts)]
    if parts == 1 or len(x) < 16 * k:
        return Router(mean, scale, *weights, probes=parts)
    order = rng.permutation(len(x))
    apart = min(len(x) // 8, 512)
    held, learned = order[:apart], order[apart:]
    graph = neighbour_graph(x[learned], k)
    labels = balanced_parts(x[learned], graph, parts)
    wanted = np.eye(parts)[labels[graph]].mean(1) * 0.7 + np.eye(parts)[labels] * 0.3
    data = (x[learned] - mean) / scale
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // 256)):
            step += 1
            inner = np.maximum(data[rows] @ weights[0] + weights[1], 0)
            odds = inner @ weights[2] + weights[3]
            odds = np.exp(odds - odds.max(1, keepdims=True))
            wrong = (odds / odds.sum(1, keepdims=True) - wanted[rows]) / len(rows)
            back = (wrong @ weights[2].T) * (inner > 0)
            slopes = [data[rows].T @ back, back.sum(0), inner.T @ wrong, wrong.sum(0)]
            for w, m, v, g in zip(weights, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    router = Router(mean, scale, *weights, probes=parts)
    return router._replace(probes=_probes(router, x, held, k, recall, parts))


def _probes(router: Router, x: np.ndarray, held: np.ndarray, k: int, recall: float, parts: int) -> int:
    homes = router.parts(x, 1)[:, 0]
    squares = (x * x).sum(1)
    far = squares - 2 * x[held] @ x.T
    far[np.arange(len(held)), held] = np.inf
    near = np.argpartition(far, k, axis=1)[:, :k]
    visited = router.parts(x[held], parts)
    places = np.argsort(visited, axis=1)[np.arange(len(held))[:, None], homes[near]]
    share = np.cumsum(np.bincount(places.ravel(), minlength=parts)) / places.size
    return int(np.searchsorted(share, recall) + 1)
