"""Fit a sparse ensemble of conjunctive rules on a bounded sample (NumPy).

Small regression trees are boosted on the labels.  Every path from a root to a node is a
rule, a conjunction of comparisons of statistics with thresholds.  A logistic regression
with an L1 penalty then weighs the rules, leaving most of them out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Comparison(NamedTuple):
    """``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: int
    above: bool
    threshold: float


class RuleModel(NamedTuple):
    """Log-odds of label 1: ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    rules: list[tuple[tuple[Comparison, ...], float]]


def _holds(rule: tuple[Comparison, ...], x: np.ndarray) -> np.ndarray:
    held = np.ones(len(x), bool)
    for c in rule:
        held &= (x[:, c.statistic] > c.threshold) == c.above
    return held


def _best_split(x: np.ndarray, pull: np.ndarray, least: int) -> tuple[int, float] | None:
    """Statistic and threshold that separate ``pull`` best, with ``least`` rows on each side."""
    best, found = 1e-9, None
    for j in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, j], np.linspace(0.02, 0.98, 25))):
            above = x[:, j] > cut
            n = int(above.sum())
            if least <= n <= len(x) - least:
                gain = (pull[above].mean() - pull[~above].mean()) ** 2 * n * (len(x) - n) / len(x)
                if gain > best:
                    best, found = gain, (j, float(cut))
    return found


def _grow(x, pull, depth, least, path, rules, values, rows) -> None:
    """Add the rules under ``path`` to ``rules`` and each leaf's mean pull to ``values``."""
    split = _best_split(x[rows], pull[rows], least) if depth and len(rows) >= 2 * least else None
    if split is None:
        values[rows] = pull[rows].mean()
        return
    above = x[rows, split[0]] > split[1]
    for side in (True, False):
        longer = (*path, Comparison(split[0], side, split[1]))
        rules.append(longer)
        _grow(x, pull, depth - 1, least, longer, rules, values, rows[above == side])


def fit_rules(
    x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 3, penalty: float = 0.001, steps: int = 400, seed: int = 7
) -> RuleModel:
    """Rules over the columns of ``x`` for labels ``y`` of 0 and 1.

    With one class only, or too few rows to split, there are no rules and the intercept states the
    odds of the labels (even odds without rows).
    """
    if len(y) == 0 or y.min() == y.max():
        return RuleModel(0.0 if len(y) == 0 else 4.0 * (2.0 * float(y[0]) - 1.0), [])
    rng = np.random.default_rng(seed)
    least, rules, odds = max(5, len(y) // 200), [], np.zeros(len(y))
    for _ in range(trees):
        rows = np.flatnonzero(rng.random(len(y)) < min(1.0, 4000 / len(y)))
        pull, values, grown = y - 1 / (1 + np.exp(-odds)), np.zeros(len(y)), []
        _grow(x, pull, depth, least, (), grown, values, rows)
        for rule in grown:
            held = _holds(rule, x)
            odds[held] += 0.5 * pull[held].mean() if held.any() else 0.0
        rules += grown
    rules = list(dict.fromkeys(rules))
    if not rules:
        return RuleModel(float(np.log(y.sum() / (len(y) - y.sum()))), [])
    held = np.stack([_holds(rule, x) for rule in rules], 1).astype(np.float32)
    weights, intercept = _lasso(held, y, penalty, steps)
    return RuleModel(intercept, [(r, float(w)) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-4])


def _lasso(held: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """L1-penalized logistic weights by accelerated proximal gradient steps; a free intercept."""
    data = np.hstack([held, np.ones((len(held), 1), np.float32)])
    rate = 4.0 / max(np.linalg.eigvalsh(data.T @ data / len(data))[-1], 1e-9)
    now = ahead = np.zeros(data.shape[1], np.float32)
    speed = 1.0
    for _ in range(steps):
        slope = data.T @ (1 / (1 + np.exp(-(data @ ahead))) - y).astype(np.float32) / len(y)
        moved = ahead - rate * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, now, speed = moved + (speed - 1) / faster * (moved - now), moved, faster
    return now[:-1], float(now[-1])
