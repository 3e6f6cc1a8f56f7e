"""Nearest-neighbour jobs against brute force on small made-up vectors and on test tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellweights.functions.keyed import key_hash_text
from cellweights.operators.selection import rmhc_bucket, rmhc_select


def _made_up_vectors(spark, n=400, dim=4, seed=3):
    # Made-up vectors: clusters with label noise, plus exact copies carrying both labels.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim)).round(2)
    labels = (x[:, 0] + 0.3 * rng.normal(size=n) > 0).astype(float)
    x[n - 10:] = x[:10]
    labels[n - 5:] = 1 - labels[:5]
    ids = np.arange(1000, 1000 + n, dtype=np.int64)
    rows = [(int(i), float(lab), [float(v) for v in row]) for i, lab, row in zip(ids, labels, x)]
    df = spark.createDataFrame(rows, "vector_id bigint, label double, features array<double>")
    return df, ids, labels, x


def test_rmhc_keeps_a_fixed_share_whatever_the_partitioning(spark):
    df, ids, labels, x = _made_up_vectors(spark)
    keep = rmhc_bucket(ids, labels, x, 0.15, 5, 3, 172134, 0)
    assert len(keep) == 60 and len(set(keep.tolist())) == 60
    a = {r["vector_id"] for r in rmhc_select(df.repartition(1), bucket_rows=150).collect()}
    b = {r["vector_id"] for r in rmhc_select(df.repartition(5), bucket_rows=150).collect()}
    assert a == b and 55 <= len(a) <= 70


def _accuracy_by_loop(x, labels, ids, members, k):
    correct = 0
    for i in range(len(ids)):
        near = sorted((float(((x[i] - x[j]) ** 2).sum()), ids[j], labels[j]) for j in members if j != i)[:k]
        correct += [lab for _, _, lab in near].count(labels[i]) > k // 2
    return correct / len(ids)


@pytest.mark.parametrize("share", [0.03, 0.3])
def test_swap_trials_match_a_plain_loop(share):
    """Vectors on a grid, so that many distances are equal, and few members, so that lists run short."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, 4, size=(120, 2)).astype(float)
    labels, ids = (x[:, 0] + rng.random(120) > 2).astype(float), rng.permutation(900)[:120].astype(np.int64)
    ids.sort()
    draw = lambda text: key_hash_text(f"7:{text}")
    selected = sorted(sorted(range(120), key=lambda i: (draw(f"r:{ids[i]}"), ids[i]))[: math.ceil(share * 120)])
    best, taken = _accuracy_by_loop(x, labels, ids, selected, 3), 0
    for t in range(60):
        outside = [i for i in range(120) if i not in selected]
        trial = list(selected)
        trial[draw(f"m:2:{t}") % len(selected)] = outside[draw(f"c:2:{t}") % len(outside)]
        accuracy = _accuracy_by_loop(x, labels, ids, trial, 3)
        if accuracy > best:
            selected, best, taken = sorted(trial), accuracy, taken + 1
    assert taken >= 2
    assert rmhc_bucket(ids, labels, x, share, 60, 3, 7, 2).tolist() == selected
