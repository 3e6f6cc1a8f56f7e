"""Areas under the curve and rank correlations against pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from cellweights.plans import pairs
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_separation_of_the_pair_table(spark, folder):
    path = os.path.join(data_root(), folder)
    table = pairs.prepare_pairs(spark, path).toPandas()
    weight_rank = {r["feature"]: r["rank"] for r in pairs.rank_pair_features(spark, path).collect()}
    found = pairs.rank_features_by_label(spark, path).collect()
    assert [r["feature_idx"] for r in sorted(found)] == [table.columns.get_loc(r["feature"]) - 2 for r in sorted(found)] and len(found) == 37
    for row in found:
        cells = table[[row["feature"], "class"]].dropna()
        ranks, positive = cells.iloc[:, 0].rank(), cells["class"] == 1
        p, n = int(positive.sum()), int((~positive).sum())
        assert (row["n_positive"], row["n_negative"], row["weight_rank"]) == (p, n, weight_rank.get(row["feature"]))
        assert row["auc"] == pytest.approx((ranks[positive].sum() - p * (p + 1) / 2) / (p * n))
    away = [abs(r["auc"] - 0.5) for r in sorted(found, key=lambda r: r["label_rank"])]
    assert away == sorted(away, reverse=True)


def expected(frame):
    ranks, want = frame.rank(), {}
    for at, a in enumerate(frame):
        for b in list(frame)[at + 1 :]:
            both = ranks[[a, b]].dropna()
            varies = len(both) > 1 and both[a].nunique() > 1 and both[b].nunique() > 1
            want[a, b] = (len(both), float(np.corrcoef(both[a], both[b])[0, 1]) if varies else None)
    return want


def test_correlations_of_the_pair_table(spark, data_dir):
    found = {(r["feature_a"], r["feature_b"]): (r["n"], r["correlation"]) for r in pairs.correlate_features(spark, data_dir).collect()}
    raw = pairs.raw_pairs(spark, data_dir).drop("pair_id", "chain_id", "class").toPandas().select_dtypes("number")
    want = expected(raw)
    assert len(found) == 496 and found.keys() == want.keys()
    for key, (n, correlation) in want.items():
        assert found[key] == (n, None if correlation is None else pytest.approx(correlation, abs=1e-9)), key
