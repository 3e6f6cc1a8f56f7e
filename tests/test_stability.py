"""Ranks over repeated balancings against separate runs of the ranking job."""

from __future__ import annotations

import os

import pytest

from cellweights.plans import pairs
from cellweights.plans.weighing import rank_value_frame, value_frame
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rank_spread_equals_separate_runs(spark, folder):
    path = os.path.join(data_root(), folder)
    prepared = pairs.prepared_pairs(spark, path)
    features = pairs.pair_features(prepared)
    vf = value_frame(prepared, pairs.KEY, features)
    ranks = {name: [] for name in features}
    for seed in (1, 2, 3):
        for row in rank_value_frame(spark, vf, pairs.KEY, len(features), names=features, seed=seed).collect():
            ranks[row["feature"]].append(row["rank"])
    got = {r["feature"]: r for r in pairs.feature_rank_stability(spark, path, runs=3).collect()}
    assert got.keys() == ranks.keys()
    for name, of in ranks.items():
        row = got[name]
        assert (row["best_rank"], row["worst_rank"]) == (min(of), max(of))
        assert row["mean_rank"] == pytest.approx(sum(of) / 3)
        assert features[row["feature_idx"]] == name
