"""The per-cell weight search: chunking, resuming, convergence and the lagged law."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellweights.operators.resumable import resumable_search, saved_steps
from cellweights.plans import pairs
from cellweights.plans.weighing import (
    balance_and_cut,
    balanced,
    value_frame,
    with_start_states,
)
from cellweights.session import work_root
from tests.compare import spark_rows


def _start(spark, data_dir):
    prepared = pairs.prepared_pairs(spark, data_dir)
    features = pairs.pair_features(prepared)
    vf = value_frame(prepared, "pair_id", features)
    bal = balance_and_cut(vf, len(features))
    kept = balanced(vf, "pair_id", bal)
    return with_start_states(kept, "pair_id", len(features)), bal.stats.require_positive_cut(), len(features)


def _searched_by_loop(v, x, cut, steps, mode, on_tie):
    """One cell, step by step in plain numbers; None is a voided weight."""
    w, lo, hi = x / 2147483647, 0.0, 1.0
    res = w * v
    for _ in range(steps):
        x = 48271 * x % 2147483647
        u, before = x / 2147483647, (w, lo, hi)
        if res is not None and res > cut:
            hi = w
        elif res is not None and res < cut:
            lo = w
        elif on_tie == "null":
            w = res = None
            continue
        if mode == "lagged":
            w, res = before[1] + (before[2] - before[1]) * u, before[0] * v
        else:
            w = lo + (hi - lo) * u
            res = w * v
    return w


def test_resumed_search_ends_as_uninterrupted(spark, data_dir):
    start, cut, n = _start(spark, data_dir)
    root = work_root(spark)
    whole = resumable_search(spark, start, cut, 300, "sequential", f"{root}/state-{uuid.uuid4().hex}", every=100)
    state_dir = f"{root}/state-{uuid.uuid4().hex}"
    stopped = resumable_search(spark, start, cut, 300, "sequential", state_dir, every=100, stop_after=100)
    assert saved_steps(spark, state_dir) == [0, 100]
    resumed = resumable_search(spark, start, cut, 300, "sequential", state_dir, every=100)
    assert saved_steps(spark, state_dir) == [0, 100, 200, 300]
    cols = ["pair_id", "weight", "res", "min", "max", "x"]
    assert sorted(spark_rows(whole.select(*cols))) == sorted(spark_rows(resumed.select(*cols)))
    assert stopped.count() == whole.count()


def test_searched_ranking_matches_closed_form(spark, data_dir):
    limit = {r["feature"]: r["log_product"] for r in pairs.rank_pair_features(spark, data_dir).collect()}
    searched = {r["feature"]: r["log_product"] for r in pairs.rank_pair_features_searched(spark, data_dir).collect()}
    assert limit.keys() == searched.keys()
    for f, v in limit.items():
        assert searched[f] == pytest.approx(v, rel=1e-6)


def test_resume_job_continues_only_with_its_own_input(spark, data_dir, tmp_path, monkeypatch):
    """A finished search is not repeated, one cut short does the rest, changed rows start anew."""
    from pyspark.sql import functions as F

    import cellweights.operators.resumable as resumable

    steps = []
    advance_really = resumable.advance_states
    monkeypatch.setattr(resumable, "advance_states", lambda s, c, n, m: steps.append(n) or advance_really(s, c, n, m))
    table = spark.read.parquet(f"{data_dir}/residue_pairs.parquet")
    table.write.parquet(str(tmp_path / "residue_pairs.parquet"))
    products = lambda job: {r["feature"]: r["log_product"] for r in job(spark, str(tmp_path)).collect()}
    first = products(pairs.resume_weight_search)
    assert steps == [100] * 10
    with monkeypatch.context() as patched:
        patched.setattr(pairs, "prepared_pairs", None)
        assert products(pairs.resume_weight_search) == first and len(steps) == 10
    changed = table.withColumn("mutual_info", F.col("mutual_info") * F.col("mutual_info"))
    changed.write.mode("overwrite").parquet(str(tmp_path / "residue_pairs.parquet"))
    spark.catalog.clearCache()
    assert products(pairs.resume_weight_search) == pytest.approx(products(pairs.rank_pair_features), rel=1e-6)
    assert len(steps) == 20


def test_trial_search_converges_or_voids(spark, data_dir):
    from cellweights.plans import trials

    closed = {r["feature"]: r["log_product"] for r in trials.weigh_trial_files(spark, data_dir).collect()}
    redraw = {r["feature"]: r["log_product"]
              for r in trials.weigh_trial_files_searched(spark, data_dir, iterations=300, on_tie="redraw").collect()}
    for f, v in closed.items():
        assert redraw[f] == pytest.approx(v, rel=1e-6, abs=1e-9)
    voided = trials.weigh_trial_files_searched(spark, data_dir, iterations=300).collect()
    assert len(voided) == len(closed)
