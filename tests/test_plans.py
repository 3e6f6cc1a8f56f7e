"""Plan shapes: pruned scans, no shuffle where none is needed, partial aggregation."""

from __future__ import annotations

from cellweights.operators.sampling import balance_classes
from cellweights.plans import pairs
from cellweights.plans.weighing import rank_weighted, value_frame, weigh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_read_only_the_label(spark, data_dir):
    assert "ReadSchema: struct<class:string>" in _plan(pairs.class_counts(spark, data_dir))


def test_balancing_and_weighting_do_not_shuffle(spark, data_dir):
    prepared = pairs.prepared_pairs(spark, data_dir)
    assert "Exchange" not in _plan(balance_classes(prepared, "pair_id"))
    features = pairs.pair_features(prepared)
    weighted, _ = weigh(value_frame(prepared, "pair_id", features), "pair_id", len(features))
    assert "Exchange" not in _plan(weighted)
    searched, _ = weigh(value_frame(prepared, "pair_id", features), "pair_id", len(features), mode="lagged", iterations=5)
    plan = _plan(searched)
    assert "Exchange" not in plan and "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_products_aggregate_partially(spark, data_dir):
    prepared = pairs.prepared_pairs(spark, data_dir)
    features = pairs.pair_features(prepared)
    weighted, _ = weigh(value_frame(prepared, "pair_id", features), "pair_id", len(features))
    plan = rank_weighted(weighted, len(features), 90, features)._jdf.queryExecution().toString()
    assert "partial_sum" in plan and "partial_count" in plan


def test_preview_is_a_top_k(spark, data_dir):
    assert "TakeOrderedAndProject" in _plan(pairs.preview_pairs(spark, data_dir))
