"""A merged model equals one made from all rows at once."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from cellweights.plans import pairs
from cellweights.plans.preparation_model import merge_into_model, ranked_model, save_model

SCHEMA = "file_name string, kind string, empty string, size double, none int"


def found(model):
    return {tuple(row) for row in model.collect()}


def test_merging_in_any_order_and_twice(spark, tmp_path):
    """Made-up rows with NULL, NaN, and features without values."""
    rows = [("a", "x", None, 1.0, None), ("a", "X", None, float("nan"), None), ("b", "x", None, -2.0, None), ("b", None, None, None, None), ("c", "X", None, 7.0, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    features = ["kind", "empty", "size", "none"]
    part = {name: table.where(f"file_name = '{name}'") for name in "abc"}
    path = lambda name: str(tmp_path / name)
    save_model(table, features, path("all"))
    save_model(part["a"], features, path("a"))
    merge_into_model(path("a"), part["b"].union(part["c"]), features, path("once"))
    merge_into_model(path("a"), part["c"], features, path("c"))
    merge_into_model(path("c"), part["b"].union(part["c"]), features, path("twice"))
    want = {("kind", "X", 2, 0, None, None), ("kind", "x", 2, 1, None, None), ("size", None, 3, None, -2.0, 7.0), ("none", None, 0, None, None, None)}
    assert found(ranked_model(spark, path("all"))) == found(ranked_model(spark, path("once"))) == found(ranked_model(spark, path("twice"))) == want
