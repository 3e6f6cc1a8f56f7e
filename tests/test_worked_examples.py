"""Small worked examples of encoding, scaling, labels, the search step and ranking."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellweights.operators.columns import binarize_labels
from cellweights.operators.indexing import apply_dictionaries, string_dictionaries
from cellweights.operators.scaling import column_extrema, rescale
from cellweights.plans.weighing import rank_value_frame, wide_layout, weigh
from cellweights.sources.landed import check_names, name_records


def test_string_ranks_both_orders(spark):
    df = spark.createDataFrame([(v,) for v in "b b a a c d d d".split()] + [(None,)], "s string")
    desc = {r["value"]: r["idx"] for r in string_dictionaries(df, ["s"], "desc").collect()}
    asc = {r["value"]: r["idx"] for r in string_dictionaries(df, ["s"], "asc").collect()}
    assert desc == {"d": 0, "a": 1, "b": 2, "c": 3}
    assert asc == {"c": 0, "a": 1, "b": 2, "d": 3}
    indexed = apply_dictionaries(df, string_dictionaries(df, ["s"], "desc"), ["s"])
    assert sorted((r["s"] for r in indexed.collect()), key=lambda x: (x is None, x)) == [0, 0, 0, 1, 1, 2, 2, 3, None]


def test_scaling_minmax_and_offset(spark):
    df = spark.createDataFrame([(2.0, 7.0, -1.0), (4.0, 7.0, 0.0), (10.0, 7.0, None), (float("nan"), None, None)],
                               "x double, c double, z double")
    ext = column_extrema(df, ["x", "c", "z"])
    assert ext == {"x": (2.0, 10.0), "c": (7.0, 7.0), "z": (-1.0, 0.0)}
    mm = [tuple(r) for r in rescale(df, ["x", "c"], ext, "minmax").collect()]
    assert [r[0] for r in mm] == [0.0, 0.25, 1.0, None]
    assert [r[1] for r in mm] == [0.0, 0.0, 0.0, None]
    off = rescale(df, ["x", "z"], ext, "offset").collect()
    assert [r["x"] for r in off[:3]] == pytest.approx([-0.2, 1.8, 7.8])
    assert all(r["z"] is None for r in off)


def test_labels_exact_negative_only(spark):
    df = spark.createDataFrame([("negative",), ("positive",), ("Negative",), (None,), ("negative ",)], "class string")
    assert [r[0] for r in binarize_labels(df).collect()] == [0, 1, 1, 1, 1]


def _four_rows(spark):
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [0.25, 0.5]), (3, 0, [1.0, 1.0]), (4, 0, [0.0, 0.625])]
    return spark.createDataFrame(rows, "row_id long, class int, values array<double>")


def test_cut_limit_weights_and_ranking(spark):
    vf = _four_rows(spark)
    weighted, bal = weigh(vf, "row_id", 2)
    assert bal.stats.cut == 0.5
    got = {r["row_id"]: ([c["weight"] for c in r["cells"]], r["sum"], r["sumTotal"], r["total"])
           for r in weighted.collect()}
    assert got == {1: ([0.5, 1.0], 0.5, 1.0, 1.0), 2: ([1.0, 1.0], 0.75, 0.75, 0.75),
                   3: ([0.5, 0.5], 1.0, 2.0, 0.0), 4: ([1.0, 0.8], 0.5, 0.625, 0.0)}
    ranked = rank_value_frame(spark, vf, "row_id", 2, names=["a", "b"], k=1).collect()
    assert [(r["feature"], round(r["log_product"], 6)) for r in ranked] == [("a", -1.386294)]


def test_underflowing_products_rank_by_log(spark):
    rows = [(i, 1 if i % 2 else 0, [1.0, 1.0]) for i in range(2000)]
    vf = spark.createDataFrame(rows, "row_id long, class int, values array<double>")
    weighted = vf.select("row_id", "class", F.array(
        F.struct(F.lit(0.5).alias("weight"), F.lit(1.0).alias("value")),
        F.struct(F.lit(0.25).alias("weight"), F.lit(1.0).alias("value"))).alias("cells"))
    from cellweights.plans.weighing import rank_weighted

    ranked = rank_weighted(weighted, 2, 2, ["a", "b"]).collect()
    assert [r["feature"] for r in ranked] == ["b", "a"]
    assert ranked[0]["product"] == 0.0 and ranked[0]["log_product"] == pytest.approx(2000 * math.log(0.25))


def test_balancing_needs_both_classes(spark):
    vf = spark.createDataFrame([(1, 1, [1.0])], "row_id long, class int, values array<double>")
    with pytest.raises(ValueError):
        weigh(vf, "row_id", 1)


def test_cut_must_be_positive(spark):
    vf = spark.createDataFrame([(1, 1, [0.0]), (2, 0, [1.0])], "row_id long, class int, values array<double>")
    with pytest.raises(ValueError):
        weigh(vf, "row_id", 1)


def test_feature_names_clashing_with_scores_are_rejected(spark):
    weighted, _ = weigh(_four_rows(spark), "row_id", 2)
    with pytest.raises(ValueError):
        wide_layout(weighted, "row_id", ["a", "total"])


def test_names_files_trimmed_and_counted(spark):
    # Names files made up for the test: one good, one with a name too many, one with a blank name.
    header = ", ".join(f"c{i}" for i in range(23)) + "\n"
    lists = spark.createDataFrame(
        [(1, "good.header", header), (2, "extra.header", header.rstrip("\n") + ", extra\n"),
         (3, "blank.names", ",".join(["a", " ", "class"]) + "\n")],
        "list_id int, file_name string, body string",
    )
    got = {r["list_id"]: (r["n_names"], r["valid"], r["names"][-1]) for r in check_names(lists).collect()}
    assert got == {1: (24, True, "class"), 2: (25, False, "class"), 3: (3, False, "class")}
    records = [r["record"] for r in name_records(lists).where("list_id = 3").orderBy("position").collect()]
    assert records == ["a", " ", "class\n"]
