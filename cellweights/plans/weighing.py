"""The main job: balance, weight every cell against the cut, rank features.

Input is a prepared table in the *value layout* ``(key, class, values array<double>)``
(:func:`value_frame` builds it from a wide table).  The plan:

1. One aggregation gives the class counts and the cut.  Every class-1 row survives
   balancing, so the cut (largest positive ``sumTotal`` over the feature count) does
   not depend on which negatives are sampled and shares the pass with the counts.
2. Balancing is a keyed filter (no shuffle).
3. Weights are the closed form (``mode="limit"``) or a per-cell search
   (``"sequential"`` / ``"lagged"``) that runs inside each task.
4. The weighted table is written once (one struct per cell) and read back, cutting
   the lineage of the search; the products are one aggregation over it.
5. Ranking touches one row per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweights.functions.keyed import cell_start_state, sample_draw
from cellweights.functions.rows import element, quoted
from cellweights.operators.ranking import log_weight, rank_features, weight_products
from cellweights.operators.sampling import balance_classes
from cellweights.operators.search import advance_states, start_states
from cellweights.operators.weights import (
    SCORE_COLUMNS,
    CutStats,
    array_left_sum,
    limit_weights,
    raw_row_sum,
    value_array,
)
from cellweights.sources.parquet import write_new_parquet

WEIGHT_MODES = ("limit", "sequential", "lagged")


def value_frame(df: DataFrame, key: str, features: Sequence[str], label: str = "class") -> DataFrame:
    """``(key, class, values)`` from a wide prepared table."""
    return df.select(F.col(quoted(key)), F.col(quoted(label)).cast("int").alias("class"), value_array(features).alias("values"))


@dataclass(frozen=True)
class Balance:
    """Class counts and cut of a value frame."""

    n_positive: int
    n_negative: int
    stats: CutStats

    @property
    def fraction(self) -> float:
        return min(1.0, self.n_positive / self.n_negative)


def balance_and_cut(vf: DataFrame, n_features: int) -> Balance:
    """Class counts and cut statistics of ``vf`` in one aggregation.

    ``n_kept`` is not known before sampling and is reported as -1 here; use
    :func:`kept_statistics` when it is needed.
    """
    s = raw_row_sum(n_features)
    gated = (F.col("class") == 1) & (s > 0)
    row = vf.agg(
        F.count_if(F.col("class") == 1).alias("p"),
        F.count_if(F.col("class") == 0).alias("n"),
        F.count_if(gated).alias("g"),
        F.max(F.when(gated, s)).alias("mx"),
    ).first()
    p, n = int(row["p"]), int(row["n"])
    if p == 0 or n == 0:
        raise ValueError(f"balancing needs both classes: {p} positive, {n} negative rows")
    return Balance(p, n, CutStats(-1, p, int(row["g"]), row["mx"], n_features))


def balanced(vf: DataFrame, key: str, bal: Balance, seed: int = 42) -> DataFrame:
    """Rows kept by balancing, with ``sumTotal``."""
    kept = balance_classes(vf, key, "class", seed, (bal.n_positive, bal.n_negative))
    return kept.withColumn("sumTotal", raw_row_sum(bal.stats.n_features))


def kept_statistics(kept: DataFrame, n_features: int) -> CutStats:
    """Cut statistics over already balanced rows, ``n_kept`` included."""
    gated = (F.col("class") == 1) & (F.col("sumTotal") > 0)
    row = kept.agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(F.col("class") == 1).alias("p"),
        F.count_if(gated).alias("g"),
        F.max(F.when(gated, F.col("sumTotal"))).alias("mx"),
    ).first()
    return CutStats(int(row["k"]), int(row["p"]), int(row["g"]), row["mx"], n_features)


def with_limit_weights(kept: DataFrame, n_features: int, cut: float) -> DataFrame:
    """State arrays of the closed form: ``weight = cut/v`` or 1, ``min = max = weight``.

    Where ``v`` is NULL the weight and ``res`` are NULL, ``max`` is 1 and ``min`` is 0.
    """
    return (
        kept.withColumn("weight", limit_weights("values", cut))
        .withColumn("res", F.zip_with("weight", "values", lambda w, v: w * v))
        .withColumn("min", F.transform("weight", lambda w: F.coalesce(w, F.lit(0.0))))
        .withColumn("max", F.transform("weight", lambda w: F.coalesce(w, F.lit(1.0))))
    )


def with_start_states(kept: DataFrame, key: str, n_features: int, seed: int = 42) -> DataFrame:
    """Keyed start state of every cell (``weight, res, min, max, x``)."""
    x0 = F.transform(F.col("values"), lambda _, i: cell_start_state(seed, F.col(key), i))
    return start_states(kept.withColumn("x0", x0))


def with_searched_weights(
    kept: DataFrame, key: str, n_features: int, cut: float, mode: str, iterations: int, seed: int = 42
) -> DataFrame:
    """State arrays after ``iterations`` search steps of every cell."""
    return advance_states(with_start_states(kept, key, n_features, seed), cut, iterations, mode)


CELL_TYPE = "array<struct<weight:double,value:double,res:double,max:double,min:double>>"


def weighted_layout(states: DataFrame, key: str, n_features: int | None = None) -> DataFrame:
    """``key, class, cells, sum, sumTotal, total`` from state arrays.

    ``cells`` is ``array<struct<weight, value, res, max, min>>`` in feature order.
    """
    cells = F.arrays_zip("weight", "values", "res", "max", "min").cast(CELL_TYPE)
    return states.select(
        F.col(key),
        F.col("class"),
        cells.alias("cells"),
        array_left_sum("res").alias("sum"),
        F.col("sumTotal"),
        (F.col("sumTotal") * F.col("class")).alias("total"),
    )


def wide_layout(weighted: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """One struct column per feature under its name, then class and the row scores."""
    clash = sorted(set(names) & (set(SCORE_COLUMNS) | {key}))
    if clash:
        raise ValueError(f"feature names clash with score columns: {clash}")
    return weighted.select(
        F.col(key),
        *[element("cells", i).alias(n) for i, n in enumerate(names)],
        "class", "sum", "sumTotal", "total",
    )


def array_layout(wide: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Inverse of :func:`wide_layout`."""
    return wide.select(
        F.col(key), F.col("class"), F.array(*[F.col(quoted(n)) for n in names]).alias("cells"),
        "sum", "sumTotal", "total",
    )


def product_weights(cells: str = "cells") -> Column:
    """A cell's weight where its value is not NULL; NULL cells stay out of products."""
    return F.transform(F.col(cells), lambda c: F.when(c["value"].isNotNull(), c["weight"]))


def rank_weighted(weighted: DataFrame, n_features: int, k: int, names: Sequence[str] | None) -> DataFrame:
    """Rank features by the products of their cells' weights."""
    products = weight_products(weighted, product_weights(), n_features)
    return rank_features(products, k, names)


def weigh(
    vf: DataFrame, key: str, n_features: int, *, mode: str = "limit", iterations: int = 1000,
    seed: int = 42,
) -> tuple[DataFrame, Balance]:
    """Balanced rows in the weighted layout, and the balance statistics."""
    if mode not in WEIGHT_MODES:
        raise ValueError(f"mode must be one of {WEIGHT_MODES}")
    bal = balance_and_cut(vf, n_features)
    cut = bal.stats.require_positive_cut()
    kept = balanced(vf, key, bal, seed)
    if mode == "limit":
        states = with_limit_weights(kept, n_features, cut)
    else:
        states = with_searched_weights(kept, key, n_features, cut, mode, iterations, seed)
    return weighted_layout(states, key, n_features), bal


def rank_value_frame(
    spark: SparkSession, vf: DataFrame, key: str, n_features: int, *, names: Sequence[str] | None = None,
    k: int = 90, mode: str = "limit", iterations: int = 1000, seed: int = 42,
    export_path: str | None = None,
) -> DataFrame:
    """The whole main job on a value frame; returns the ranked features.

    With ``export_path`` the weighted table is written there (one struct column per
    feature, then class and scores) and the products are computed from the written
    table; otherwise they are computed from the plan directly.
    """
    weighted, _ = weigh(vf, key, n_features, mode=mode, iterations=iterations, seed=seed)
    if export_path is not None:
        labels = list(names) if names is not None else [f"f{i}" for i in range(n_features)]
        write_new_parquet(wide_layout(weighted, key, labels), export_path)
        weighted = array_layout(spark.read.parquet(export_path), key, labels)
    return rank_weighted(weighted, n_features, k, names)


def rank_spread(vf: DataFrame, key: str, names: Sequence[str], seeds: Sequence[int]) -> DataFrame:
    """How far each feature's rank moves when the balancing is drawn again with every one of ``seeds``.

    Returns ``feature, feature_idx, mean_rank, best_rank, worst_rank``.  All runs share the cut and
    the positive rows, so one pass over ``vf`` serves them all: positives are summed once, and a
    negative row only counts in the runs that draw it.
    """
    bal = balance_and_cut(vf, len(names))
    cut = bal.stats.require_positive_cut()
    drawn = F.array_compact(F.array(*[F.when(sample_draw(s, F.col(key)) < F.lit(bal.fraction), F.lit(s)) for s in seeds]))
    every = F.array(F.lit(None).cast("int"))
    runs = F.when(F.col("class") == 1, every).when(F.col("class") == 0, drawn)
    logs = F.transform(limit_weights("values", cut), log_weight)
    cells = vf.select(logs.alias("logs"), F.explode(runs).alias("run")).select("run", F.posexplode("logs").alias("feature_idx", "l"))
    sums = cells.groupBy("run", "feature_idx").agg(F.sum("l").alias("l"))
    shared = F.when(F.col("run").isNull(), F.array(*map(F.lit, seeds))).otherwise(F.array("run"))
    products = sums.select(F.explode(shared).alias("run"), "feature_idx", "l").groupBy("run", "feature_idx").agg(F.sum("l").alias("log_product"))
    order = Window.partitionBy("run").orderBy(F.col("log_product").asc_nulls_last(), "feature_idx")
    ranked = products.withColumn("rank", F.row_number().over(order))
    name_of = F.element_at(F.array(*map(F.lit, names)), F.col("feature_idx") + 1)
    return ranked.groupBy("feature_idx").agg(
        F.avg("rank").alias("mean_rank"), F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank")
    ).select(name_of.alias("feature"), "feature_idx", "mean_rank", "best_rank", "worst_rank")
