"""Jobs over the wide residue-pair table.

Each job takes ``(spark, data_dir)``, reads ``residue_pairs`` from ``data_dir`` and
returns a DataFrame.  Rows are keyed by ``pair_id`` (not unique: exported copies share
it), ``chain_id`` is carried along, ``class`` is the raw string label, and every other
column is a feature, in table order.

Jobs that produce a table for later stages (the prepared table, the weighted table)
write it as Parquet to a new folder under the session's shared work folder and return
it read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellweights.functions.keyed import cell_start_state, start_weight
from cellweights.operators import profile
from cellweights.operators.columns import (
    binary_class,
    feature_columns,
    feature_inventory as inventory,
    numeric_features,
    string_features,
)
from cellweights.operators.indexing import string_dictionaries
from cellweights.operators.resumable import load_search, resumable_search, save_search
from cellweights.operators.sampling import balance_classes, bernoulli_sample
from cellweights.operators.scaling import column_extrema as extrema_of
from cellweights.operators.search import advance_states, cell_rows
from cellweights.operators.separation import class_separation, rank_correlations
from cellweights.operators.weights import array_left_sum
from cellweights.plans.preparation import prepare_table
from cellweights.plans.weighing import (
    array_layout,
    balance_and_cut,
    balanced,
    kept_statistics,
    rank_spread,
    rank_value_frame,
    rank_weighted,
    value_frame,
    weigh,
    wide_layout,
    weighted_layout,
    with_limit_weights,
    with_start_states,
)
from cellweights.session import new_work_path, read_table, stable_work_path, table_path
from cellweights.sources.folders import files_mark
from cellweights.sources.parquet import write_and_reload, write_new_parquet

TABLE = "residue_pairs"
KEY = "pair_id"
IDS = ("pair_id", "chain_id")
LABEL = "class"
SEED = 42


def raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide pair table as stored."""
    return read_table(spark, data_dir, TABLE)


def pair_features(df: DataFrame) -> list[str]:
    """Feature names of the pair table: every column but the ids and the label."""
    return feature_columns(df, LABEL, IDS)


def prepared_pairs(spark: SparkSession, data_dir: str, scaling: str = "minmax",
                   path: str | None = None) -> DataFrame:
    """Prepare the pair table, write it as Parquet to a new folder and read it back."""
    prepared = prepare_table(raw_pairs(spark, data_dir), LABEL, IDS, scaling=scaling)
    return write_and_reload(spark, prepared, path or new_work_path(spark, "prepared-pairs"))


def prepare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared pair table: string ranks (most frequent 0), features min-max scaled, 0/1 label."""
    return prepared_pairs(spark, data_dir, "minmax")


def prepare_pairs_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preparation with the as-written scaling ``x - min/max - min`` (a constant shift per column)."""
    return prepared_pairs(spark, data_dir, "offset")


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows of class 1 (misspelt and NULL raw labels included)."""
    return prepared_pairs(spark, data_dir).where(F.col(LABEL) == 1)


def binarize_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label and its 0/1 class for every row."""
    df = raw_pairs(spark, data_dir)
    return df.select(F.col(KEY), F.col(LABEL).alias("raw_class"), binary_class(F.col(LABEL)).alias("class"))


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored label value (exact, NULL as one group) and the class it maps to."""
    df = raw_pairs(spark, data_dir)
    return (
        df.groupBy(F.col(LABEL).alias("raw_class"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("raw_class", binary_class(F.col("raw_class")).alias("class"), "n")
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative rows and their ratio (NULL without negatives)."""
    df = raw_pairs(spark, data_dir).select(binary_class(F.col(LABEL)).alias("c"))
    return df.agg(
        F.count_if(F.col("c") == 1).alias("n_positive"), F.count_if(F.col("c") == 0).alias("n_negative")
    ).select(
        "n_positive", "n_negative",
        F.when(F.col("n_negative") > 0, F.col("n_positive") / F.col("n_negative")).alias("ratio"),
    )


def column_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of every numeric feature, ignoring NULL and NaN."""
    df = raw_pairs(spark, data_dir)
    features = pair_features(df)
    numerics = numeric_features(df, features)
    ext = extrema_of(df, numerics)
    rows = [(c, features.index(c), ext[c][0], ext[c][1]) for c in numerics]
    return spark.createDataFrame(rows, "feature string, feature_idx int, min double, max double")


def string_index_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionaries of the string features, most frequent value first."""
    df = raw_pairs(spark, data_dir)
    return string_dictionaries(df, string_features(df, pair_features(df)), "desc")


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN cells per column, and rows with any missing feature."""
    df = raw_pairs(spark, data_dir)
    return profile.null_counts(df, pair_features(df))


def approx_string_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of each string feature (HyperLogLog++)."""
    df = raw_pairs(spark, data_dir)
    return profile.approx_cardinality(df, string_features(df, pair_features(df)))


def distinct_residue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each exported row."""
    return profile.distinct_rows(raw_pairs(spark, data_dir))


def write_pairs_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair table to a new location (never overwriting) and read it back."""
    return write_and_reload(spark, raw_pairs(spark, data_dir), new_work_path(spark, "pairs-copy"))


def preview_pairs(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``pair_id`` (a repeatable preview)."""
    return profile.head_rows(raw_pairs(spark, data_dir), n, [KEY])


def feature_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features in order, with type name and kind (string or numeric)."""
    return inventory(spark, raw_pairs(spark, data_dir), LABEL, IDS)


def bernoulli_sample_pairs(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """About ``fraction`` of the raw rows, chosen by a keyed draw on ``pair_id``."""
    return bernoulli_sample(raw_pairs(spark, data_dir), fraction, KEY, SEED)


def balance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows kept by balancing: every positive, negatives sampled down to about nP."""
    return balance_classes(prepared_pairs(spark, data_dir), KEY, LABEL, SEED)


def _prepared_values(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    prepared = prepared_pairs(spark, data_dir)
    features = pair_features(prepared)
    return value_frame(prepared, KEY, features), features


def initial_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed start weight of every cell of the prepared table."""
    vf, _ = _prepared_values(spark, data_dir)
    cells = vf.select(F.col(KEY), F.posexplode("values").alias("feature_idx", "value"))
    return cells.select(
        F.col(KEY),
        F.col("feature_idx").cast("int").alias("feature_idx"),
        "value",
        start_weight(cell_start_state(SEED, F.col(KEY), F.col("feature_idx"))).alias("weight"),
    )


def pair_row_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted and raw row sums with the start weights, gated by the class."""
    vf, _ = _prepared_values(spark, data_dir)
    weights = F.transform("values", lambda _, i: start_weight(cell_start_state(SEED, F.col(KEY), i)))
    return vf.select(
        F.col(KEY),
        F.col("class"),
        array_left_sum(F.zip_with(weights, "values", lambda w, v: w * v)).alias("sum"),
        array_left_sum("values").alias("sumTotal"),
    ).select(
        KEY, "class", "sum", "sumTotal",
        (F.col("sumTotal") * F.col("class")).alias("total"),
        (F.col("sum") * F.col("class")).alias("weighted_total"),
    )


def _kept(spark: SparkSession, data_dir: str):
    vf, features = _prepared_values(spark, data_dir)
    bal = balance_and_cut(vf, len(features))
    return balanced(vf, KEY, bal, SEED), bal, features


def pair_cut_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cut of the weight search and the counts behind it (fails unless cut > 0)."""
    kept, _, features = _kept(spark, data_dir)
    st = kept_statistics(kept, len(features))
    cut = st.require_positive_cut()
    return spark.createDataFrame(
        [(st.n_kept, st.n_kept_positive, st.n_gated, st.max_sum_total, st.n_features, cut)],
        "n_kept bigint, n_kept_positive bigint, n_gated bigint, max_sum_total double, n_features int, cut double",
    )


def limit_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form weight of every kept cell with a value: ``cut/v`` if ``v > cut``, else 1."""
    kept, bal, features = _kept(spark, data_dir)
    states = with_limit_weights(kept, len(features), bal.stats.require_positive_cut())
    return cell_rows(states, KEY).where(F.col("value").isNotNull()).select(
        KEY, "feature_idx", "value", "weight", "res"
    )


def search_steps(spark: SparkSession, data_dir: str, mode: str, steps: int = 32) -> DataFrame:
    """State of every kept cell after ``steps`` search steps of the given rule."""
    kept, bal, features = _kept(spark, data_dir)
    start = with_start_states(kept, KEY, len(features), SEED)
    return cell_rows(advance_states(start, bal.stats.require_positive_cut(), steps, mode), KEY)


def sequential_search_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept cell after 32 sequential bisection steps."""
    return search_steps(spark, data_dir, "sequential", 32)


def lagged_search_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept cell after 32 lagged (fused) steps."""
    return search_steps(spark, data_dir, "lagged", 32)


def rank_pairs(spark: SparkSession, data_dir: str, mode: str = "limit", iterations: int = 1000,
               k: int = 90) -> DataFrame:
    """Main job on the pair table: prepare, balance, weight, write the weighted table, rank."""
    vf, features = _prepared_values(spark, data_dir)
    return rank_value_frame(
        spark, vf, KEY, len(features), names=features, k=k, mode=mode, iterations=iterations,
        seed=SEED, export_path=new_work_path(spark, f"weighted-pairs-{mode}"),
    )


def rank_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by the closed-form weight products (the 90 smallest)."""
    return rank_pairs(spark, data_dir, "limit")


def rank_pair_features_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked after 1000 sequential bisection steps per cell."""
    return rank_pairs(spark, data_dir, "sequential", 1000)


def rank_pair_features_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked after 1000 fused (lagged) steps per cell."""
    return rank_pairs(spark, data_dir, "lagged", 1000)


def rank_features_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone separates the classes, beside its rank by weight products.

    ``label_rank`` is 1 for the ``auc`` farthest from one half, in either direction.
    """
    vf, features = _prepared_values(spark, data_dir)
    by_weight = rank_value_frame(spark, vf, KEY, len(features), names=features, k=len(features), seed=SEED)
    separated = class_separation(vf).join(by_weight.select("feature_idx", F.col("rank").alias("weight_rank")), "feature_idx", "left")
    farthest = Window.orderBy(F.abs(F.col("auc") - 0.5).desc_nulls_last(), "feature_idx")
    return separated.select(
        F.get(F.array(*map(F.lit, features)), F.col("feature_idx")).alias("feature"), F.col("feature_idx").cast("int").alias("feature_idx"),
        "n_positive", "n_negative", "auc", F.row_number().over(farthest).alias("label_rank"), F.col("weight_rank").cast("int").alias("weight_rank"),
    )


def correlate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every two numeric features of the pair table, to find those that say the same."""
    df = raw_pairs(spark, data_dir)
    return rank_correlations(df, numeric_features(df, pair_features(df)))


def export_weighted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced, weighted table (closed-form weights), written and read back."""
    vf, features = _prepared_values(spark, data_dir)
    weighted, _ = weigh(vf, KEY, len(features), mode="limit", seed=SEED)
    path = new_work_path(spark, "weighted-pairs")
    write_new_parquet(wide_layout(weighted, KEY, features), path)
    return array_layout(spark.read.parquet(path), KEY, features)


def resume_weight_search(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         iterations: int = 1000, every: int = 100) -> DataFrame:
    """Main job with a 1000-step sequential search that saves its state every 100 steps.

    The state folder is named from the seed, the step count and the path, size and time of every
    file of the table, under the configured checkpoint folder.  Running the job again after a
    stop finds it without reading or preparing the table, continues from the last saved state and ends
    with the same values as an uninterrupted run.  Changed files start a search of their own.
    """
    if state_dir is None:
        key = hashlib.sha256(f"{SEED}|{iterations}|{files_mark(spark, table_path(data_dir, TABLE))}".encode()).hexdigest()[:16]
        state_dir = stable_work_path(spark, f"search-state-{key}")
    known = load_search(spark, state_dir)
    if known is None:
        kept, bal, features = _kept(spark, data_dir)
        start = with_start_states(kept, KEY, len(features), SEED)
        known = save_search(spark, start, bal.stats.require_positive_cut(), features, state_dir)
    final = resumable_search(spark, None, known.cut, iterations, "sequential", state_dir, every)
    return rank_weighted(weighted_layout(final, KEY), len(known.features), 90, known.features)


def vectorize_prepared_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled dense vectors of the prepared rows without NULL features.

    Rows with a NULL feature are written to a side list (``pair_id``) beside the
    vectors; both are Parquet under one new folder.
    """
    prepared = prepared_pairs(spark, data_dir)
    features = pair_features(prepared)
    complete = F.forall(F.array(*[F.col(c) for c in features]), lambda x: x.isNotNull())
    vectors = prepared.where(complete).select(
        F.col(KEY), F.col(LABEL).cast("double").alias("label"),
        F.array(*[F.col(c) for c in features]).alias("features"),
    )
    out = new_work_path(spark, "pair-vectors")
    write_new_parquet(prepared.where(~complete).select(KEY), f"{out}/left_out")
    return write_and_reload(spark, vectors, f"{out}/vectors")


def feature_rank_stability(spark: SparkSession, data_dir: str, runs: int = 20) -> DataFrame:
    """Mean, best and worst rank of every feature over ``runs`` balancings with seeds 1, 2 and so on."""
    prepared = prepared_pairs(spark, data_dir)
    features = pair_features(prepared)
    return rank_spread(value_frame(prepared, KEY, features), KEY, features, range(1, runs + 1))
