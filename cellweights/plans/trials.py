"""Jobs over the pipe-separated trial files (``trial_lines``), the small-data variant.

Each trial file starts with its own header line; data lines have eight fields, label
last as the integer 0 or 1.  The variant weighs a mixed-type table without balancing
or scaling: string features become frequency ranks, *least* frequent first, and the
original string is kept beside its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.functions.keyed import cell_start_state, start_weight
from cellweights.operators.indexing import apply_dictionaries, ranked_dictionaries, string_dictionaries
from cellweights.operators.ranking import rank_features, weight_products
from cellweights.operators.search import advance_states
from cellweights.operators.weights import array_left_sum, limit_weights, value_array
from cellweights.plans.weighing import rank_weighted, weighted_layout, with_start_states
from cellweights.session import new_work_path, read_table
from cellweights.sources import landed
from cellweights.sources.parquet import write_and_reload, write_new_parquet

KEY = "line_id"
SEED = 42
FEATURES = [name for name, _ in landed.TRIAL_SCHEMA[:-1]]
STRING_FEATURES = [name for name, typ in landed.TRIAL_SCHEMA[:-1] if typ == "string"]


def trial_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Good trial lines as a typed table; bad lines written to a quarantine beside it."""
    out = out or new_work_path(spark, "trial-records")
    checked = landed.checked_trial_lines(read_table(spark, data_dir, "trial_lines")).persist()
    try:
        write_new_parquet(
            checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason"),
            f"{out}/quarantine",
        )
        records = landed.typed_records(checked, landed.TRIAL_SCHEMA, keep=("line_id", "file_name"))
        return write_and_reload(spark, records, f"{out}/records")
    finally:
        checked.unpersist()


def read_trial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trial files as one typed table (headers checked, bad lines quarantined)."""
    return trial_records(spark, data_dir)


def string_index_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionaries of the trial string features, least frequent value first."""
    return string_dictionaries(trial_records(spark, data_dir), STRING_FEATURES, "asc")


def weighted_trials(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    """Trial rows with start and final weights, and the cut.

    ``sum0`` uses the keyed start weights; the cut is the largest ``sumTotal`` of rows
    with ``class * sum0 > 0`` over the 7 features; final weights are the closed form.
    """
    records = trial_records(spark, data_dir)
    dictionaries, sizes = ranked_dictionaries(records, STRING_FEATURES, "asc")
    indexed = apply_dictionaries(records, dictionaries, STRING_FEATURES, sizes, keep_original=True)
    vf = indexed.select(
        F.col(KEY), F.col("class"), value_array(FEATURES).alias("values"),
        *[F.col(f"{c}__original") for c in STRING_FEATURES],
    )
    start = F.transform("values", lambda _, i: start_weight(cell_start_state(SEED, F.col(KEY), i)))
    scored = (
        vf.withColumn("w0", start)
        .withColumn("sum0", array_left_sum(F.zip_with("w0", "values", lambda w, v: w * v)))
        .withColumn("sumTotal", array_left_sum("values"))
        .withColumn("total", F.col("sum0") * F.col("class"))
    )
    gated = F.col("total") > 0
    row = scored.agg(F.count_if(gated).alias("g"), F.max(F.when(gated, F.col("sumTotal"))).alias("mx")).first()
    cut = None if row["mx"] is None else row["mx"] / len(FEATURES)
    if not row["g"] or cut is None or not cut > 0:
        raise ValueError(f"the weight search needs a positive cut: {row['g']} gated rows, cut={cut}")
    final = scored.withColumn("weight", limit_weights("values", cut)).withColumn(
        "final_sum",
        F.col("sum0") + array_left_sum(F.zip_with("weight", "values", lambda w, v: w * v)),
    )
    return final, cut


def weigh_trial_files(spark: SparkSession, data_dir: str, k: int = 90) -> DataFrame:
    """Feature ranking of the trial table by the products of final weights."""
    final, _ = weighted_trials(spark, data_dir)
    path = new_work_path(spark, "weighted-trials")
    final = write_and_reload(spark, final, path)
    products = weight_products(final, "weight", len(FEATURES))
    return rank_features(products, k, FEATURES)


def trial_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line initial weighted sum, raw sum, gated total and final sum."""
    final, _ = weighted_trials(spark, data_dir)
    return final.select(KEY, "class", "sum0", "sumTotal", "total", "final_sum")


def weigh_trial_files_searched(spark: SparkSession, data_dir: str, iterations: int = 1000, k: int = 90,
                               on_tie: str = "null") -> DataFrame:
    """Trial features ranked after a per-cell sequential search instead of the closed form.

    Every good line's cells start from their keyed weights and run ``iterations``
    bisection steps against the trial cut.  With ``on_tie="null"`` a cell whose ``w * v``
    lands exactly on the cut (or whose value is NULL) loses its weight for good, as the
    mixed-type weighting variant defines; such cells drop out of the products.  With
    ``on_tie="redraw"`` the search converges to the closed form of :func:`weigh_trial_files`.
    """
    final, cut = weighted_trials(spark, data_dir)
    rows = final.select(KEY, "class", "values", "sumTotal")
    start = with_start_states(rows, KEY, len(FEATURES), SEED)
    states = advance_states(start, cut, iterations, "sequential", on_tie=on_tie)
    path = new_work_path(spark, "searched-trials")
    weighted = write_and_reload(spark, weighted_layout(states, KEY), path)
    return rank_weighted(weighted, len(FEATURES), k, FEATURES)
