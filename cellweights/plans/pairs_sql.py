"""Reference SQL (DuckDB dialect) for the residue-pair jobs, used to test them.

Each constant states in plain SQL what a job of :mod:`cellweights.plans.pairs` returns,
over a view named ``residue_pairs``.
"""

from __future__ import annotations

from cellweights.plans.sql_text import (
    dictionary_ctes,
    h,
    left_sum,
    prepare_ctes,
    rank_ctes,
    ranking_select,
    sample_draw,
    start_weight,
)

# Declared layout of the residue-pair table: features in table order.
PAIR_FEATURES = [
    "pos_i", "pos_j", "separation", "chain_length", "aa_i", "aa_j", "ss_i", "ss_j", "window_i",
    "sa_i", "sa_j", "conservation_i", "conservation_j", "hydro_i", "hydro_j", "coevolution", "mutual_info",
    "pssm_00", "pssm_01", "pssm_02", "pssm_03", "pssm_04", "pssm_05", "pssm_06", "pssm_07", "pssm_08",
    "pssm_09", "pssm_10", "pssm_11", "pssm_12", "pssm_13", "pssm_14", "pssm_15", "pssm_16", "pssm_17",
    "pssm_18", "pssm_19",
]
PAIR_STRINGS = ["aa_i", "aa_j", "ss_i", "ss_j", "window_i"]
PAIR_DOUBLES = ["sa_i", "sa_j", "conservation_i", "conservation_j", "hydro_i", "hydro_j", "coevolution", "mutual_info"]
N = len(PAIR_FEATURES)
IDS = ["pair_id", "chain_id"]


def prepared(method: str = "minmax") -> str:
    return prepare_ctes("pair", "residue_pairs", IDS, PAIR_FEATURES, PAIR_STRINGS, PAIR_DOUBLES, method)


def kept() -> str:
    return f"{prepared()}, {rank_ctes('pair', 'pair_prepared', 'pair_id', PAIR_FEATURES)}"


PREPARE_PAIRS_SQL = f"WITH {prepared('minmax')} SELECT * FROM pair_prepared"

PREPARE_PAIRS_AS_WRITTEN_SQL = f"WITH {prepared('offset')} SELECT * FROM pair_prepared"

POSITIVE_PAIRS_SQL = f"WITH {prepared()} SELECT * FROM pair_prepared WHERE class = 1"

BALANCE_PAIRS_SQL = f"""WITH {kept()}
SELECT p.* FROM pair_prepared p, pair_classes c
WHERE p.class = 1 OR (p.class = 0 AND {sample_draw('p.pair_id')} < least(1.0, c.np::DOUBLE / c.nn))"""

PAIR_CUT_THRESHOLD_SQL = f"WITH {kept()} SELECT * FROM pair_cut"

LIMIT_CELL_WEIGHTS_SQL = f"""WITH {kept()}
SELECT c.pair_id, c.feature_idx, c.value,
       CASE WHEN c.value > x.cut THEN x.cut / c.value ELSE 1.0::DOUBLE END AS weight,
       (CASE WHEN c.value > x.cut THEN x.cut / c.value ELSE 1.0::DOUBLE END) * c.value AS res
FROM pair_cells c, pair_cut x WHERE c.value IS NOT NULL"""

RANK_PAIR_FEATURES_SQL = f"WITH {kept()} {ranking_select('pair', N, 90, PAIR_FEATURES)}"



def _cell_weight(i: int) -> str:
    v = f"k.vals[{i + 1}]"
    return f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} > x.cut THEN x.cut / {v} ELSE 1.0::DOUBLE END)"


_CELLS = ", ".join(
    f"{{'weight': {_cell_weight(i)}, 'value': k.vals[{i + 1}], 'res': {_cell_weight(i)} * k.vals[{i + 1}], "
    f"'max': coalesce({_cell_weight(i)}, 1.0::DOUBLE), 'min': coalesce({_cell_weight(i)}, 0.0::DOUBLE)}}"
    for i in range(N)
)

EXPORT_WEIGHTED_PAIRS_SQL = f"""WITH {kept()}
SELECT k.pair_id, k.class, [{_CELLS}] AS cells,
       {left_sum([f"{_cell_weight(i)} * k.vals[{i + 1}]" for i in range(N)])} AS sum,
       k.sumTotal, k.sumTotal * k.class AS total
FROM pair_kept k, pair_cut x"""

INITIAL_CELL_WEIGHTS_SQL = f"""WITH {prepared()}, cells AS (
  SELECT p.pair_id, i::INT - 1 AS feature_idx, ([{', '.join(PAIR_FEATURES)}])[i] AS value
  FROM pair_prepared p, range(1, {N + 1}) t(i)
)
SELECT pair_id, feature_idx, value, {start_weight('pair_id', 'feature_idx')} AS weight FROM cells"""

PAIR_ROW_SCORES_SQL = f"""WITH {prepared()}, scored AS (
  SELECT pair_id, class,
         {left_sum([f"{start_weight('pair_id', str(i))} * {c}" for i, c in enumerate(PAIR_FEATURES)])} AS sum,
         {left_sum(PAIR_FEATURES)} AS sumTotal
  FROM pair_prepared
)
SELECT pair_id, class, sum, sumTotal, sumTotal * class AS total, sum * class AS weighted_total FROM scored"""


def search_sql(mode: str, steps: int = 32) -> str:
    """Cell states after ``steps`` steps, as a recursive CTE (one row per cell and step)."""
    bounds = "CASE WHEN res > cut THEN w ELSE hi END AS nhi, CASE WHEN res < cut THEN w ELSE lo END AS nlo"
    if mode == "sequential":
        update = "nlo + (nhi - nlo) * u AS nw, (nlo + (nhi - nlo) * u) * value AS nres"
    else:
        update = "lo + (hi - lo) * u AS nw, w * value AS nres"
    return f"""WITH RECURSIVE {kept()}, start AS (
  SELECT pair_id, feature_idx, value,
         {h("'42:w:' || pair_id::VARCHAR || ':' || feature_idx::VARCHAR")} % 2147483646 + 1 AS x0
  FROM pair_cells
), s(pair_id, feature_idx, value, w, res, lo, hi, x, t) AS (
  SELECT pair_id, feature_idx, value, x0 / 2147483647.0, x0 / 2147483647.0 * value, 0.0::DOUBLE, 1.0::DOUBLE, x0, 0
  FROM start
  UNION ALL
  SELECT pair_id, feature_idx, value, nw, nres, nlo, nhi, nx, t + 1 FROM (
    SELECT *, {update} FROM (
      SELECT s.*, {bounds}, (48271 * x) % 2147483647 AS nx, ((48271 * x) % 2147483647) / 2147483647.0 AS u
      FROM s, pair_cut WHERE t < {steps}
    )
  )
)
SELECT pair_id, feature_idx, value, w AS weight, res, lo AS min, hi AS max FROM s WHERE t = {steps}"""


SEQUENTIAL_SEARCH_STEPS_SQL = search_sql("sequential")
LAGGED_SEARCH_STEPS_SQL = search_sql("lagged")

CLASS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE class IS DISTINCT FROM 'negative')::BIGINT AS n_positive,
       count(*) FILTER (WHERE class = 'negative')::BIGINT AS n_negative,
       CASE WHEN count(*) FILTER (WHERE class = 'negative') > 0
            THEN count(*) FILTER (WHERE class IS DISTINCT FROM 'negative')::DOUBLE
                 / count(*) FILTER (WHERE class = 'negative')
       END AS ratio
FROM residue_pairs"""

BINARIZE_PAIR_LABELS_SQL = """
SELECT pair_id, class AS raw_class, CASE WHEN class = 'negative' THEN 0 ELSE 1 END AS class FROM residue_pairs"""

LABEL_VALUE_COUNTS_SQL = """
SELECT class AS raw_class, CASE WHEN class = 'negative' THEN 0 ELSE 1 END AS class, count(*)::BIGINT AS n
FROM residue_pairs GROUP BY class"""

BERNOULLI_SAMPLE_PAIRS_SQL = f"SELECT * FROM residue_pairs WHERE {sample_draw('pair_id')} < 0.1"

PREVIEW_PAIRS_SQL = "SELECT * FROM residue_pairs ORDER BY pair_id LIMIT 20"

DISTINCT_RESIDUE_PAIRS_SQL = "SELECT DISTINCT * FROM residue_pairs"

WRITE_PAIRS_PARQUET_SQL = "SELECT * FROM residue_pairs"

STRING_INDEX_DESC_SQL = f"WITH {dictionary_ctes('pair', 'residue_pairs', PAIR_STRINGS)} SELECT * FROM pair_dict"

COLUMN_EXTREMA_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {PAIR_FEATURES.index(c)}::INT AS feature_idx, "
    f"(min({c}) FILTER (WHERE NOT isnan({c}::DOUBLE)))::DOUBLE AS min, "
    f"(max({c}) FILTER (WHERE NOT isnan({c}::DOUBLE)))::DOUBLE AS max FROM residue_pairs"
    for c in PAIR_FEATURES if c not in PAIR_STRINGS
)

VECTORIZE_PREPARED_PAIRS_SQL = f"""WITH {prepared()}
SELECT pair_id, class::DOUBLE AS label, [{', '.join(PAIR_FEATURES)}] AS features FROM pair_prepared
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in PAIR_FEATURES)}"""

_MISSING_FEATURE = " OR ".join(
    f"{x} IS NULL" + (f" OR isnan({x})" if x in PAIR_DOUBLES else "") for x in PAIR_FEATURES
)

FEATURE_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i}::INT AS position, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    f"{f'count(*) FILTER (WHERE isnan({c}))::BIGINT' if c in PAIR_DOUBLES else '0::BIGINT'} AS n_nan, "
    f"count(*) FILTER (WHERE {_MISSING_FEATURE})::BIGINT AS n_rows_with_null_feature FROM residue_pairs"
    for i, c in enumerate(IDS + PAIR_FEATURES + ["class"])
)
