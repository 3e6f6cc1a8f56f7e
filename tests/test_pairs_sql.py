"""Residue-pair jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cellweights.plans import pairs, pairs_sql
from tests.compare import assert_same

CASES = [
    ("class_counts", pairs_sql.CLASS_COUNTS_SQL),
    ("binarize_pair_labels", pairs_sql.BINARIZE_PAIR_LABELS_SQL),
    ("label_value_counts", pairs_sql.LABEL_VALUE_COUNTS_SQL),
    ("bernoulli_sample_pairs", pairs_sql.BERNOULLI_SAMPLE_PAIRS_SQL),
    ("preview_pairs", pairs_sql.PREVIEW_PAIRS_SQL),
    ("distinct_residue_pairs", pairs_sql.DISTINCT_RESIDUE_PAIRS_SQL),
    ("write_pairs_parquet", pairs_sql.WRITE_PAIRS_PARQUET_SQL),
    ("string_index_desc", pairs_sql.STRING_INDEX_DESC_SQL),
    ("column_extrema", pairs_sql.COLUMN_EXTREMA_SQL),
    ("feature_null_counts", pairs_sql.FEATURE_NULL_COUNTS_SQL),
    ("prepare_pairs", pairs_sql.PREPARE_PAIRS_SQL),
    ("prepare_pairs_as_written", pairs_sql.PREPARE_PAIRS_AS_WRITTEN_SQL),
    ("positive_pairs", pairs_sql.POSITIVE_PAIRS_SQL),
    ("balance_pairs", pairs_sql.BALANCE_PAIRS_SQL),
    ("pair_cut_threshold", pairs_sql.PAIR_CUT_THRESHOLD_SQL),
    ("limit_cell_weights", pairs_sql.LIMIT_CELL_WEIGHTS_SQL),
    ("initial_cell_weights", pairs_sql.INITIAL_CELL_WEIGHTS_SQL),
    ("pair_row_scores", pairs_sql.PAIR_ROW_SCORES_SQL),
    ("rank_pair_features", pairs_sql.RANK_PAIR_FEATURES_SQL),
    ("export_weighted_pairs", pairs_sql.EXPORT_WEIGHTED_PAIRS_SQL),
    ("sequential_search_steps", pairs_sql.SEQUENTIAL_SEARCH_STEPS_SQL),
    ("lagged_search_steps", pairs_sql.LAGGED_SEARCH_STEPS_SQL),
    ("vectorize_prepared_pairs", pairs_sql.VECTORIZE_PREPARED_PAIRS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, sql):
    df = getattr(pairs, name)(spark, data_dir)
    assert_same(df, duck, sql)


def test_feature_inventory_follows_the_schema(spark, duck, data_dir):
    described = duck.execute("DESCRIBE residue_pairs").fetchall()
    names = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string"}
    expected = [
        (name, names[typ], "string" if typ == "VARCHAR" else "numeric")
        for name, typ, *_ in described if name not in ("pair_id", "chain_id", "class")
    ]
    got = [(r["feature"], r["data_type"], r["kind"]) for r in pairs.feature_inventory(spark, data_dir).orderBy("feature_idx").collect()]
    assert got == expected
