"""Reference SQL (DuckDB dialect) for the vector, embedding and label jobs, used to test them.

Views: ``pair_vectors``, ``embeddings`` and ``labels``.  Nearest-neighbour jobs have no
SQL here; their tests compare with a brute-force NumPy computation instead.
"""

from __future__ import annotations

from cellweights.plans.sql_text import array_scale_ctes, rank_ctes, ranking_select, sample_draw

CLEAN_VECTORS = (
    "label IN (0.0, 1.0) AND features IS NOT NULL AND len(features) = 16 "
    "AND len(list_filter(features, lambda x: x IS NULL)) = 0"
)

CONFLICTING_VECTORS_SQL = """
SELECT features, count(*)::BIGINT AS n_rows, list_sort(list_distinct(list(label))) AS labels,
       list_sort(list(vector_id)) AS vector_ids
FROM pair_vectors WHERE features IS NOT NULL AND label IS NOT NULL
GROUP BY features HAVING count(DISTINCT label) >= 2"""

_VEC = array_scale_ctes("vec", "pair_vectors", "vector_id", "label", "features", 16, CLEAN_VECTORS)

RANK_VECTOR_DIMENSIONS_SQL = f"""WITH {_VEC}, {rank_ctes('vr', 'vec_prepared', 'vector_id', [f'f{i}' for i in range(16)])}
{ranking_select('vr', 16, 90, None)}"""

_EMB = array_scale_ctes("emb", "embeddings", "vec_id", "CASE WHEN label = 0 THEN 1 ELSE 0 END", "embedding", 64)

RANK_EMBEDDING_DIMENSIONS_SQL = f"""WITH {_EMB}, {rank_ctes('er', 'emb_prepared', 'vec_id', [f'f{i}' for i in range(64)])}
{ranking_select('er', 64, 5, None)}"""

BALANCE_LABELS_MAJORITY_SQL = f"""
WITH l AS (SELECT * FROM labels WHERE quality IN (0, 1)),
c AS (SELECT count(*) FILTER (WHERE quality = 1) AS np, count(*) FILTER (WHERE quality = 0) AS nn FROM l)
SELECT doc_id, quality, toxic FROM l, c
WHERE quality = 1 OR (quality = 0 AND {sample_draw('doc_id')} < least(1.0, np::DOUBLE / nn))"""
