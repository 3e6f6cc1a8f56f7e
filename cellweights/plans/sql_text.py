"""Builders of reference SQL (DuckDB dialect) for the jobs' own tests.

The jobs run on Spark; these builders state the same results in plain SQL so that a
second engine can check them.  They assemble CTE text from a declared layout: a source
relation, its id columns, features (in order), which features are strings and which
may hold NaN.  Keyed draws follow the same MD5 rule as the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence


def h(text: str) -> str:
    """``h(t)``: first 8 hex digits of ``md5(t)`` as a BIGINT."""
    return f"('0x' || substr(md5({text}), 1, 8))::BIGINT"


def sample_draw(key: str, seed: int = 42) -> str:
    return f"({h(f"'{seed}:s:' || {key}::VARCHAR")} + 0.5) / 4294967296.0"


def start_weight(key: str, idx: str, seed: int = 42) -> str:
    return f"(({h(f"'{seed}:w:' || {key}::VARCHAR || ':' || {idx}::VARCHAR")} % 2147483646 + 1) / 2147483647.0)"


def left_sum(terms: Sequence[str]) -> str:
    return "(0.0::DOUBLE" + "".join(f" + {t}" for t in terms) + ")"


def dictionary_ctes(p: str, source: str, strings: Sequence[str], order: str = "DESC") -> str:
    """``{p}_dict(feature, value, n, idx)``: frequency ranks of each string column."""
    unions = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM {source}" for c in strings)
    return f"""{p}_counts AS (
  SELECT feature, value, count(*)::BIGINT AS n FROM ({unions}) WHERE value IS NOT NULL GROUP BY feature, value
), {p}_dict AS (
  SELECT feature, value, n, (row_number() OVER (PARTITION BY feature ORDER BY n {order}, value) - 1)::INT AS idx
  FROM {p}_counts
)"""


def prepare_ctes(p: str, source: str, ids: Sequence[str], features: Sequence[str], strings: Sequence[str],
                 nan_cols: Sequence[str], method: str = "minmax", label: str = "class") -> str:
    """``{p}_prepared(ids…, features…, class)``: ranks, rescaled doubles and the 0/1 label."""
    cols, joins = [], []
    for c in features:
        if c in strings:
            cols.append(f"k_{c}.idx::DOUBLE AS {c}")
            joins.append(f"LEFT JOIN {p}_dict k_{c} ON k_{c}.feature = '{c}' AND k_{c}.value = r.{c}")
        elif c in nan_cols:
            cols.append(f"CASE WHEN isnan(r.{c}) THEN NULL ELSE r.{c}::DOUBLE END AS {c}")
        else:
            cols.append(f"r.{c}::DOUBLE AS {c}")
    id_list = ", ".join(f"r.{i}" for i in ids)
    ext = ", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in features)
    if method == "minmax":
        scaled = [
            f"CASE WHEN mx_{c} IS NULL THEN NULL WHEN mx_{c} = mn_{c} THEN CASE WHEN {c} IS NOT NULL THEN 0.0::DOUBLE END "
            f"ELSE ({c} - mn_{c}) / (mx_{c} - mn_{c}) END AS {c}"
            for c in features
        ]
    else:
        scaled = [f"CASE WHEN mx_{c} IS NULL OR mx_{c} = 0 THEN NULL ELSE {c} - mn_{c} / mx_{c} - mn_{c} END AS {c}"
                  for c in features]
    dict_part = dictionary_ctes(p, source, strings) + ", " if strings else ""
    return f"""{dict_part}{p}_indexed AS (
  SELECT {id_list}, {', '.join(cols)}, r.{label} AS raw_class FROM {source} r {' '.join(joins)}
), {p}_ext AS (
  SELECT {ext} FROM {p}_indexed
), {p}_prepared AS (
  SELECT {', '.join(ids)}, {', '.join(scaled)}, CASE WHEN raw_class = 'negative' THEN 0 ELSE 1 END AS class
  FROM {p}_indexed, {p}_ext
)"""


def rank_ctes(p: str, prepared: str, key: str, features: Sequence[str], seed: int = 42) -> str:
    """Balance, cut and cells of the main job over a prepared relation.

    Defines ``{p}_values``, ``{p}_classes``, ``{p}_kept``, ``{p}_cut`` and ``{p}_cells``.
    """
    n = len(features)
    return f"""{p}_values AS (
  SELECT {key}, class, [{', '.join(features)}] AS vals, {left_sum(features)} AS sumTotal FROM {prepared}
), {p}_classes AS (
  SELECT count(*) FILTER (WHERE class = 1) AS np, count(*) FILTER (WHERE class = 0) AS nn FROM {p}_values
), {p}_kept AS (
  SELECT v.* FROM {p}_values v, {p}_classes c
  WHERE v.class = 1 OR (v.class = 0 AND {sample_draw('v.' + key, seed)} < least(1.0, c.np::DOUBLE / c.nn))
), {p}_cut AS (
  SELECT count(*)::BIGINT AS n_kept, count(*) FILTER (WHERE class = 1)::BIGINT AS n_kept_positive,
         count(*) FILTER (WHERE class = 1 AND sumTotal > 0)::BIGINT AS n_gated,
         max(sumTotal) FILTER (WHERE class = 1 AND sumTotal > 0) AS max_sum_total,
         {n}::INT AS n_features,
         max(sumTotal) FILTER (WHERE class = 1 AND sumTotal > 0) / {n}.0 AS cut
  FROM {p}_kept
), {p}_cells AS (
  SELECT k.{key}, k.class, i::INT - 1 AS feature_idx, k.vals[i] AS value
  FROM {p}_kept k, range(1, {n + 1}) t(i)
)"""


def ranking_select(p: str, n_features: int, k: int, names: Sequence[str] | None,
                   weights: str | None = None) -> str:
    """Final ranking over ``{p}_cells`` with closed-form weights (or a given weights relation)."""
    weights = weights or f"""(SELECT c.feature_idx, CASE WHEN c.value > x.cut THEN x.cut / c.value ELSE 1.0::DOUBLE END AS weight
      FROM {p}_cells c, {p}_cut x WHERE c.value IS NOT NULL)"""
    feature = ""
    if names is not None:
        listed = ", ".join(f"'{n}'" for n in names)
        feature = f"([{listed}])[feature_idx + 1] AS feature, "
    return f"""SELECT {feature}feature_idx, exp(log_product) AS product, log_product, rank FROM (
  SELECT feature_idx, log_product,
         (row_number() OVER (ORDER BY log_product NULLS LAST, feature_idx))::INT AS rank
  FROM (
    SELECT i::INT - 1 AS feature_idx, sum(ln(w.weight)) AS log_product
    FROM range(1, {n_features + 1}) t(i) LEFT JOIN {weights} w ON w.feature_idx = i - 1 GROUP BY i
  )
) WHERE rank <= {k}"""


def array_scale_ctes(p: str, source: str, key: str, label_expr: str, array_expr: str, width: int,
                     where: str = "TRUE") -> str:
    """``{p}_prepared(key, class, f0…)``: each array position min-max scaled over all rows."""
    elems = [f"({array_expr})[{i + 1}]::DOUBLE" for i in range(width)]
    cols = ", ".join(f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END AS f{i}" for i, e in enumerate(elems))
    feats = [f"f{i}" for i in range(width)]
    ext = ", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in feats)
    scaled = ", ".join(
        f"CASE WHEN mx_{c} IS NULL THEN NULL WHEN mx_{c} = mn_{c} THEN CASE WHEN {c} IS NOT NULL THEN 0.0::DOUBLE END "
        f"ELSE ({c} - mn_{c}) / (mx_{c} - mn_{c}) END AS {c}"
        for c in feats
    )
    return f"""{p}_raw AS (
  SELECT {key}, ({label_expr})::INT AS class, {cols} FROM {source} WHERE {where}
), {p}_ext AS (SELECT {ext} FROM {p}_raw
), {p}_prepared AS (SELECT {key}, class, {scaled} FROM {p}_raw, {p}_ext)"""
