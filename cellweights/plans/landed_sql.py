"""Reference SQL (DuckDB dialect) for the landed-file and trial-file jobs, used to test them.

Views: ``pair_lines``, ``name_lists`` and ``trial_lines``.  The contact files follow the
declared layout of :data:`cellweights.sources.landed.CONTACT_SCHEMA` (the order both
names files give) and the trial files :data:`cellweights.sources.landed.TRIAL_SCHEMA`.
"""

from __future__ import annotations

from collections.abc import Sequence

from cellweights.plans.sql_text import (
    dictionary_ctes,
    left_sum,
    prepare_ctes,
    rank_ctes,
    ranking_select,
    start_weight,
)
from cellweights.sources.landed import CONTACT_SCHEMA, TRIAL_SCHEMA

INT_RE = r"[+-]?[0-9]+"
DOUBLE_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _ok(field: str, typ: str) -> str:
    if typ == "int":
        return (f"({field} = '' OR (regexp_full_match({field}, '{INT_RE}') AND "
                f"TRY_CAST({field} AS BIGINT) BETWEEN -2147483648 AND 2147483647))")
    if typ == "bigint":
        return f"({field} = '' OR (regexp_full_match({field}, '{INT_RE}') AND TRY_CAST({field} AS BIGINT) IS NOT NULL))"
    if typ == "double":
        return f"({field} = '' OR regexp_full_match({field}, '{DOUBLE_RE}'))"
    return "TRUE"


def _typed(field: str, typ: str) -> str:
    sql_type = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}.get(typ)
    if sql_type is None:
        return f"NULLIF({field}, '')"
    return f"TRY_CAST(NULLIF({field}, '') AS {sql_type})"


def checked_ctes(p: str, lines: str, layout: Sequence[tuple[str, str]], sep: str) -> str:
    """``{p}_checked`` (fields, n_fields, reason) and ``{p}_records`` (typed good lines)."""
    n = len(layout)
    reason = " ".join(
        f"WHEN NOT {_ok(f'f[{i + 1}]', t)} THEN 'type:{name}'" for i, (name, t) in enumerate(layout) if t != "string"
    )
    typed = ", ".join(f"{_typed(f'f[{i + 1}]', t)} AS {name}" for i, (name, t) in enumerate(layout))
    return f"""{p}_fields AS (
  SELECT *, string_split(line, '{sep}') AS f, len(string_split(line, '{sep}'))::INT AS n_fields FROM {lines}
), {p}_checked AS (
  SELECT *, CASE WHEN n_fields <> {n} THEN 'field_count' {reason} END AS reason FROM {p}_fields
), {p}_records AS (
  SELECT line_id, {typed} FROM {p}_checked WHERE reason IS NULL
)"""


UNIQUE_LINES = r"""unique_lines AS (
  SELECT line_id, file_name, line_no, line FROM (
    SELECT line_id, arg_min(file_name, arrived_at) AS file_name, arg_min(line_no, arrived_at) AS line_no,
           regexp_replace(arg_min(line, arrived_at), '\r$', '') AS line
    FROM pair_lines GROUP BY line_id
  ) WHERE line <> ''
)"""

CONTACT = checked_ctes("pl", "unique_lines", CONTACT_SCHEMA, ",")
CONTACT_NAMES = [n for n, _ in CONTACT_SCHEMA]
CONTACT_FEATURES = CONTACT_NAMES[:-1]
CONTACT_STRINGS = [n for n, t in CONTACT_SCHEMA[:-1] if t == "string"]
CONTACT_NUMERIC = [n for n, t in CONTACT_SCHEMA[:-1] if t != "string"]

INGEST_PAIR_FILES_SQL = f"WITH {UNIQUE_LINES}, {CONTACT} SELECT * FROM pl_records"

VALIDATE_PAIR_LINES_SQL = f"""WITH {UNIQUE_LINES}, {CONTACT}
SELECT line_id, file_name, line_no, n_fields, reason FROM pl_checked WHERE reason IS NOT NULL"""

READ_PAIR_LINES_INFERRED_SQL = f"""WITH {UNIQUE_LINES}, cells AS (
  SELECT k, NULLIF(string_split(line, ',')[k + 1], '') AS v FROM unique_lines, range(0, 24) t(k)
)
SELECT '_c' || k::VARCHAR AS "column", k::INT AS position,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(v IS NULL OR (regexp_full_match(v, '{INT_RE}') AND TRY_CAST(v AS BIGINT) BETWEEN -2147483648 AND 2147483647)) THEN 'int'
            WHEN bool_and(v IS NULL OR (regexp_full_match(v, '{INT_RE}') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) THEN 'bigint'
            WHEN bool_and(v IS NULL OR regexp_full_match(v, '{DOUBLE_RE}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_count
FROM cells GROUP BY k"""

READ_NAME_RECORDS_SQL = """
SELECT list_id, (generate_subscripts(parts, 1) - 1)::INT AS position, unnest(parts) AS record FROM (
  SELECT list_id, CASE WHEN body LIKE '%,' THEN list_slice(string_split(body, ','), 1, len(string_split(body, ',')) - 1)
                       ELSE string_split(body, ',') END AS parts
  FROM name_lists
)"""

CHECK_NAME_LISTS_SQL = r"""
WITH parsed AS (
  SELECT list_id, file_name,
         CASE WHEN file_name LIKE '%.header'
              THEN list_concat(list_transform(string_split(body, ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), ['class'])
              ELSE list_transform(string_split(body, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS names
  FROM name_lists
)
SELECT list_id, file_name, names, len(names)::INT AS n_names,
       (len(names) = 24 AND NOT list_contains(names, '') AND len(list_distinct(names)) = len(names)
        AND names[-1] = 'class') AS valid
FROM parsed"""

_PREPARED_FILES = prepare_ctes("pf", "pl_records", ["line_id"], CONTACT_FEATURES, CONTACT_STRINGS, [], "minmax")

PREPARE_PAIR_FILES_SQL = f"WITH {UNIQUE_LINES}, {CONTACT}, {_PREPARED_FILES} SELECT * FROM pf_prepared"

INGEST_AND_RANK_SQL = f"""WITH {UNIQUE_LINES}, {CONTACT}, {_PREPARED_FILES},
{rank_ctes('ir', 'pf_prepared', 'line_id', CONTACT_FEATURES)}
{ranking_select('ir', len(CONTACT_FEATURES), 90, CONTACT_FEATURES)}"""

# ---------------------------------------------------------------- trial files

TRIAL_LINES = "trial_data AS (SELECT * FROM trial_lines WHERE line_no > 0 AND line <> '')"
TRIAL = checked_ctes("tr", "trial_data", TRIAL_SCHEMA, "|")
TRIAL_FEATURES = [n for n, _ in TRIAL_SCHEMA[:-1]]
TRIAL_STRINGS = [n for n, t in TRIAL_SCHEMA[:-1] if t == "string"]

READ_TRIAL_FILES_SQL = f"""WITH {TRIAL_LINES}, {TRIAL}
SELECT r.line_id, d.file_name, {', '.join('r.' + n for n, _ in TRIAL_SCHEMA)}
FROM tr_records r JOIN trial_lines d ON d.line_id = r.line_id"""

STRING_INDEX_ASC_SQL = f"WITH {TRIAL_LINES}, {TRIAL}, {dictionary_ctes('ta', 'tr_records', TRIAL_STRINGS, 'ASC')} SELECT * FROM ta_dict"


def _trial_vals() -> str:
    cols = []
    joins = []
    for c in TRIAL_FEATURES:
        if c in TRIAL_STRINGS:
            cols.append(f"k_{c}.idx::DOUBLE")
            joins.append(f"LEFT JOIN ta_dict k_{c} ON k_{c}.feature = '{c}' AND k_{c}.value = r.{c}")
        else:
            cols.append(f"r.{c}::DOUBLE")
    return f"""tv AS (
  SELECT r.line_id, r.class, [{', '.join(cols)}] AS vals FROM tr_records r {' '.join(joins)}
), tw AS (
  SELECT line_id, class, vals,
         {left_sum([f"{start_weight('line_id', str(i))} * vals[{i + 1}]" for i in range(len(TRIAL_FEATURES))])} AS sum0,
         {left_sum([f"vals[{i + 1}]" for i in range(len(TRIAL_FEATURES))])} AS sumTotal
  FROM tv
), tcut AS (
  SELECT max(sumTotal) FILTER (WHERE sum0 * class > 0) / {len(TRIAL_FEATURES)}.0 AS cut FROM tw
), tfinal AS (
  SELECT tw.*, sum0 * class AS total,
         sum0 + {left_sum([f"(CASE WHEN vals[{i + 1}] > cut THEN cut / vals[{i + 1}] ELSE 1.0::DOUBLE END) * vals[{i + 1}]"
                          for i in range(len(TRIAL_FEATURES))])} AS final_sum
  FROM tw, tcut
), tcells AS (
  SELECT i::INT - 1 AS feature_idx, CASE WHEN vals[i] > cut THEN cut / vals[i] ELSE 1.0::DOUBLE END AS weight
  FROM tw, tcut, range(1, {len(TRIAL_FEATURES) + 1}) t(i) WHERE vals[i] IS NOT NULL
)"""


_TRIAL_WEIGHTS = f"WITH {TRIAL_LINES}, {TRIAL}, {dictionary_ctes('ta', 'tr_records', TRIAL_STRINGS, 'ASC')}, {_trial_vals()}"

WEIGH_TRIAL_FILES_SQL = f"{_TRIAL_WEIGHTS} {ranking_select('t', len(TRIAL_FEATURES), 90, TRIAL_FEATURES, 'tcells')}"

TRIAL_ROW_SUMS_SQL = f"{_TRIAL_WEIGHTS} SELECT line_id, class, sum0, sumTotal, total, final_sum FROM tfinal"
