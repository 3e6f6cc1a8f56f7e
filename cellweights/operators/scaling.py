"""Column extrema and rescaling.

Extrema are one global aggregation (partial per task, one row at the end) that ignores
NULL and NaN.  The rescaled columns are then one projection with the extrema as
literals: no join and no shuffle.

* ``minmax``:  ``(x - min) / (max - min)``; a constant column gives 0.0.
* ``offset``:  ``x - min/max - min``, the as-written formula kept for parity runs
  (operator precedence makes it a shift by one constant); NULL where ``max = 0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellweights.functions.rows import quoted


def clean_double(df: DataFrame, c: str) -> Column:
    """Column ``c`` as double with NaN turned into NULL."""
    col = F.col(quoted(c)).cast("double")
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def column_extrema(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """``{column: (min, max)}`` over all rows, ignoring NULL and NaN; one aggregation."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = clean_double(df, c)
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"mn{i}"], row[f"mx{i}"]) for i, c in enumerate(cols)}


def minmax_expr(x: Column, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)``, 0.0 for a constant column, NULL for a NULL cell."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def offset_expr(x: Column, lo: float | None, hi: float | None) -> Column:
    """``x - lo/hi - lo``, the as-written formula; NULL where ``hi`` is 0."""
    if lo is None or hi is None or hi == 0:
        return F.lit(None).cast("double")
    return x - F.lit(float(lo)) / F.lit(float(hi)) - F.lit(float(lo))


def rescale(
    df: DataFrame,
    cols: Sequence[str],
    extrema: dict[str, tuple[float | None, float | None]],
    method: str = "minmax",
) -> DataFrame:
    """Rescale ``cols`` in place, as doubles, with precomputed ``extrema``."""
    expr = {"minmax": minmax_expr, "offset": offset_expr}[method]
    return df.withColumns({c: expr(clean_double(df, c), *extrema[c]) for c in cols})
