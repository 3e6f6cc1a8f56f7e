"""Per-cell weights, row scores and the cut of the weight search.

Weighting works on the *array layout*: each row carries its features as one
``values array<double>`` column, so plans have the same shape for 16 or 600 features
and each step is one small array expression (``transform``, ``zip_with``,
``aggregate``) whatever the feature count.

* A cell is one (row, feature) value ``v`` with its own weight ``w``.
* ``sumTotal`` is the row's sum of values, ``sum`` its sum of ``w * v``; each is added
  left to right in feature order and is NULL if any term is NULL.
* ``total = sumTotal * class`` gates the scores by the label.
* The cut is ``max(sumTotal over class-1 rows with sumTotal > 0) / n_features``.
* The sequential weight search converges to ``w* = cut / v`` where ``v > cut`` and to 1
  elsewhere (:func:`limit_weight`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellweights.functions.rows import quoted


SCORE_COLUMNS = ("class", "sum", "sumTotal", "total")


def value_array(cols: Sequence[str]) -> Column:
    """The features as one ``array<double>``, in the given order."""
    return F.array(*[F.col(quoted(c)).cast("double") for c in cols])


def array_left_sum(array_col: str | Column) -> Column:
    """Elements of an array added left to right from 0; NULL if any element is NULL."""
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x)


def raw_row_sum(n_features: int | None = None, array_col: str = "values") -> Column:
    """``sumTotal``: the row's values added left to right; NULL if any is NULL."""
    return array_left_sum(array_col)


def limit_weights(array_col: str, cut: float) -> Column:
    """:func:`limit_weight` of every element of an array column."""
    return F.transform(F.col(array_col), lambda v: limit_weight(v, cut))


def limit_weight(v: Column, cut: float) -> Column:
    """Closed-form weight of a cell: ``cut / v`` if ``v > cut``, else 1; NULL for NULL ``v``."""
    c = F.lit(float(cut))
    return F.when(v.isNull(), F.lit(None).cast("double")).when(v > c, c / v).otherwise(F.lit(1.0))


@dataclass(frozen=True)
class CutStats:
    """Statistics behind the cut of the weight search."""

    n_kept: int
    n_kept_positive: int
    n_gated: int
    max_sum_total: float | None
    n_features: int

    @property
    def cut(self) -> float | None:
        if self.max_sum_total is None:
            return None
        return self.max_sum_total / self.n_features

    def require_positive_cut(self) -> float:
        """The cut; fails when no row is gated or the cut is not above 0."""
        if self.n_gated == 0 or self.cut is None or not self.cut > 0:
            raise ValueError(
                f"the weight search needs a positive cut: {self.n_gated} gated rows, cut={self.cut}"
            )
        return self.cut
