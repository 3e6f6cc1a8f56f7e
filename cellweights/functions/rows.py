"""Small expressions over columns and their cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(array_col: str | Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array column, NULL when out of range."""
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.get(col, F.lit(i))


def quoted(name: str) -> str:
    """``name`` as Spark reads one column name, whatever dots or backticks it holds."""
    return "`" + name.replace("`", "``") + "`"
