"""Work beside columns of any name, whatever dots they hold and however they are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweights.functions.rows import quoted


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, in order."""
    return [F.col(quoted(name)) for name in df.columns]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until ``df`` has no such column in any case of letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
