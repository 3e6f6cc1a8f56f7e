"""Keyed Bernoulli sampling and class balancing.

A row is kept when its keyed draw ``u = (h('<seed>:s:<id>') + 0.5) / 2^32`` falls below
the fraction.  The draw depends only on the row id, so the sample is the same under any
partitioning or row order, and copies of a row share their fate.  Sampling is a filter:
no shuffle, and the predicate runs inside the scan's generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweights.functions.keyed import sample_draw


def bernoulli_sample(df: DataFrame, fraction: float, key: str, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(sample_draw(seed, F.col(key)) < F.lit(float(fraction)))


def first_by_hash(df: DataFrame, hashed: Column, tie: Column, n: int, low: int = -(1 << 63), span: int = 1 << 64) -> DataFrame:
    """The ``n`` rows of ``df`` with the smallest ``hashed`` value, ties by ``tie``.

    A sort with a limit takes ``n`` rows from every partition to one place.  Hashes are even over ``span`` values
    from ``low`` on, so a filter first leaves little more than ``n`` rows of the whole table.
    """
    share = (n + 10 * math.sqrt(n) + 20) / max(1, df.count())
    few = df.where(hashed < F.lit(low + int(share * span))) if share < 1 else df
    return few.orderBy(hashed, tie).limit(n)


def class_counts(df: DataFrame, label: str = "class") -> tuple[int, int]:
    """``(n_positive, n_negative)``: rows of class 1 and class 0, in one aggregation."""
    row = df.agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    return int(row["p"]), int(row["n"])


def balance_classes(
    df: DataFrame, key: str, label: str = "class", seed: int = 42,
    counts: tuple[int, int] | None = None,
) -> DataFrame:
    """Keep every class-1 row and sample class-0 rows at ``min(1, nP / nN)``.

    Rows with any other label (NULL included) are dropped.  Fails if either class is
    empty, since the fraction would be undefined or the result empty.
    """
    n_pos, n_neg = counts if counts is not None else class_counts(df, label)
    if n_pos == 0 or n_neg == 0:
        raise ValueError(f"balancing needs both classes: {n_pos} positive, {n_neg} negative rows")
    fraction = min(1.0, n_pos / n_neg)
    keep_negative = (F.col(label) == 0) & (sample_draw(seed, F.col(key)) < F.lit(fraction))
    return df.where((F.col(label) == 1) | keep_negative)
