"""Profiling and housekeeping of a raw table: missing values, cardinality, copies, preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def null_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per column: ``column, position, n_rows, n_null, n_nan, n_rows_with_null_feature``.

    A NaN is counted as NaN, not as NULL; ``n_nan`` is 0 for non-floating columns.  The
    last column counts rows where any feature is NULL or NaN.  All counts come from one
    aggregation, unpivoted afterwards (one row per column).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    missing_feature = F.lit(False)
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"null{i}"))
        nan = F.isnan(c) if _is_floating(f.dataType) else F.lit(False)
        aggs.append(F.count_if(F.coalesce(nan, F.lit(False))).alias(f"nan{i}"))
        if f.name in features:
            missing_feature = missing_feature | c.isNull() | F.coalesce(nan, F.lit(False))
    aggs.append(F.count_if(missing_feature).alias("n_missing"))
    wide = df.agg(*aggs)
    per_column = F.posexplode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column"), F.col(f"null{i}").alias("n_null"), F.col(f"nan{i}").alias("n_nan"))
                for i, f in enumerate(fields)
            ]
        )
    )
    return wide.select("n_rows", "n_missing", per_column.alias("position", "s")).select(
        F.col("s.column").alias("column"),
        F.col("position").cast("int").alias("position"),
        "n_rows",
        F.col("s.n_null").alias("n_null"),
        F.col("s.n_nan").alias("n_nan"),
        F.col("n_missing").alias("n_rows_with_null_feature"),
    )


def approx_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """``(feature, approx_distinct)``: HyperLogLog++ estimate of distinct non-NULL values.

    ``rsd`` is the target relative standard deviation.  0.02 keeps estimates within a
    few percent with sketches of a few kilobytes per task; 0.01 quadruples the sketch
    and its merge cost for little gain, 0.05 can miss by more than 5%.
    """
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(cols)])
    per_col = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"d{i}").cast("double").alias("approx_distinct"))
                  for i, c in enumerate(cols)])
    )
    return wide.select(per_col.alias("s")).select("s.feature", "s.approx_distinct")


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each row; NULL matches NULL and NaN matches NaN."""
    return df.dropDuplicates()


def head_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps its own ``n`` best)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
