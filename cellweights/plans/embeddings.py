"""Feature ranking on a table of embedding vectors (array layout from the start)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.plans.weighing import rank_value_frame
from cellweights.session import read_table


def array_width(df: DataFrame, col: str) -> int:
    """Largest array length of ``col`` (one small aggregation)."""
    n = df.agg(F.max(F.size(col))).first()[0]
    return int(n or 0)


def array_extrema(df: DataFrame, col: str) -> dict[int, tuple[float | None, float | None]]:
    """``{position: (min, max)}`` of a double array column, ignoring NULL and NaN.

    Aggregated in long form by position: one small key per array position.
    """
    cells = df.select(F.posexplode(F.col(col)).alias("pos", "x")).select(
        "pos", F.when(~F.isnan(F.col("x").cast("double")), F.col("x").cast("double")).alias("x")
    )
    rows = cells.groupBy("pos").agg(F.min("x").alias("mn"), F.max("x").alias("mx")).collect()
    return {int(r["pos"]): (r["mn"], r["mx"]) for r in rows}


def scale_array(df: DataFrame, col: str, width: int) -> DataFrame:
    """Min-max scale each position of a double array over all rows (constant gives 0.0)."""
    ext = array_extrema(df, col)
    lows, spans = [], []
    for i in range(width):
        lo, hi = ext.get(i, (None, None))
        lows.append(F.lit(lo).cast("double"))
        spans.append(F.lit(None if lo is None else hi - lo).cast("double"))
    low_arr, span_arr = F.array(*lows), F.array(*spans)

    def scaled(x, i):
        x = F.when(~F.isnan(x.cast("double")), x.cast("double"))
        lo, span = F.get(low_arr, i), F.get(span_arr, i)
        return F.when(x.isNull() | lo.isNull(), F.lit(None).cast("double")).when(
            span == 0, F.lit(0.0)
        ).otherwise((x - lo) / span)

    return df.withColumn(col, F.transform(F.col(col), scaled))


def rank_embedding_dimensions(spark: SparkSession, data_dir: str, k: int = 5, positive_label: int = 0,
                              seed: int = 42) -> DataFrame:
    """Which embedding dimensions have the smallest weight products.

    Every element of ``embedding`` (as double) is a feature, min-max scaled over all
    rows; rows whose ``label`` equals ``positive_label`` are class 1, all others 0.
    Balancing is keyed on ``vec_id``; the ``k`` smallest log-products are returned.
    """
    emb = read_table(spark, data_dir, "embeddings")
    width = array_width(emb, "embedding")
    vf = emb.select(
        F.col("vec_id"),
        F.when(F.col("label") == positive_label, 1).otherwise(0).cast("int").alias("class"),
        F.col("embedding").alias("values"),
    )
    vf = scale_array(vf, "values", width)
    return rank_value_frame(spark, vf, "vec_id", width, k=k, seed=seed)
