"""Parquet sink: unpartitioned tables that are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as unpartitioned Parquet; fail, changing nothing, if ``path`` exists.

    Spark's ``errorifexists`` mode checks the location before any task starts, so an
    existing table is left exactly as it was.
    """
    df.write.mode("errorifexists").parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new location and return the written table read back.

    Later stages then start from the compact written columns instead of recomputing
    the plan that produced them.
    """
    write_new_parquet(df, path)
    return spark.read.parquet(path)
