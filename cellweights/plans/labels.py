"""Balancing a labelled table whose positives are the majority (``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.operators.sampling import balance_classes
from cellweights.session import read_table

SEED = 42


def balance_labels_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance ``labels`` with ``quality`` as the class; other quality values are dropped.

    With positives in the majority the negative fraction ``nP / nN`` exceeds 1 and is
    capped at 1, so every row of either class is kept.
    """
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isin(0, 1))
    kept = balance_classes(labels.withColumn("class", F.col("quality")), "doc_id", "class", SEED)
    return kept.select("doc_id", "quality", "toxic")
