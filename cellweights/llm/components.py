"""Connected components of a graph of links, computed as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a, b``) but the smallest of each component.

    ``component`` is the smallest id that a node reaches.  Every round first ties a node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, until each node hangs on
    its component's smallest.  The number of rounds grows with the logarithm of the longest
    path.  Neighbours are never gathered in one row, so a node may have any number of them.
    """
    spark = links.sparkSession
    save = lambda df: write_and_reload(spark, df.where("high > low").distinct(), new_work_path(spark, "links"))
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    tied = save(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")))
    before, now = None, state(tied)
    while now != before:
        both = tied.select(F.col("high").alias("node"), F.col("low").alias("next")).union(tied.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        larger = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        tied = save(smaller.union(lowest.select("high", "least")))
        before, now = now, state(tied)
    return tied.select(F.col("high").alias("id"), F.col("low").alias("component"))
