"""Distributed positions within groups, including one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellweights.operators.indexing import position_within


def test_positions_match_row_number_with_a_hot_group(spark):
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 3001).alias("v"))
    cold = spark.range(0, 50).select(F.concat(F.lit("c"), (F.col("id") % 5).cast("string")).alias("g"),
                                     F.col("id").alias("v"))
    df = hot.unionByName(cold).repartition(6)
    got = position_within(df, ["g"], [F.col("v").desc()], out="pos")
    expected = df.withColumn("pos", (F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc())) - 1).cast("int"))
    assert sorted(map(tuple, got.select("g", "v", "pos").collect())) == sorted(map(tuple, expected.select("g", "v", "pos").collect()))


def test_window_and_distributed_rankings_agree(spark, data_dir):
    from cellweights.operators.indexing import string_dictionaries
    from cellweights.plans import pairs

    raw = pairs.raw_pairs(spark, data_dir)
    cols = ["aa_i", "ss_j", "window_i"]
    by_window = string_dictionaries(raw, cols, "desc")
    distributed = string_dictionaries(raw, cols, "desc", window_entries=0)
    assert sorted(map(tuple, by_window.collect())) == sorted(map(tuple, distributed.collect()))


def test_salted_shuffle_join_equals_broadcast(spark, data_dir):
    from cellweights.operators.indexing import apply_dictionaries, ranked_dictionaries
    from cellweights.plans import pairs

    raw = pairs.raw_pairs(spark, data_dir)
    cols = ["ss_i", "aa_j", "window_i"]
    dictionaries, sizes = ranked_dictionaries(raw, cols)
    from collections import Counter

    from tests.compare import spark_rows

    broadcast = Counter(spark_rows(apply_dictionaries(raw, dictionaries, cols, sizes)))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = apply_dictionaries(raw, dictionaries, cols, sizes, broadcast_bytes=0, hot_rows=50)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert Counter(spark_rows(salted)) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_null_rows_are_spread_in_the_shuffle_join(spark):
    from cellweights.operators.indexing import apply_dictionaries, ranked_dictionaries

    df = spark.range(9000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("v"), F.col("id") % 500)).alias("value"))
    dictionaries, sizes = ranked_dictionaries(df, ["value"])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = apply_dictionaries(df, dictionaries, ["value"], sizes, broadcast_bytes=0)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(tasks) == 9000 and max(tasks) < 2 * 9000 / 8
