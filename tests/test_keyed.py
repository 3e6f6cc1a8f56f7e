"""Keyed draws: fixed values, agreement with Python, independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellweights.functions.keyed import cell_start_state, key_hash, key_hash_text, key_text, sample_draw
from cellweights.operators.sampling import bernoulli_sample


def test_known_hash():
    assert key_hash_text("42:w:7:3") == 1652500311


def test_spark_hash_matches_python(spark):
    df = spark.range(0, 50).select(F.col("id"), key_hash(key_text(42, "w", F.col("id"), F.lit(3))).alias("h"))
    for r in df.collect():
        assert r["h"] == key_hash_text(f"42:w:{r['id']}:3")


def test_start_state_range(spark):
    df = spark.range(0, 2000).select(cell_start_state(42, F.col("id"), 5).alias("x"))
    row = df.agg(F.min("x"), F.max("x")).first()
    assert 1 <= row[0] and row[1] <= 2147483646


def test_null_key_gives_no_draw(spark):
    df = spark.createDataFrame([(None,), (1,)], "k bigint").select(sample_draw(42, F.col("k")).alias("u"))
    assert [r["u"] is None for r in df.collect()] == [True, False]


def test_sample_independent_of_partitioning(spark):
    base = spark.range(0, 5000).withColumnRenamed("id", "pair_id")
    a = {r[0] for r in bernoulli_sample(base.repartition(1), 0.1, "pair_id").collect()}
    b = {r[0] for r in bernoulli_sample(base.repartition(7), 0.1, "pair_id").collect()}
    assert a == b and 350 < len(a) < 650
