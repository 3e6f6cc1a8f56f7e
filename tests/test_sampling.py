"""Samples by hash are those of a plain sort, from a small part of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellweights.functions.keyed import key_hash
from cellweights.operators.sampling import first_by_hash


@pytest.mark.parametrize("n", [1, 50, 30_000])
def test_first_by_hash(spark, n):
    rows = spark.range(20_000, numPartitions=50)
    text = key_hash(F.col("id").cast("string"))
    for hashed, limits in ((F.xxhash64("id"), {}), (text, {"low": 0, "span": 1 << 32})):
        want = sorted(rows.select(hashed.alias("h"), "id").collect())[:n]
        found = first_by_hash(rows, hashed, F.col("id"), n, **limits)
        assert [r["id"] for r in found.collect()] == [r["id"] for r in want]


def test_few_rows_reach_the_sort(spark):
    """With a limit of 100 and 50 partitions, a plain sort would bring up to 5,000 rows together."""
    rows = spark.range(20_000, numPartitions=50)
    plan = first_by_hash(rows, F.xxhash64("id"), F.col("id"), 100)
    bound = (100 + 100 + 20) / 20_000
    assert rows.where(F.xxhash64("id") < F.lit(-(1 << 63) + int(bound * (1 << 64)))).count() < 300
    assert "Filter" in plan._jdf.queryExecution().optimizedPlan().toString()
