"""Streams keep their state in as many partitions as the cluster works on at once."""

from __future__ import annotations

from datetime import datetime

import pytest

from cellweights.session import new_work_path
from cellweights.sources.landed import CONTACT_SCHEMA
from cellweights.streaming import contacts

NAMES = [name for name, _ in CONTACT_SCHEMA]


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield 40
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def landing(spark):
    """Five lines made up for the test, one of them landed twice."""
    folder, then = new_work_path(spark, "landing"), datetime(2024, 1, 1)
    fields = ["A" if typ == "string" else "1" for _, typ in CONTACT_SCHEMA[:-1]]
    lines = [(i % 5, "a.csv", i, then, then, ",".join([*fields, "negative" if i % 5 else "positive"])) for i in range(6)]
    spark.createDataFrame(lines, contacts.LINE_SCHEMA).write.parquet(folder)
    return folder


def state_partitions(query) -> set[int]:
    query.awaitTermination()
    return {state.numShufflePartitions for done in query.recentProgress for state in done.stateOperators}


def aggregated(spark, landing, aggregate):
    """The last snapshot of a running aggregate, whose state has one partition per task slot."""
    out = new_work_path(spark, "state")
    query = contacts.start_running_aggregate(spark, landing, NAMES, aggregate, f"{out}/snapshots", f"{out}/saved")
    assert state_partitions(query) == {max(8, spark.sparkContext.defaultParallelism)}
    return contacts.latest_snapshot(spark, f"{out}/snapshots")


def test_string_dictionaries(spark, landing, many_partitions):
    found = aggregated(spark, landing, lambda records: contacts.value_count_agg(records, ["aa_i", "ss_j"]))
    assert {tuple(row) for row in found.collect()} == {("aa_i", "A", 5), ("ss_j", "A", 5)}
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(many_partitions)


def test_ingest(spark, landing, many_partitions):
    out = new_work_path(spark, "state")
    query = contacts.start_ingest(spark, landing, NAMES, f"{out}/table", f"{out}/saved")
    assert state_partitions(query) == {max(8, spark.sparkContext.defaultParallelism)}
    records = contacts.ingested_records(spark, f"{out}/table", NAMES)
    assert sorted(row["line_id"] for row in records.collect()) == [0, 1, 2, 3, 4]


def test_class_counts(spark, landing, many_partitions):
    found = aggregated(spark, landing, contacts.class_count_agg)
    assert {tuple(row) for row in found.collect()} == {(0, 4), (1, 1)}


def test_column_extrema(spark, landing, many_partitions):
    found = aggregated(spark, landing, lambda records: contacts.extrema_agg(records, ["separation"]))
    assert [tuple(row) for row in found.collect()] == [(1.0, 1.0, 5)]
