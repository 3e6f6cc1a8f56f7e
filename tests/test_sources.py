"""Reading delimited text files and writing Parquet that is never overwritten."""

from __future__ import annotations

import os
import tempfile

import pytest

from cellweights.sources.landed import TRIAL_HEADER, TRIAL_SCHEMA, lines_from_text, read_delimited_text
from cellweights.sources.parquet import write_new_parquet


def _write(folder, name, text, newline="\n"):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text.replace("\n", newline))


def test_text_lines_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up contact-like files, one with Windows line ends.
    _write(folder, "a.data", "1,x\n2,y\n")
    _write(folder, "b.data", "3,z\n\n4,w\n", newline="\r\n")
    rows = sorted((os.path.basename(r["file_name"]), r["at"], r["line"]) for r in lines_from_text(spark, folder).collect())
    assert [(name, line) for name, _, line in rows] == [
        ("a.data", "1,x"), ("a.data", "2,y"), ("b.data", "3,z"), ("b.data", ""), ("b.data", "4,w")
    ]


def test_large_text_file_is_read_by_several_tasks(spark):
    """One file in many splits: every line once, the header no record, its repetition quarantined."""
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up trial lines.
    lines = [f"{i}|0.5|H|K|0.25|-0.6|turn|{i % 2}" for i in range(5000)]
    _write(folder, "t.csv", "\n".join([TRIAL_HEADER, *lines[:3000], TRIAL_HEADER, *lines[3000:]]), newline="\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        records, bad = read_delimited_text(spark, folder, TRIAL_SCHEMA, "|", header=TRIAL_HEADER)
        assert records.rdd.getNumPartitions() > 4
        assert sorted(r["separation"] for r in records.collect()) == list(range(5000))
        assert [(r["line"], r["reason"]) for r in bad.collect()] == [(TRIAL_HEADER, "header")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_pipe_files_with_header(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up trial files: one good line, one short line, one bad integer, one empty field.
    _write(folder, "t1.csv", TRIAL_HEADER + "\n21|0.26|H|K|0.3963|-0.6|turn|1\n5|0.1|C\n", newline="\r\n")
    _write(folder, "t2.csv", TRIAL_HEADER + "\nx|0.2|E|A|0.1|0.2|loop|0\n7||H|G|0.5|-1|turn|0\n")
    records, bad = read_delimited_text(spark, folder, TRIAL_SCHEMA, "|", header=TRIAL_HEADER)
    got = sorted((r["separation"], r["sa_i"], r["loop_kind"], r["class"]) for r in records.collect())
    assert got == [(7, None, "turn", 0), (21, 0.26, "turn", 1)]
    assert sorted(r["reason"] for r in bad.collect()) == ["field_count", "type:separation"]


def test_wrong_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(folder, "t.csv", "a|b\n1|2\n")
    with pytest.raises(ValueError):
        read_delimited_text(spark, folder, TRIAL_SCHEMA, "|", header=TRIAL_HEADER)


def test_existing_target_is_left_alone(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    write_new_parquet(spark.range(3), target)
    with pytest.raises(Exception):
        write_new_parquet(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cardinality_within_five_percent(spark, folder):
    from pyspark.sql import functions as F

    from cellweights.plans import pairs
    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    approx = {r["feature"]: r["approx_distinct"] for r in pairs.approx_string_cardinality(spark, path).collect()}
    raw = pairs.raw_pairs(spark, path)
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in approx]).first().asDict()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n
