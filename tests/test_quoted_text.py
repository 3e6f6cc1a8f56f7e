"""Quoted fields and sequence records in text files made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellweights.plans import text_files
from cellweights.sources.landed import quoted_fields, read_delimited_text
from cellweights.sources.quoted import ingest_quoted_text, layout_from_names
from cellweights.sources.sequences import ingest_sequences

TYPES = {"id": "bigint", "said": "string", "size": "double"}
LINES = '1,"a, ""b""\nc|d",2.5\n2,,\n3,"",1e3\n4,cut short\n5,x,y\n6,"one","7",more\n\n7,"  \r\n|",0\n'
WANT = {(1, 'a, "b"\nc|d', 2.5), (2, None, None), (3, "", 1000.0), (7, "  \r\n|", 0.0)}


def test_quoted_fields_and_quarantine(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part.csv").write_text(LINES, newline="")
    layout = layout_from_names(" id, said ,size\n", TYPES)
    records, bad = ingest_quoted_text(spark, str(tmp_path / "table"), layout, ",", str(tmp_path / "out"))
    assert records.dtypes == [("id", "bigint"), ("said", "string"), ("size", "double")]
    assert {tuple(r) for r in records.collect()} == WANT
    assert {(r["bad_fields"][0], r["bad_reason"]) for r in bad.collect()} == {("4", "field_count"), ("5", "type:size"), ("6", "field_count")}


def test_headers_are_checked(spark, tmp_path):
    (tmp_path / "table").mkdir()
    for name, header in (("a", "id|said|size"), ("b", "id|said|size")):
        (tmp_path / "table" / name).write_text(f'{header}\n1|"{name}|"|2\n')
    layout = list(TYPES.items())
    records, _ = ingest_quoted_text(spark, str(tmp_path / "table"), layout, "|", str(tmp_path / "out"), header=True)
    assert {r["said"] for r in records.collect()} == {"a|", "b|"}
    (tmp_path / "table" / "c").write_text("id|size|said\n1|2|x\n")
    with pytest.raises(Exception, match="header"):
        ingest_quoted_text(spark, str(tmp_path / "table"), layout, "|", str(tmp_path / "more"), header=True)


@pytest.mark.parametrize("names", ["id,said", "id,said,size,more", "id,said,said"])
def test_names_must_fit(names):
    with pytest.raises(ValueError):
        layout_from_names(names, TYPES)


def test_sequences_in_one_split_file(spark, tmp_path):
    """Records of many lengths, cut into lines of any length, in a file that several tasks read."""
    want = [(i % 900, "ab C"[i % 4] * (i * 37 % 400)) for i in range(1000)]
    body = "".join(f">{i}\n" + "".join(text[at : at + 7 + i % 60] + "\n" for at in range(0, len(text), 7 + i % 60)) for i, text in want)
    (tmp_path / "sequences").mkdir()
    (tmp_path / "sequences" / "large.txt").write_text("12\nno record\n" + body.rstrip("\n"))
    (tmp_path / "sequences" / "small.txt").write_text(">901\nx y\n>second\nz\n")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        assert text_files.read_sequence_text(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().count() > 1
        records, bad = ingest_sequences(spark, str(tmp_path / "sequences"), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sorted(map(tuple, records.collect())) == sorted([*want, (901, "x y")])
    assert [r["record"] for r in bad.collect()] == ["second\nz\n"]


@pytest.mark.parametrize("separator", [",", "|", "\t", "^", "]"])
def test_fields_of_single_lines(spark, separator):
    lines = {
        '"a,b",c': ["a,b", "c"], ',"",': ["", "", ""], '"say ""hi""",': ['say "hi"', ""], 'a"b,"c"d,"open': ['a"b', '"c"d', '"open'],
        "plain,": ["plain", ""], '"",""""': ["", '"'],
    }
    rows = [(line.replace(",", separator), [f.replace(",", separator) for f in fields]) for line, fields in lines.items()]
    df = spark.createDataFrame(rows, "line string, want array<string>")
    assert df.select(quoted_fields(F.col("line"), separator).alias("got"), "want").where("got != want").collect() == []


def test_quoted_fields_in_files_that_are_split(spark, tmp_path):
    (tmp_path / "part.csv").write_text('1,"a, b",2.5\r\n"2","""c""","3"\n3,"a, b\n')
    records, bad = read_delimited_text(spark, str(tmp_path), list(TYPES.items()), ",")
    assert {tuple(r) for r in records.collect()} == {(1, "a, b", 2.5), (2, '"c"', 3.0)}
    assert [r["reason"] for r in bad.collect()] == ["type:size"]
