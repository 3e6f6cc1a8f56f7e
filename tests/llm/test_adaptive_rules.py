"""Counts against plain Python, limits against exact quantiles, and what is kept against labels."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from cellweights.llm import adaptive_rules as rules


def plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {at + k for at, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(inside)


def check_counts(docs):
    got = sorted((tuple(row) for row in rules.text_counts(docs).drop("lang", "source").collect()), key=str)
    assert got == sorted(((row["doc_id"], *plainly(row["text"])) for row in docs.collect()), key=str)


def test_counts_of_documents(documents):
    check_counts(documents.where(F.length("text") < 5000))


def test_counts_of_odd_texts(spark):
    """Made-up texts: other white space, overlapping windows, repeated blank lines."""
    texts = [None, "", " \n\t", "a b c a b c", "a a a a", "a a a", "x y z w x y z", "é ß | <b>", "l\n\nl\r\n\nl \nl", "a\x00b \x1c c", "1 2 3 4 2 3 4 5 3 4 5"]
    check_counts(spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"))


def test_odd_rows(odd_documents):
    judged = {row["doc_id"]: row for row in rules.judge_quality(odd_documents).collect()}
    assert len(judged) == odd_documents.count()
    assert [i for i, row in judged.items() if row["kept"]] == [i for i, row in judged.items() if not row["base_failed"]] == [7, 8]
    assert rules.judge_quality(odd_documents.where(F.lit(False))).count() == 0


def test_limits_are_near_exact_quantiles(documents):
    docs = documents.where("source IS NOT NULL")
    counts = rules.text_counts(docs).withColumn("base_failed", F.lit(False)).where("n_words > 0")
    limits = rules._limits_of(rules._sketches(counts), [], 4.0).first()["limits"]["chars_per_word"]
    low, mid, high = np.quantile([row[0] for row in counts.selectExpr("word_chars / n_words").collect()], [0.1, 0.5, 0.9])
    away = max(4 * min(mid - low, high - mid), 0.5)
    assert abs(limits["low"] - (mid - away)) < 0.5 and abs(limits["high"] - (mid + away)) < 0.5


def test_limits_follow_the_source(spark):
    """Made-up texts: tables with many symbols are usual in one source and stand out in another."""
    prose = lambda i: " ".join(f"word{(i * 31 + k * k) % 977}" for k in range(80))
    table = lambda i: " ".join(f"cell{(i * 17 + k * k) % 977}" + (" |" if k % (3 + i % 4) == 0 else "") for k in range(80))
    rows = [(i, prose(i), "en", "prose") for i in range(400)] + [(1000 + i, table(i), "en", "tables") for i in range(400)]
    rows += [(i, table(i), "en", "prose") for i in range(400, 430)]
    judged = rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    dropped = {row["doc_id"] for row in judged.where("NOT kept").collect()}
    assert dropped == set(range(400, 430))


def test_keeps_good_documents(spark, data_dir, documents):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = rules.judge_quality(documents).where("NOT base_failed").join(labels, "doc_id")
    shares = {row["quality"]: row["share"] for row in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.1
