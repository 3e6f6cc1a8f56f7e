"""Repeated passages against a plain index of every string, and suffix arrays against sorting."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellweights.llm import passage_dedup
from cellweights.llm.suffixes import common_prefixes, suffix_array


def check(df, length=50, **options):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in df.select("doc_id", "text").collect() if r["doc_id"] is not None}
    seen, want = {}, {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen.setdefault(text[i : i + length], doc_id) < doc_id:
                gone[i : i + length] = b"\x01" * length
        want[doc_id] = (len(text), sum(gone), len(bytes(gone).split(b"\x00")) - bytes(gone).split(b"\x00").count(b""), bytes(b for b, g in zip(text, gone) if not g))
    got = passage_dedup.remove_repeated_passages(df, length, **options).collect()
    assert len(got) == len(want)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


def test_passages_of_documents(documents):
    check(documents)


def test_passages_of_odd_rows(odd_documents):
    check(odd_documents)
    assert passage_dedup.remove_repeated_passages(odd_documents.where(F.lit(False))).count() == 0


def test_passages_around_one_frequent_anchor(spark, monkeypatch):
    """One phrase in ever different surroundings, over several blocks, with ids out of order."""
    monkeypatch.setattr(passage_dedup, "BLOCK_BYTES", 2000)
    rng = np.random.default_rng(3)
    words = lambda n: "".join(rng.choice(list("ab\x00c"), n))
    tails = [words(30) for _ in range(6)]
    rows = [(int(i), words(40) + tails[i % 6] + "the phrase that everyone repeats" + tails[i % 5] + words(20) + "z" * int(i % 90)) for i in rng.permutation(300)]
    check(spark.createDataFrame(rows, "doc_id long, text string"))
    check(spark.createDataFrame(rows[:40], "doc_id long, text string"), length=20, shards=3)


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"a" * 300, b"abab" * 50 + b"\x00\xff" * 9, bytes(np.random.default_rng(1).integers(0, 3, 2000, np.uint8))])
def test_suffix_array(text):
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(np.frombuffer(text, np.uint8), order, lanes=7)
    for place in range(1, len(text)):
        a, b = text[order[place - 1] :], text[order[place] :]
        n = int(shared[place])
        assert a[:n] == b[:n] and (n == len(a) or n == len(b) or a[n] != b[n])
    few = suffix_array(np.frombuffer(text, np.uint8), most=20)
    assert [text[i : i + 20] for i in few] == [text[i : i + 20] for i in order]
    assert common_prefixes(np.frombuffer(text, np.uint8), order, most=20).tolist() == np.minimum(shared, 20).tolist()


def test_copies_send_their_text_once(spark, monkeypatch):
    """Forty copies of two texts that differ in one place, each copy in a task of its own."""
    rng = np.random.default_rng(5)
    one = "".join(rng.choice(list("abcdefgh "), 4000))
    rows = [(i, one if i % 2 else one[:2000] + "#" + one[2001:]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40, "doc_id")
    check(docs)
    sent = []
    group = type(docs).groupBy

    def grouped(df, *keys):
        if "bytes" in df.columns:
            sent.append(df.selectExpr("sum(length(bytes))").first()[0])
        return group(df, *keys)

    monkeypatch.setattr(type(docs), "groupBy", grouped)
    passage_dedup.remove_repeated_passages(docs)
    assert sent and (sent[0] or 0) < len(one)
