"""The stages in turn, and what each must keep."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from cellweights.llm import exact_dedup, mixing, near_dedup


def test_stages_keep_the_columns(spark, data_dir, documents):
    docs, seen = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.schema.names == documents.schema.names
        seen.append(docs.count())
    assert 0.95 * seen[0] < seen[1] <= seen[0] and seen[1] > seen[2] > seen[3]
    assert set(r["doc_id"] for r in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()) == set(r["doc_id"] for r in docs.collect())


def test_repeated_shared_and_missing_ids(spark, data_dir):
    """Rows made up for this test: a file loaded three times, two texts under one id, and texts without an id."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a"))] * 3 + [(2, text("b")), (2, text("c")), (3, text("b")), (None, text("d")), (None, text("d")), (None, text("e")), (None, text("a"))]
    table = spark.createDataFrame([(*row, "en", "s") for row in rows], "doc_id long, text string, lang string, source string")
    found = lambda df: Counter((r["doc_id"], r["text"][0]) for r in df.collect())
    assert found(exact_dedup.drop_exact_copies(table)) == Counter([(1, "a"), (3, "b"), (2, "c"), (None, "d"), (None, "e")])
    assert found(near_dedup.drop_near_copies(table)) == Counter([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")])
    mixed = found(mixing.take_mix(table))
    assert sum(mixed.values()) == 15 and 4 <= mixed[1, "a"] <= 5 and mixed[None, "e"] >= 1
    packed = corpus_pipeline.packed_sequences(spark, table, data_dir)
    assert packed.where("start = 0").count() == len(rows)


def test_columns_of_any_name_pass_every_stage(spark, data_dir):
    """Rows and column names made up for this test, some of them repeated so that every path of a stage runs."""
    names = ["a.b", "_row", "_copies", "_Copy", "place", "`"]
    rows = [(i % 9, " ".join(f"word{i % 9}x{j}" for j in range(40)), "en", "s", *[f"{n}{i % 9}" for n in names]) for i in range(12)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for unique in (False, True):
        docs = table.dropDuplicates(["doc_id"]) if unique else table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, data_dir)
            assert found.columns == table.columns
            assert {tuple(r) for r in found.collect()} == set(rows)
