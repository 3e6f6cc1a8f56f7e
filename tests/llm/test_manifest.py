"""Manifests against a plain tree of hashes."""

from __future__ import annotations

import hashlib
from random import Random

from pyspark.sql import functions as F

from cellweights.llm import manifest
from cellweights.llm.queries import verified_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[name] for name in manifest.FIELDS]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The last node, and for every node the digests before and after it on each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at - at % 3
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
        nodes, places = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [at // 3 for at in places]
    return nodes[0], paths


def expected(recorded, received):
    sources = sorted({r["source"] for r in recorded}, key=lambda s: (s is not None, (s or "").encode()))
    rows = {s: sorted((r for r in recorded if r["source"] == s), key=lambda r: r["doc_id"]) for s in sources}
    trees = {s: tree([leaf(r) for r in rows[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    want, now = {}, {r["doc_id"]: leaf(r) for r in received}
    for s, top in zip(sources, tops):
        for row, path in zip(rows[s], trees[s][1]):
            folded = now[row["doc_id"]]
            for before, after in path + top:
                folded = digest(before, folded, after)
            proof = digest(*[before + after for before, after in path + top])
            want[row["doc_id"]] = (leaf(row), trees[s][0], root, proof, folded, folded == root)
    return want


def check(docs):
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = verified_documents(docs, changed).collect()
    want = expected(docs.collect(), changed.collect())
    assert len(got) == len(want)
    assert {row[0]: tuple(row)[1:] for row in got} == want
    assert {row["verified"] for row in got} == {True, False}


def test_documents(documents):
    check(documents)


def test_sources_of_one_to_many_leaves_and_scattered_ids(spark):
    """Sizes around the powers of three and beyond one block, with negative and huge ids."""
    sizes = {None: 1, "": 2, "a": 3, "B": 4, "é": 9, "z": 10, "hot": 1000, **{f"s{i}": 1 for i in range(250)}}
    draw, rows = Random(3), []
    ids = iter({draw.getrandbits(draw.choice([8, 12, 40, 63])) * draw.choice([1, 1, -1]) for _ in range(3000)})
    for source, size in sizes.items():
        rows += [(next(ids), f"text {i}", None, source, i) for i in range(size)]
    check(spark.createDataFrame(rows, SCHEMA))


def test_odd_rows(spark, odd_documents):
    """Rows without an id are not held; equal rows share a leaf; of differing rows with one id only one is held."""
    twice = spark.createDataFrame([(1, "One two three four five six", "en", "a", 1), (2, "other", "en", None, 1)], SCHEMA)
    docs = odd_documents.select("doc_id", "text", "lang", "source", "n_chars").union(twice)
    got = manifest.verify(manifest.build_manifest(docs), docs)
    held = {}
    for row in got.collect():
        held.setdefault(row["doc_id"], []).append(row["verified"])
    assert held.pop(None) == [False] and held.pop(1) == [True, True] and sorted(held.pop(2)) == [False, True]
    assert all(seen == [True] for seen in held.values())
    stranger = docs.where("doc_id = 3").withColumn("doc_id", F.lit(77))
    assert [row["verified"] for row in manifest.verify(manifest.build_manifest(docs), stranger).collect()] == [False]


def test_empty_table(documents):
    nothing = documents.where(F.lit(False))
    assert verified_documents(nothing, nothing).count() == 0
    assert [row["verified"] for row in verified_documents(nothing, documents.limit(1)).collect()] == [False]
