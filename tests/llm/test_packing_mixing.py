"""Packing keeps every token once with little padding; mixing comes near its targets."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellweights.llm import mixing, packing, queries
from cellweights.llm.differencing import difference, windows


def check_packed(df, ranks, most_padding=None):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(df, ranks, queries.vocabulary_file()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect() if r["doc_id"] is not None}
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        want, at, got = [*tokenizer.encode(text, add_special_tokens=False).ids, 0], 0, []
        for start, ids, tokens, length in sorted(pieces[doc_id]):
            assert start == at and length == len(ids) > 0 and tokens == len(want)
            got, at = got + ids, at + length
        assert got == want
    padded = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
        padded += 1024 - at if at & (at - 1) else 0
    if most_padding:
        assert padded <= most_padding * sum(r["length"] for r in rows)


def test_documents_packed(documents, ranks):
    check_packed(documents, ranks, most_padding=0.01)


def test_odd_rows_packed(odd_documents, ranks):
    check_packed(odd_documents, ranks)
    assert packing.pack_documents(odd_documents.where(F.lit(False)), ranks, queries.vocabulary_file()).count() == 0


def test_texts_with_long_runs_of_one_character(spark, ranks):
    """Made-up texts of a million spaces, line feeds and other characters in a row."""
    n = 1_000_000
    texts = [" " * n, "a" + "\n" * n + "b", "=" * n, "x \n" * (n // 3), "a<|endoftext|>" + "\t " * (n // 2), "\u3000" * 20_000 + "é"]
    check_packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks)


def test_texts_that_spell_an_added_token(spark, ranks):
    """Texts made up for this test, with the token that ends a text in the middle, at the edges and repeated."""
    end = "<|endoftext|>"
    texts = [f"see {end} here", end, f"a{end}{end} b", f"{end}  two  spaces {end}\n", "<|endoftext|", f"x {end}  y\n{end}z"]
    check_packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks)


def test_differencing():
    assert sorted(map(len, difference([8, 7, 6, 5, 4], 2))) == [2, 3]
    assert difference([], 2) == [[], []]
    sizes = np.random.default_rng(2).integers(1, 512, 800).tolist()
    found = windows(sizes, 1024)
    assert sorted(i for w in found for i in w) == list(range(800))
    assert max(sum(sizes[i] for i in w) for w in found) <= 1024
    assert len(found) <= 1.02 * sum(sizes) / 1024 + 1


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share by weight, stop at the caps and share the excess again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left, all_weight = total - sum(capped.values()), sum(weight[s] for s in free)
        target = {s: left * weight[s] / all_weight for s in free}
        over = {s: most * sizes[s] for s in free if target[s] > most * sizes[s]}
        if not over:
            return {**capped, **target}
        capped |= over


def check_mix(df):
    size = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))) for r in df.collect() if r["doc_id"] is not None}
    sizes, largest = Counter(), Counter()
    for source, n in size.values():
        sizes[source] += n
        largest[source] = max(largest[source], n)
    want, got = plain_targets(dict(sizes)), mixing.mix_sources(df).collect()
    taken = Counter()
    assert len(got) == len(size)
    for r in got:
        assert (r["source"], r["size"]) == size[r["doc_id"]] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest[source]
    assert sorted(got) == sorted(mixing.mix_sources(df.repartition(3)).collect())


def test_documents_mixed(documents):
    check_mix(documents)


def test_odd_rows_mixed(odd_documents):
    check_mix(odd_documents)
    taken = mixing.take_mix(odd_documents)
    assert taken.columns == odd_documents.columns
    assert mixing.mix_sources(odd_documents.where(F.lit(False))).count() == 0
