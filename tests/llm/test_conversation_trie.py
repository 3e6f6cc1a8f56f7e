"""Tries of conversations against dictionaries of prefixes in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from cellweights.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """``conversations`` maps ids to sequences of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, want = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        below, ids = children[prefix], members[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = (len(ids) - 1) * (len(prefix[-1][1].split()) if prefix else 0) + sum(saved[c] for c in below)
        ends = ",".join(str(i) for i in ids if conversations[i] == prefix)
        parent = members[prefix[:-1]][0] if prefix else None
        want.add((ids[0], len(prefix), parent, len(ids), len(below), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return want


def check(spark, conversations, **limits):
    rows = [(i, at, *turn) for i, turns in conversations.items() for at, turn in enumerate(turns)]
    Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **limits).collect()
    want = expected(conversations)
    assert len(got) == len(want)
    assert {tuple(row) for row in got} == want


@pytest.mark.parametrize("least_turns", [3, 40, 10_000])
def test_random_conversations(spark, least_turns):
    """Made-up turns from a small stock, so that many starts are shared, with copies and ids without turns."""
    draw = Random(least_turns)
    stock = [("user", "one two"), ("user", "one  two"), ("assistant", "one two"), ("", ""), ("user", "three"), ("use", "rthree")]
    conversations = {draw.randrange(10**6): tuple(draw.choice(stock[: draw.choice([1, 2, 6])]) for _ in range(draw.randrange(6))) for _ in range(150)}
    copies = {10**7 + i: (("system", "be kind"), ("user", "hello there")) for i in range(60)}
    check(spark, {**conversations, **copies}, least_turns=least_turns, containers=1000)


def test_one_long_conversation(spark):
    check(spark, {1: tuple(("user", f"turn {i}") for i in range(3000)), 2: (("user", "turn 0"),)}, least_turns=50)


def test_odd_rows(spark):
    """Made-up rows: NULLs in any column, repeated rows and turns, and more columns."""
    rows = [(1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None), (None, 0, "user", "a"), (2, 5, "user", "a"), (2, 9, "", "")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"at": F.lit(9), "prefix": F.lit("x"), "words": F.lit(None)})
    got = {tuple(row) for row in prefix_trie(turns).collect()}
    assert got == expected({1: (("user", "a"), ("", ""), ("", "")), 2: (("user", "a"), ("", ""))})
    assert prefix_trie(turns.where("conv_id IS NULL")).count() == 0
