"""The trie of turns that conversations share from their start, built as a burst trie.

Conversations start in one container, that of the empty prefix.  A container with too many turns bursts:
its prefix becomes a trie head, and its conversations move to one container for each next turn.  So any
number of conversations may share a prefix.  What is left of the conversations in a container is then
sorted and swept once into nodes; a conversation alone in its container needs no sweep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweights.operators.indexing import position_within
from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TYPES = {**dict.fromkeys(NODE, pa.int64()), "ends_sha256": pa.string(), "heads": pa.list_(pa.int64())}
SCHEMA = ", ".join(f"{name} {'string' if name == 'ends_sha256' else 'long'}" for name in NODE) + ", heads array<long>"
NO_ENDS = hashlib.sha256().hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, containers: int = 256, least_turns: int = 1000) -> DataFrame:
    """One row for every distinct start of a conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns stand by ``turn`` (NULL first), equal ones by a digest of role and text; repeated rows are repeated
    turns.  NULL roles and texts are empty.  ``conversations`` may name more ids, of conversations without
    turns.  Rows without a ``conv_id`` belong to none.  An empty table has no nodes, any other a root.

    A node is known by its ``depth`` and its smallest member ``conv_id``.  Returned with them: its parent's, ``n_convs``
    members, ``n_children``, ``n_leaves`` below it (itself if it has no child), ``saved_tokens`` (words that need not be
    processed again, in its subtree), and ``ends_sha256`` over the ids of the members that end there.

    A container bursts if it has over ``least_turns`` turns and over one in ``containers`` of all, so each round
    makes fewer heads than ``containers``.  There are as many rounds as turns shared by so many conversations.
    """
    spark = turns.sparkSession
    save = lambda df, name: write_and_reload(spark, df, new_work_path(spark, name))
    steps = save(_steps(turns), "trie-steps")
    counted = steps.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        counted = named.join(counted, "conv_id", "full").select("conv_id", F.coalesce("n_turns", F.lit(0)).cast("long").alias("n_turns"))
    start = [F.lit(b"").alias("prefix"), F.array().cast("array<long>").alias("heads"), F.lit(0).alias("words")]
    members, most = save(counted.select("conv_id", "n_turns", *start), "trie-members"), max(least_turns, steps.count() // containers)

    groups, kept, ended = [], [], []
    for depth in range(1 << 30):
        sizes = members.groupBy("prefix").agg(
            F.min("conv_id").alias("head"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("n_turns") - depth).alias("n_turns"),
            F.first("heads").alias("heads"), F.first("words").alias("words"),
        )
        sizes = save(sizes.withColumn("bursts", (F.col("n_convs") > 1) & (F.col("n_turns") > most)).withColumn("depth", F.lit(depth)), "trie-sizes")
        groups.append(sizes.drop("prefix"))
        heads = F.broadcast(sizes.where("bursts").select("prefix", "head"))
        kept.append(members.join(heads, "prefix", "left_anti").withColumn("depth", F.lit(depth)))
        if sizes.where("bursts").isEmpty():
            break
        burst = members.join(heads, "prefix").withColumn("heads", F.concat("heads", F.array("head"))).drop("head")
        ended.append(burst.where(F.col("n_turns") == depth).withColumn("depth", F.lit(depth)))
        following = steps.where(F.col("at") == depth).select("conv_id", "said", F.col("words").alias("next_words"))
        prefix = F.unhex(F.sha2(F.concat("prefix", "said"), 256)).alias("prefix")
        members = save(burst.join(following, "conv_id").select("conv_id", "n_turns", prefix, "heads", F.col("next_words").alias("words")), "trie-members")

    contained = save(reduce(DataFrame.union, kept), "trie-containers")
    alone = contained.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")).where("n = 1").select("conv_id")
    swept = _swept(_with_rests(contained.join(alone, "conv_id", "left_anti"), steps))
    below = save(swept.union(_lone_nodes(contained.join(alone, "conv_id", "left_semi"))), "trie-nodes")
    nodes = below.select(*NODE)
    return nodes.union(_head_nodes(reduce(DataFrame.union, groups), below, reduce(DataFrame.union, ended))) if ended else nodes


def _steps(turns: DataFrame) -> DataFrame:
    """``conv_id, at, said, words``: the turns by place, with a digest of what was said and its number of words."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")).cast("binary"), 256))
    words = F.regexp_count(text("text"), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), said.alias("said"), words.alias("words"))
    order = [F.col("turn").asc_nulls_first(), F.col("said")]
    return position_within(rows.where("conv_id IS NOT NULL"), ["conv_id"], order, out="at").select("conv_id", "at", "said", "words")


def _parent(heads: str = "heads") -> Column:
    return F.get(heads, F.size(heads) - 1)


def _lone_nodes(members: DataFrame) -> DataFrame:
    """Nodes of conversations that share nothing from their container on."""
    nodes = members.select("*", F.explode(F.sequence(F.col("depth").cast("long"), "n_turns")).alias("at"))
    top, last = F.col("at") == F.col("depth"), F.col("at") == F.col("n_turns")
    return nodes.select(
        "conv_id", F.col("at").alias("depth"), F.when(top, _parent()).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"),
        F.when(top, F.col("heads")).alias("heads"),
    )


def _with_rests(members: DataFrame, steps: DataFrame) -> DataFrame:
    """``members`` with the ``rest`` of each conversation after its container's prefix."""
    later = steps.join(members.select("conv_id", "depth"), "conv_id").where(F.col("at") >= F.col("depth"))
    rests = later.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "said", "words"))).alias("rest"))
    return members.join(rests, "conv_id", "left")


def _swept(members: DataFrame) -> DataFrame:
    """The nodes of containers of conversations (``prefix, depth, heads, words, conv_id, rest``).

    ``heads`` is given for each container's first node only.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 1000) for row in batch.slice(at, 1000).to_pylist())
        ready: list[tuple] = []
        for _, container in groupby(rows, key=lambda row: row["prefix"]):
            for node in _container_nodes(container):
                ready.append(node)
                if len(ready) == 5000:
                    yield _batch(ready)
                    ready = []
        yield _batch(ready)

    rows = members.select("prefix", "depth", "heads", "words", "conv_id", F.coalesce("rest", F.array()).alias("rest"))
    return rows.repartition("prefix").sortWithinPartitions("prefix", "rest", "conv_id").mapInArrow(sweep, SCHEMA)


def _batch(nodes: list[tuple]) -> pa.RecordBatch:
    columns = zip(*nodes, strict=True) if nodes else [()] * len(TYPES)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, TYPES.values(), strict=True)], list(TYPES))


class _Open:
    """A node whose members are still coming."""

    def __init__(self, depth: int, words: int):
        self.depth, self.words = depth, words
        self.first, self.n_convs, self.leaves, self.saved = None, 0, 0, 0
        self.children: list[tuple] = []
        self.ends = hashlib.sha256()
        self.ended = False

    def add(self, first: int, n_convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.n_convs += n_convs

    def end(self, conv_id: int) -> None:
        self.ends.update(f",{conv_id}".encode() if self.ended else str(conv_id).encode())
        self.ended = True
        self.add(conv_id, 1)

    def close(self) -> tuple:
        self.leaves = self.leaves or 1
        self.saved += (self.n_convs - 1) * self.words
        return self.n_convs, len(self.children), self.leaves, self.saved, self.ends.hexdigest()


def _container_nodes(rows: Iterable[dict]) -> Iterator[tuple]:
    """Sweep the sorted conversations of one container; a node is given once its parent is complete."""
    path: list[_Open] = []
    before: list[dict] = []

    def close_to(length: int) -> Iterator[tuple]:
        while len(path) > length:
            node = path.pop()
            measured = node.close()
            for first, depth, *rest in node.children:
                yield first, depth, node.first, *rest, None
            path[-1].children.append((node.first, node.depth, *measured))
            path[-1].add(node.first, node.n_convs)
            path[-1].leaves += node.leaves
            path[-1].saved += node.saved

    heads = None
    for row in rows:
        rest = row["rest"]
        if not path:
            path.append(_Open(row["depth"], row["words"]))
            heads = row["heads"]
        common = next((i for i, (a, b) in enumerate(zip(before, rest)) if a["said"] != b["said"]), min(len(before), len(rest)))
        yield from close_to(common + 1)
        path += [_Open(path[0].depth + at + 1, rest[at]["words"]) for at in range(common, len(rest))]
        path[-1].end(row["conv_id"])
        before = rest
    yield from close_to(1)
    top = path[0]
    measured = top.close()
    for first, depth, *rest in top.children:
        yield first, depth, top.first, *rest, None
    yield top.first, top.depth, heads[-1] if heads else None, *measured, heads


def _head_nodes(groups: DataFrame, below: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes of the trie heads, from the containers and heads ``below`` them and the members that ``ended`` there."""
    heads = groups.where("bursts").withColumn("own", (F.col("n_convs") - 1) * F.col("words"))
    children = groups.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), _parent().alias("head")).agg(F.count(F.lit(1)).alias("n_children"))
    parts = below.where("heads IS NOT NULL").select("heads", "n_leaves", "saved_tokens").union(
        heads.select(F.concat("heads", F.array("head")), F.lit(0).cast("long"), "own")
    )
    sums = parts.select(F.posexplode("heads").alias("depth", "head"), "n_leaves", "saved_tokens").groupBy("depth", "head").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    ends = _swept(ended.withColumn("rest", F.lit(None))).select(F.col("depth").cast("int").alias("depth"), _parent().alias("head"), "ends_sha256")
    joined = heads.join(children, ["depth", "head"]).join(sums, ["depth", "head"]).join(ends, ["depth", "head"], "left")
    return joined.select(
        F.col("head").alias("conv_id"), F.col("depth").cast("long").alias("depth"), _parent().alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
