"""A Merkle manifest of a dataset: one digest that changes with any row, and a proof for each row.

Rows of a source are the leaves of its tree, in the order of their ids.  Every three consecutive nodes
become their digest until one is left; the sources' last nodes, in order, are joined likewise.

A leaf's place is the number of smaller ids in its source.  No leaf is sorted for that: ids are bits in
64-bit words, of which only those with a bit are kept, and a directory above them counts the bits
before each word, level by level with 512 entries below one.  Places then fall into arrays with one
slot a leaf, each reduced over several levels at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweights.operators.indexing import position_within
from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY, LEVELS = 3, 5
SLOTS = ARITY**LEVELS
FANOUT_BITS = 9
LEVEL_TYPE = "array<array<string>>"
STEP_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The saved tables of a manifest.

    ``ranks`` counts ids (``tree, word, bits, before, n``).  ``blocks`` holds leaf digests and the nodes above
    them (``tree, block, levels``), the ``steps`` from there to the root, ``subroot`` and ``root``.
    """

    ranks: DataFrame
    blocks: DataFrame
    fields: tuple[str, ...] = FIELDS


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 over each of ``fields``: ``-`` if NULL, else its length in bytes, a colon and its value."""
    texts = [F.col(f"`{name}`").cast("string") for name in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS) -> Manifest:
    """The manifest of ``docs`` (``doc_id, source`` and ``fields``), saved in the shared folder.

    Equal rows share one leaf.  If rows of a source share a ``doc_id`` but differ, the smallest digest
    is recorded, and only rows that have it can be verified.  Rows without a ``doc_id`` have no place in
    the manifest.  A NULL source is a source of its own, before all others.
    """
    leaves = _saved(_leaves(docs, fields).where("doc_id IS NOT NULL"), "manifest-leaves")
    ranks = _saved(_ranks(leaves), "manifest-ranks")
    tiers, subroots = _tiers(_placed(leaves, ranks).select("tree", "n", "rank", "digest"))
    order = position_within(subroots, [], [F.col("tree")], out="rank")
    n = subroots.count()
    tops, roots = _tiers(order.select(F.lit("").alias("tree"), F.lit(n).cast("long").alias("n"), F.col("rank").cast("long").alias("rank"), "digest"))
    above = roots.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(STEP_TYPE).alias("steps"), F.col("digest").alias("root"))
    for tier in reversed(tops):
        above = _descended(tier, above, "root")
    above = order.select("tree", F.col("rank").cast("long").alias("rank"), F.col("digest").alias("subroot")).join(above.drop("tree").withColumnRenamed("block", "rank"), "rank")
    above = above.select("tree", F.lit(0).cast("long").alias("block"), "steps", "subroot", "root")
    for tier in reversed(tiers[1:]):
        above = _descended(tier, above, "subroot", "root").unionByName(above.join(tier.select("tree").distinct(), "tree", "left_anti"))
    return Manifest(ranks, _saved(tiers[0].join(above, ["tree", "block"]), "manifest-blocks"), tuple(fields))


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` against ``manifest``: is it what was recorded under its id?

    Returns ``doc_id, leaf, subroot, root, steps, folded_root, verified``.  ``leaf`` is the recorded digest
    and ``steps`` the digests beside its path, before and after it, from the leaf to the root.
    ``folded_root`` follows from the row as it is now.  Rows that the manifest does not hold have NULL there
    and are not verified.
    """
    level = lambda k: F.get("levels", F.lit(k))
    at = lambda k: F.floor(F.col("slot") / ARITY**k).cast("int")
    own = F.array_compact(F.array(*[F.when(F.size("levels") > k + 1, _step(level(k), at(k))) for k in range(LEVELS)]))
    slot = (F.col("rank") % SLOTS).cast("int").alias("slot")
    found = _placed(_leaves(docs, manifest.fields), manifest.ranks).select("doc_id", "digest", "tree", F.floor(F.col("rank") / SLOTS).alias("block"), slot)
    placed = found.join(manifest.blocks, ["tree", "block"], "left")
    pathed = placed.select("doc_id", "digest", F.get(level(0), F.col("slot")).alias("leaf"), "subroot", "root", F.concat(own, "steps").alias("steps"))
    folded = F.aggregate("steps", F.col("digest"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))
    return pathed.select("doc_id", "leaf", "subroot", "root", "steps", folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 over all digests beside a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def _saved(df: DataFrame, name: str) -> DataFrame:
    return write_and_reload(df.sparkSession, df, new_work_path(df.sparkSession, name))


def _leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``tree, doc_id, digest``; trees sort like sources by bytes, NULL first."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    return docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(fields).alias("digest"))


def _ranks(leaves: DataFrame) -> DataFrame:
    """Words of id bits with the number of ids ``before`` them in their tree, and the tree's size ``n``."""
    word, bit = F.shiftright("doc_id", 6), F.col("doc_id").bitwiseAND(63).cast("int")
    words = leaves.groupBy("tree", word.alias("entry")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    words = _saved(words.withColumn("ids", F.bit_count("bits").cast("long")), "manifest-words")
    ends = words.agg(F.min("entry"), F.max("entry")).first()
    directory = [words]
    low, high = (ends[0] or 0) >> FANOUT_BITS, (ends[1] or 0) >> FANOUT_BITS
    while True:
        parents = directory[-1].groupBy("tree", F.shiftright("entry", FANOUT_BITS).alias("entry")).agg(F.sum("ids").alias("ids"))
        directory.append(parents)
        if high - low < 1 << FANOUT_BITS:
            break
        low, high = low >> FANOUT_BITS, high >> FANOUT_BITS
    of_tree = Window.partitionBy("tree")
    until = lambda window: window.orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
    count_before = lambda window: F.coalesce(F.sum("ids").over(until(window)), F.lit(0))
    above = directory[-1].select("tree", "entry", count_before(of_tree).alias("before"), F.sum("ids").over(of_tree).alias("n"))
    for entries in reversed(directory[:-1]):
        inside = entries.withColumn("parent", F.shiftright("entry", FANOUT_BITS))
        inside = inside.withColumn("inside", count_before(Window.partitionBy("tree", "parent")))
        parents = above.select("tree", F.col("entry").alias("parent"), F.col("before").alias("outside"), "n")
        above = inside.join(parents, ["tree", "parent"]).withColumn("before", F.col("inside") + F.col("outside")).drop("parent", "inside", "outside", "ids")
    return above.withColumnRenamed("entry", "word")


def _placed(leaves: DataFrame, ranks: DataFrame) -> DataFrame:
    """``leaves`` with ``n`` and their ``rank``, both NULL for ids without a bit."""
    bit = F.col("doc_id").bitwiseAND(63).cast("int")
    up_to = F.call_function("shiftleft", F.col("bits"), 63 - bit)
    rank = F.when(up_to < 0, F.col("before") + F.bit_count(up_to) - 1)
    joined = leaves.withColumn("word", F.shiftright("doc_id", 6)).join(ranks, ["tree", "word"], "left")
    return joined.select("tree", "doc_id", "digest", "n", rank.alias("rank"))


def _tiers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce the trees of ``nodes`` (``tree, n, rank, digest``): blocks by tier from the leaves up, and last nodes."""
    tiers, last = [], []
    while True:
        slots = nodes.groupBy("tree", "rank").agg(F.min("digest").alias("digest"), F.max("n").alias("n"))
        keyed = F.collect_list(F.struct((F.col("rank") % SLOTS).alias("slot"), "digest"))
        arrays = slots.groupBy("tree", F.floor(F.col("rank") / SLOTS).alias("block")).agg(keyed.alias("slots"), F.max("n").alias("n"))
        levels = _levels(F.transform(F.array_sort("slots"), lambda s: s["digest"]), F.col("n") > SLOTS)
        blocks = _saved(arrays.select("tree", "block", "n", levels.alias("levels")), "manifest-tier")
        top = F.get(F.element_at("levels", -1), F.lit(0)).alias("digest")
        tiers.append(blocks.drop("n"))
        last.append(blocks.where(F.col("n") <= SLOTS).select("tree", top))
        nodes = blocks.where(F.col("n") > SLOTS).select("tree", F.ceil(F.col("n") / SLOTS).alias("n"), F.col("block").alias("rank"), top)
        if nodes.isEmpty():
            return tiers, reduce(DataFrame.union, last)


def _levels(leaves: Column, more: Column) -> Column:
    """``leaves`` and the levels above them: all of a block if its tree has ``more`` blocks, else up to one node."""
    starts = lambda level: F.sequence(F.lit(1), F.size(level), F.lit(ARITY))
    joined = lambda level: F.transform(starts(level), lambda at: F.sha2(F.array_join(F.slice(level, at, F.lit(ARITY)), "").cast("binary"), 256))
    last = lambda levels: F.element_at(levels, -1)
    grown = lambda levels, _: F.when(more | (F.size(last(levels)) > 1), F.concat(levels, F.array(joined(last(levels))))).otherwise(levels)
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(leaves).cast(LEVEL_TYPE), grown)


def _step(level: Column, at: Column) -> Column:
    """The digests before and after the node ``at`` in its run on ``level``."""
    place = at % ARITY
    joined = lambda start, length: F.array_join(F.slice(level, start, length), "")
    return F.struct(joined(at - place + 1, place).alias("before"), joined(at + 2, ARITY - 1 - place).alias("after"))


def _descended(tier: DataFrame, above: DataFrame, *carried: str) -> DataFrame:
    """The steps to the root from every node that the blocks of ``tier`` hold, given those of the blocks."""
    places = F.sequence(F.lit(0), F.size(F.get("levels", F.lit(0))) - 1)

    def path(slot: Column) -> Column:
        own = [F.when(F.size("levels") > k + 1, _step(F.get("levels", F.lit(k)), F.floor(slot / ARITY**k).cast("int"))) for k in range(LEVELS)]
        return F.struct(slot.alias("slot"), F.concat(F.filter(F.array(*own), lambda step: step.isNotNull()), "steps").alias("steps"))

    nodes = tier.join(above, ["tree", "block"]).select("tree", "block", *carried, F.explode(F.transform(places, path)).alias("node"))
    return nodes.select("tree", (F.col("block") * SLOTS + F.col("node.slot")).alias("block"), "node.steps", *carried)
