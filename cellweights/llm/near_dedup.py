"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its word shingles.  One 64-bit hash per shingle chooses a bucket
and, within it, the smallest hash survives as a compressed register: the count of its leading
zeros and the mantissa bits that follow.  Bands of registers propose pairs, the share of
equal registers, corrected for chance collisions, estimates their similarity, and pairs that
may reach the threshold are confirmed on the full sets.

Pairs are proposed in two rounds, so a group of thousands of near copies costs links in
proportion to its size.  First every member of a bucket is compared with the bucket's
smallest document.  Then only members that are still in different components are compared, by
their registers first and then by finer ones, so that few pairs below the threshold reach the
full sets and no proposed pair stays undecided.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.llm.components import connected_components
from cellweights.llm.exact_dedup import row_key
from cellweights.llm.names import columns_of, unused_name
from cellweights.llm.words import Texts, mixed, texts_of, word_hashes
from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload

BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
PER_BAND = 4
#: Bucket bits of the finer registers: most shingles of a document of ordinary length have one to themselves.
FINE_BITS = 11
#: For every register, the order in which it borrows from others while its bucket is empty.
BORROWED = np.stack([np.r_[i, np.random.default_rng(i).permutation(np.delete(np.arange(REGISTERS), i))] for i in range(REGISTERS)])


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer than ``words`` words has its whole sequence as one shingle, one without words none.
    """
    hashes, begin = word_hashes(texts)
    factors = [np.uint64(pow(0xD6E8FEB86659FD93, i, 1 << 64)) for i in range(words)]
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i, factor in enumerate(factors):
        rolled += hashes[i : i + len(rolled)] * factor
    rolled = mixed(rolled)
    sets = []
    for first, end in zip(begin[:-1], begin[1:], strict=True):
        if end - first >= words:
            sets.append(np.unique(rolled[first : end - words + 1]))
        elif end > first:
            few = (hashes[first:end] * np.array(factors[: end - first])).sum(dtype=np.uint64, keepdims=True)
            sets.append(mixed(few + np.uint64(end - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sparse_registers(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of 2^bits 16-bit registers per set, 0 where a bucket is empty."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    least = np.flatnonzero(np.diff(row << bits | bucket, prepend=-1))
    rest = hashes[least] << np.uint64(bits)
    zeros = 53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]
    zeros = np.where(rest >> np.uint64(11) == 0, 53, zeros).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    found = np.zeros((len(sets), 1 << bits), np.uint16)
    found[row[least], bucket[least]] = (zeros << np.uint64(MANTISSA_BITS) | mantissa) + np.uint64(1)
    return found


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers per set, empty buckets filled from others; a row of an empty set is 0."""
    found = sparse_registers(sets, BUCKET_BITS)
    lender = BORROWED[np.arange(REGISTERS), (found > 0)[:, BORROWED].argmax(2)]
    return np.take_along_axis(found, lender, 1)


def chance(size_a: int | np.ndarray, size_b: int | np.ndarray) -> float | np.ndarray:
    """The share of registers that are equal for unrelated sets.

    Their smallest hashes meet in one cell of equal zeros and mantissa with a probability of
    about 0.68 / 2^mantissa bits times ``size_a size_b / (size_a + size_b)^2``.
    """
    return 0.68 / 2**MANTISSA_BITS * size_a * size_b / (size_a + size_b) ** 2


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: int | np.ndarray, size_b: int | np.ndarray) -> np.ndarray:
    """Jaccard similarity from (rows of) registers, less what chance makes equal."""
    by_chance = chance(size_a, size_b)
    return (np.mean(a == b, -1) - by_chance) / (1 - by_chance)


def doubt(similarity: float, size_a: int | np.ndarray, size_b: int | np.ndarray) -> np.ndarray:
    """Five standard errors of the estimate for sets that are ``similarity`` alike."""
    return 5 * (similarity * (1 - similarity) / np.minimum(np.minimum(size_a, size_b), REGISTERS)) ** 0.5


def finely_alike(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets with (rows of) sparse registers ``a`` and ``b`` may be ``similarity`` alike.

    The registers in use hold a draw without replacement from the union of both sets, so the
    standard error shrinks to nothing as every shingle gets a register of its own.  Allowed are
    five standard errors and one register, which also covers the correction for chance.
    """
    used = np.count_nonzero(a | b, -1)
    by_chance = chance(size_a, size_b)
    estimate = (np.count_nonzero((a == b) & (a > 0), -1) / used - by_chance) / (1 - by_chance)
    union = np.maximum((size_a + size_b) / (1 + similarity), used)
    error = (similarity * (1 - similarity) / used * (union - used) / np.maximum(union - 1, 1)) ** 0.5
    return estimate >= similarity - 5 * error - 1 / used


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest`` of the set and its registers as ``bands`` of four each."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch):
                sets = shingle_sets(texts, words)
                bands = registers(sets).view(np.int64)
                offsets = pa.array(np.arange(len(sets) + 1) * bands.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(texts.ids, pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.ravel(), pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.75) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Words are runs of characters other than ASCII white space, after lower-casing A-Z.  Documents
    are linked when their sets of shingles of ``words`` words have a Jaccard similarity of at
    least ``similarity``; a group is everything that links reach.  Documents without words are linked
    with nothing.  NULL texts are empty, rows without a ``doc_id`` take no part, and other columns
    are ignored.

    Returns ``doc_id, n_shingles, component_id, kept``: the smallest ``doc_id`` of the group, which is
    the one kept.
    """
    spark = docs.sparkSession
    save = lambda df, name: write_and_reload(spark, df, new_work_path(spark, name))
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    signed = save(_signatures(texts, words), "signatures")
    same = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    banded = same.select("first_id", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.min("first_id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = save(banded.join(shared, ["band", "key"]).select("band", "key", "first_id", "pivot"), "buckets")

    proposed = buckets.select("first_id").distinct().withColumnRenamed("first_id", "doc_id")
    wanted = save(texts.join(proposed, "doc_id", "left_semi"), "proposed-texts")
    stars = buckets.where("first_id > pivot").select(F.col("pivot").alias("a"), F.col("first_id").alias("b")).distinct()
    links = save(_confirmed(stars, wanted, words, similarity), "links")
    tied = connected_components(links)

    grouped = buckets.join(tied, buckets["first_id"] == tied["id"], "left").select(
        "band", "key", "first_id", F.coalesce("component", "first_id").alias("component")
    )
    mixed_buckets = grouped.groupBy("band", "key").agg(F.mode("component").alias("usual"), F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    open_rows = save(grouped.join(mixed_buckets.where("low < high"), ["band", "key"]).join(same.drop("digest"), "first_id"), "open-buckets")
    fine = _fine_registers(wanted.join(open_rows.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi"), words)
    crossing = _alike(open_rows.join(fine, "first_id"), similarity).join(stars, ["a", "b"], "left_anti")
    more = save(_confirmed(crossing, wanted, words, similarity), "links")
    tied = connected_components(links.union(more)) if not more.isEmpty() else tied

    first = same.select("digest", "first_id").join(tied, same["first_id"] == tied["id"], "left")
    found = signed.join(first.select("digest", F.coalesce("component", "first_id").alias("component")), "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _fine_registers(texts: DataFrame, words: int) -> DataFrame:
    """``first_id, fine``: the sparse registers of every text, as bytes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in texts_of(batch):
                fine = [row.tobytes() for row in sparse_registers(shingle_sets(some, words), FINE_BITS)]
                yield pa.RecordBatch.from_arrays([pa.array(some.ids, pa.int64()), pa.array(fine, pa.binary())], ["first_id", "fine"])

    return texts.select("doc_id", "text").mapInArrow(sign, "first_id long, fine binary")


def _alike(rows: DataFrame, similarity: float, block_rows: int = 2000) -> DataFrame:
    """Pairs ``a, b`` of one bucket but different components whose registers allow ``similarity``.

    Members outside a bucket's usual component are compared with all others.  A large bucket is cut
    into blocks, and only those members visit every block.  A pair that shares several buckets
    is compared in the first of them.
    """
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("first_id"), blocks).cast("int")
    rare = F.col("component") != F.col("usual")
    visits = F.when(rare, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    keys = ["band", "key", "block"]
    placed = rows.select("band", "key", F.explode(visits).alias("block"), own.alias("own"), rare.alias("rare"), "first_id", "component", "size", "bands", "fine")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            bucket = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((bucket[:, 1:] != bucket[:, :-1]).any(0)) + 1
            if rest and [c[0].as_py() for c in rest[-1].columns[:3]] != bucket[:, 0].tolist():
                yield _alike_rows(rest, similarity)
                rest = []
            if len(cuts):
                yield _alike_rows([*rest, batch.slice(0, cuts[-1])], similarity)
                rest = []
            rest.append(batch.slice(cuts[-1] if len(cuts) else 0))
        if rest:
            yield _alike_rows(rest, similarity)

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _alike_rows(batches: list[pa.RecordBatch], similarity: float) -> pa.RecordBatch:
    """The pairs of whole, sorted buckets in ``batches``."""
    table = pa.Table.from_batches(batches)
    bucket = np.stack([table[name].to_numpy() for name in ("band", "key", "block")])
    own, rare = table["own"].to_numpy() == bucket[2], table["rare"].to_numpy()
    ids, component, size = (table[name].to_numpy() for name in ("first_id", "component", "size"))
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    signed = bands.view(np.uint16)
    fine = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint16).reshape(len(ids), -1)
    cuts = np.flatnonzero(np.r_[True, (bucket[:, 1:] != bucket[:, :-1]).any(0), True])
    ends = np.repeat(cuts[1:], np.diff(cuts))
    starts = np.repeat(cuts[:-1], np.diff(cuts))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for row in np.flatnonzero(rare):
        others = np.arange(starts[row], ends[row])
        others = others[own[others] & (component[others] != component[row]) & (~rare[others] | (ids[others] > ids[row]))]
        near = estimated_similarity(signed[row], signed[others], size[row], size[others]) >= similarity - doubt(similarity, size[row], size[others])
        others = others[near]
        others = others[(bands[row] == bands[others]).argmax(1) == bucket[0, row]]
        others = ids[others[finely_alike(fine[row], fine[others], size[row], size[others], similarity)]]
        found.append((np.minimum(others, ids[row]), np.maximum(others, ids[row])))
    a, b = map(np.concatenate, zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach ``similarity``."""
    smaller = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    larger = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(larger, "b").join(smaller, "a").select("a", "text_a", "b", "text_b")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one, signed = None, np.zeros(0, np.uint64), np.zeros((1, REGISTERS), np.uint16)
        for batch in batches:
            good = []
            a, others = batch.column(0).to_numpy(), batch.select([2, 3])
            row = 0
            for texts in texts_of(others):
                sets = shingle_sets(texts, words)
                for other, other_signed in zip(sets, registers(sets), strict=True):
                    if a[row] != last:
                        last = a[row]
                        (one,) = shingle_sets(next(texts_of(batch.select([0, 1]).slice(row, 1))), words)
                        signed = registers([one])
                    estimate = estimated_similarity(signed[0], other_signed, len(one), len(other))
                    near = bool(estimate >= similarity - doubt(similarity, len(one), len(other)))
                    if near:
                        common = len(one) + len(other) - len(np.union1d(one, other))
                        near = common >= similarity * (len(one) + len(other) - common)
                    good.append(near)
                    row += 1
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.mapInArrow(confirm, "a long, b long")


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.75) -> DataFrame:
    """``docs`` with exactly one row, the first by ``doc_id``, of every group of near-duplicates.

    Rows that share a ``doc_id`` are documents of their own, unless they share the text too.  Rows
    without a ``doc_id`` stand behind all others.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).groupBy("doc_id").count()
    if ids.where("doc_id IS NULL OR count > 1").isEmpty():
        kept = near_duplicates(docs, words, similarity).where("kept").select("doc_id")
        return docs.join(kept, "doc_id", "left_semi").select(*columns_of(docs))
    row = unused_name(docs, "_row")
    rows = _numbered(docs, row)
    numbered = rows.select(F.col(row).alias("doc_id"), "text")
    kept = near_duplicates(numbered, words, similarity).where("kept").select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(*columns_of(docs))


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """The distinct rows of ``docs`` with a number ``row`` that rises with ``doc_id``, NULL last."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    distinct = docs.withColumn(row, row_key(F.sha2(text.cast("binary"), 256), doc_id)).dropDuplicates([row])
    ordered = distinct.orderBy(doc_id.asc_nulls_last(), row).withColumn(row, F.monotonically_increasing_id())
    return write_and_reload(docs.sparkSession, ordered, new_work_path(docs.sparkSession, "numbered-documents"))
