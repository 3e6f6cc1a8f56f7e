"""Remove passages that already occur in an earlier document, exact to the byte.

Every string of ``length`` bytes has an anchor: of the 16-byte strings inside it, the one with the
smallest hash.  Equal strings have equal anchors, so they can be compared where anchors meet:

1. anchors are counted, and those of a single document are left alone;
2. around every other anchor, the stretch of text whose strings it anchors is known by its hash.  A
   stretch that repeats as a whole is settled by its smallest document;
3. where stretches around one anchor differ, the smallest document of each sends its text to the
   anchor's shard.  Suffix arrays with common prefixes are built over blocks of them, and the
   blocks' sorted strings are merged by binary search;
4. each document looks its stretches up and drops the bytes that are covered.

Texts are read in place four times.  What tasks exchange is packed by shard: hashes, and the text of
each differing stretch once, however many documents have it.  Results are sorted arrays in a
folder under ``spark.checkpoint.dir``, which must be mounted as a file system on the workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.llm.hash_files import HASH_BITS, SortedShards, load_array, long, save_shard, shard_of, shared_folder, short
from cellweights.llm.suffixes import common_prefixes, suffix_array
from cellweights.llm.words import Texts, mixed, span_hashes, texts_of
from cellweights.session import new_work_path

ANCHOR = 16
HELD_BYTES = 24 << 20
BLOCK_BYTES = 1 << 20
KEYS = "shard int, anchors binary, keys binary, docs binary, shared binary"
STRETCHES = "shard int, anchors binary, keys binary, lengths binary, bytes binary"
NOWHERE = np.iinfo(np.int64).max


class Stretches(NamedTuple):
    """Runs ``start:end`` of positions whose strings share one anchor, with its 48-bit hash."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def stretches(texts: Texts, length: int) -> Stretches:
    """All positions of ``texts`` where a string of ``length`` bytes starts, by anchor."""
    data = np.r_[texts.data, np.zeros(8, np.uint8)]
    n, width = len(texts.data) - ANCHOR + 1, length - ANCHOR + 1
    if n < width:
        return Stretches(*[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64))
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    least = (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F))
    least = (least ^ least >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    least = least & np.uint64(0xFFFFFFFF00000000) | np.arange(n, dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(at) + 1, bool)
    for start, end in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
        inside[max(start, end - length + 1) : end] = False
    inside = inside[: len(at)]
    new = inside & np.r_[True, (at[1:] != at[:-1]) | ~inside[:-1]]
    last = inside & np.r_[(at[1:] != at[:-1]) | ~inside[1:], True]
    start, end = np.flatnonzero(new), np.flatnonzero(last) + 1
    place = at[start]
    return Stretches(start, end, mixed(mixed(eight[place]) + eight[place + 8]) >> np.uint64(16))


def _keys(texts: Texts, found: Stretches, length: int) -> np.ndarray:
    return span_hashes(texts.data, found.start, found.end + length - 1)


def _docs(texts: Texts, found: Stretches) -> np.ndarray:
    return texts.ids[np.searchsorted(texts.offsets, found.start, "right") - 1]


def _first_of_each(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By sorted distinct key, the row with the smallest document, and whether there are several documents."""
    order = np.lexsort((docs, keys))
    new = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    last = np.r_[new[1:], len(order)] - 1
    return order[new], docs[order[new]] != docs[order[last]]


def _by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    return ((i, slice(a, b)) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b)


def _find_repeated_anchors(texts: DataFrame, length: int, folder: str, shards: int) -> None:
    """Save the anchors that more than one document has."""

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            anchors, n = np.unique(np.concatenate(held), return_counts=True)
            anchors = np.repeat(anchors, np.minimum(n, 2))
            rows = [(i, short(anchors[part])) for i, part in _by_shard(shard_of(anchors, shards), shards)]
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())], ["shard", "anchors"])

        for batch in batches:
            for part in texts_of(batch):
                found = stretches(part, length)
                doc = np.searchsorted(part.offsets, found.start, "right").astype(np.uint64)
                _, first = np.unique(mixed(found.anchor + (doc << np.uint64(HASH_BITS))), return_index=True)
                held.append(found.anchor[first])
                if sum(map(len, held)) * 8 > HELD_BYTES:
                    yield packed()
                    held = []
        if held:
            yield packed()

    def save_repeated(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        anchors, n = np.unique(long(b"".join(table["anchors"].to_pylist())), return_counts=True)
        save_shard(folder, "anchors", shard, keys=anchors[n > 1], known=np.ones((n > 1).sum(), np.uint8))
        return pa.table({"shard": pa.array([shard], pa.int32())})

    for shard in range(shards):
        save_shard(folder, "anchors", shard, keys=np.zeros(0, np.uint64), known=np.zeros(0, np.uint8))
        for kind, least in (("repeated", np.zeros(0, np.int64)), ("differing", np.zeros(0, np.int64)), ("marked", np.zeros((0, 2), np.int64))):
            save_shard(folder, kind, shard, keys=np.zeros(0, np.uint64), least=least)
    texts.mapInArrow(list_anchors, "shard int, anchors binary").groupBy("shard").applyInArrow(save_repeated, "shard int").collect()


@lru_cache(maxsize=4)
def _opened(folder: str, kind: str, values: str, shards: int) -> SortedShards:
    return SortedShards(folder, kind, values, shards)


def _packed(schema: str, shard: np.ndarray, shards: int, columns: Callable[[slice], tuple[bytes, ...]]) -> pa.RecordBatch:
    """One row per shard: its number and the ``columns`` of its part of the rows, which are sorted by ``shard``."""
    rows = [(i, *columns(part)) for i, part in _by_shard(shard, shards)]
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names)


def _find_repeated_stretches(texts: DataFrame, length: int, folder: str, shards: int) -> None:
    """Save the smallest document of every stretch that several have, and of every stretch around an
    anchor whose stretches differ."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _opened(folder, "anchors", "known", shards)
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            keys, anchors, docs, shared = (np.concatenate(part) for part in zip(*held, strict=True))
            first, several = _first_of_each(keys, docs)
            np.logical_or.at(several, np.searchsorted(keys[first], keys[shared]), True)
            order = np.argsort(anchors[first], kind="stable")
            first, several = first[order], several[order]
            keys, anchors, docs = keys[first], anchors[first], docs[first]
            return _packed(KEYS, shard_of(anchors, shards), shards, lambda part: (
                short(anchors[part]), keys[part].tobytes(), docs[part].tobytes(), several[part].tobytes()
            ))

        for batch in batches:
            for part in texts_of(batch):
                found = stretches(part, length)
                repeated = known.find(found.anchor, shard_of(found.anchor, shards)) > 0
                if repeated.any():
                    found = Stretches(*[x[repeated] for x in found])
                    keys, docs = _keys(part, found, length), _docs(part, found)
                    first, several = _first_of_each(keys, docs)
                    held.append((keys[first], found.anchor[first], docs[first], several))
                if sum(len(h[0]) for h in held) * 25 > HELD_BYTES:
                    yield packed()
                    held = []
        if held:
            yield packed()

    def save_least(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        anchors = long(b"".join(table["anchors"].to_pylist()))
        keys, docs, shared = (_read(table, name, kind) for name, kind in (("keys", np.uint64), ("docs", np.int64), ("shared", bool)))
        first, several = _first_of_each(keys, docs)
        np.logical_or.at(several, np.searchsorted(keys[first], keys[shared]), True)
        _, variant, variants = np.unique(anchors[first], return_inverse=True, return_counts=True)
        for kind, some in (("repeated", several), ("differing", variants[variant] > 1)):
            save_shard(folder, kind, shard, keys=keys[first][some], least=docs[first][some])
        return pa.table({"shard": pa.array([shard], pa.int32())})

    texts.mapInArrow(list_keys, KEYS).groupBy("shard").applyInArrow(save_least, "shard int").collect()


def _compare_stretches(texts: DataFrame, length: int, folder: str, shards: int) -> None:
    """Save, for the smallest document of every differing stretch, which of its strings occur in an even smaller one."""

    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        differing = _opened(folder, "differing", "least", shards)
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            keys, anchors = (np.concatenate([h[i] for h in held]) for i in range(2))
            contents = [c for h in held for c in h[2]]
            order = np.argsort(anchors, kind="stable")
            keys, anchors = keys[order], anchors[order]
            lengths = np.array([len(contents[i]) for i in order], np.uint32)
            return _packed(STRETCHES, shard_of(anchors, shards), shards, lambda part: (
                short(anchors[part]), keys[part].tobytes(), lengths[part].tobytes(), b"".join([contents[i] for i in order[part]])
            ))

        size = 0
        for batch in batches:
            for part in texts_of(batch):
                found = stretches(part, length)
                keys = _keys(part, found, length)
                own = np.flatnonzero(differing.find(keys, shard_of(found.anchor, shards), NOWHERE) == _docs(part, found))
                own = own[np.unique(keys[own], return_index=True)[1]]
                if not len(own):
                    continue
                raw = part.data.tobytes()
                contents = [raw[a : b + length - 1] for a, b in zip(found.start[own].tolist(), found.end[own].tolist(), strict=True)]
                held.append((keys[own], found.anchor[own], contents))
                size += 150 * len(contents)
                if size > HELD_BYTES:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    def save_marks(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        known, least = (load_array(folder, "differing", name, shard) for name in ("keys", "least"))
        text, ends = _read(table, "bytes", np.uint8), np.cumsum(_read(table, "lengths", np.uint32), dtype=np.int64)
        starts, anchors = np.r_[0, ends[:-1]], long(b"".join(table["anchors"].to_pylist()))
        keys, some, place = np.intersect1d(_read(table, "keys", np.uint64), known, return_indices=True)
        by_anchor = np.argsort(anchors[some], kind="stable")
        keys, some, docs = keys[by_anchor], some[by_anchor], least[place[by_anchor]]
        marks = earlier_strings(text, starts[some], ends[some], docs, length)
        marked = np.flatnonzero(marks)
        marked = marked[np.argsort(keys[marked])]
        save_shard(folder, "marked", shard, keys=keys[marked], least=np.stack([docs[marked], marks[marked].astype(np.int64)], 1))
        return pa.table({"shard": pa.array([shard], pa.int32())})

    texts.mapInArrow(list_stretches, STRETCHES).groupBy("shard").applyInArrow(save_marks, "shard int").collect()


def _read(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def earlier_strings(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each stretch ``text[start:end]``, a bit for every string in it that a stretch of a smaller
    document has too, the first string lowest."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    cuts = np.flatnonzero(np.diff(np.cumsum(ends - starts) // BLOCK_BYTES)) + 1
    blocks, merged = [], (np.zeros(0, f"S{length}"), np.zeros(0, np.int64))
    for rows in np.split(np.arange(len(starts)), cuts):
        sizes = ends[rows] - starts[rows]
        begin = np.cumsum(sizes) - sizes
        data = text[np.repeat(starts[rows] - begin, sizes) + np.arange(sizes.sum())]
        order = suffix_array(data, most=length)
        run = np.cumsum(common_prefixes(data, order, most=length) < length)
        of = np.repeat(np.arange(len(rows)), sizes)
        whole = begin[of[order]] + sizes[of[order]] - order >= length
        order, run = order[whole], run[whole]
        new = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        least = np.minimum.reduceat(docs[rows][of[order]], new)
        padded = np.r_[data, np.zeros(length, np.uint8)]
        strings = np.ndarray(len(data), f"S{length}", padded, strides=(1,))[order[new]]
        blocks.append((rows, of[order], order - begin[of[order]], np.repeat(np.arange(len(new)), np.diff(np.r_[new, len(order)])), strings))
        merged = _merged(merged, (strings, least))
    marks = np.zeros(len(starts), np.uint64)
    for rows, of, bit, string, strings in blocks:
        least = merged[1][np.searchsorted(merged[0], strings)][string]
        earlier = least < docs[rows][of]
        np.bitwise_or.at(marks, rows[of[earlier]], np.uint64(1) << bit[earlier].astype(np.uint64))
    return marks


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of distinct strings as one, with the smaller document of each."""
    at = np.searchsorted(a[0], b[0])
    both = np.zeros(len(at), bool)
    both[at < len(a[0])] = a[0][at[at < len(a[0])]] == b[0][at < len(a[0])]
    least = a[1].copy()
    least[at[both]] = np.minimum(least[at[both]], b[1][both])
    return np.insert(a[0], at[~both], b[0][~both]), np.insert(least, at[~both], b[1][~both])


def remove_repeated_passages(docs: DataFrame, length: int = 50, shards: int | None = None) -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes of an earlier document.

    Earlier means a smaller ``doc_id``; ids are unique.  Strings are judged on the input and do
    not cross documents.  Texts are UTF-8 bytes, NULL ones empty.  Rows without a ``doc_id`` take no part and
    other columns are ignored.  ``length`` is 17 to 79.  ``shards`` should grow with the input; it is
    ``spark.sql.shuffle.partitions`` unless given.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept``, the
    remaining bytes.
    """
    if not ANCHOR < length < ANCHOR + 64:
        raise ValueError("length must be 17 to 79")
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = shared_folder(new_work_path(spark, "passages"))
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    _find_repeated_anchors(texts, length, folder, shards)
    _find_repeated_stretches(texts, length, folder, shards)
    _compare_stretches(texts, length, folder, shards)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, marked = (_opened(folder, kind, "least", shards) for kind in ("repeated", "marked"))
        for batch in batches:
            for part in texts_of(batch):
                gone = _covered(part, repeated, marked, length, shards)
                rows = []
                for doc_id, a, b in zip(part.ids.tolist(), part.offsets[:-1], part.offsets[1:], strict=True):
                    own = gone[a:b]
                    spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    rows.append((doc_id, b - a, int(own.sum()), spans, part.data[a:b][~own].tobytes() if spans else part.data[a:b].tobytes()))
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return texts.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _covered(part: Texts, repeated: SortedShards, marked: SortedShards, length: int, shards: int) -> np.ndarray:
    """Which bytes of ``part`` a string covers that an earlier document has too."""
    found = stretches(part, length)
    keys, shard, docs = _keys(part, found, length), shard_of(found.anchor, shards), _docs(part, found)
    later = docs > repeated.find(keys, shard, NOWHERE)
    starts, ends = [found.start[later]], [found.end[later] + length - 1]
    least, marks = marked.find(keys, shard).T
    first = np.flatnonzero((docs == least) & (marks != 0))
    for bit in range(length - ANCHOR + 1):
        some = found.start[first[marks[first] >> bit & 1 == 1]] + bit
        starts, ends = [*starts, some], [*ends, some + length]
    size = len(part.data) + 1
    return np.cumsum(np.bincount(np.concatenate(starts), minlength=size) - np.bincount(np.concatenate(ends), minlength=size))[:-1] > 0
