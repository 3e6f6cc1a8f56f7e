"""Score texts with an interpolated modified Kneser-Ney model of word pairs counted in Spark.

Tasks count the pairs of neighbouring words of their texts, and the counts meet by ranges of the
first word's hash, then by ranges of the second's.  What moves between tasks is packed: one row per task
and range.  The merged counts are sorted arrays in a folder that all workers see
(:mod:`ngram_files`), and scoring looks every pair up there through memory maps.

That folder lies under ``spark.checkpoint.dir``, which must be mounted as a file system on the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.llm.hash_files import long, save_shard, shard_of, shared_folder, short, summed
from cellweights.llm.ngram_files import PairModel, occurring, pair_keys
from cellweights.llm.words import Texts, texts_of, word_hashes
from cellweights.session import new_work_path

START, END = np.uint64(1), np.uint64(2)
PACKED = "shard int, first binary, runs binary, second binary, counts binary"
HELD_PAIRS = 3_000_000


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts and an end after each, what stands before each, and where texts begin."""
    hashes, begin = word_hashes(texts)
    words = np.insert(hashes >> np.uint64(16), begin[1:], END)
    begin = begin + np.arange(len(begin))
    before = np.r_[START, words[:-1]]
    before[begin[:-1]] = START
    return words, before, begin


def _packed(by: np.ndarray, second: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Rows of ``PACKED``, sharded and run-length coded by ``by``."""
    order = np.argsort(by, kind="stable")
    by, second, counts = by[order], second[order], counts[order].astype("<u4")
    cuts = np.searchsorted(shard_of(by, shards), np.arange(shards + 1))
    rows = []
    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            first, runs = np.unique(by[a:b], return_counts=True)
            rows.append((shard, short(first), runs.astype("<u4").tobytes(), short(second[a:b]), counts[a:b].tobytes()))
    names, types = [c.split()[0] for c in PACKED.split(", ")], [pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = lambda name: b"".join(table[name].to_pylist())
    first = np.repeat(long(read("first")), np.frombuffer(read("runs"), "<u4"))
    return first, long(read("second")), np.frombuffer(read("counts"), "<u4").astype(np.int64)


def count_pairs(texts: DataFrame, folder: str, shards: int) -> None:
    """Count the word pairs of ``texts`` (``doc_id, text``) into the files of a :class:`PairModel`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            before, words, counts = map(np.concatenate, zip(*held, strict=True))
            _, at, counts = summed(pair_keys(before, words), counts)
            return _packed(before[at], words[at], counts, shards)

        for batch in batches:
            for part in texts_of(batch):
                words, before, _ = tokens_of(part)
                _, at, counts = np.unique(pair_keys(before, words), return_index=True, return_counts=True)
                held.append((before[at], words[at], counts))
                size += len(at)
                if size >= HELD_PAIRS:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    def merge_pairs(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        before, words, counts = _unpacked(table)
        keys, at, counts = summed(pair_keys(before, words), counts)
        small = np.uint16 if counts.max() < 1 << 16 else np.uint32
        save_shard(folder, "pairs", shard, keys=keys, counts=counts.astype(small), occurring=occurring(counts))
        contexts, _, *followers = summed(before[at], counts, *[(np.minimum(counts, 3) == n).astype(np.int64) for n in (1, 2, 3)])
        save_shard(folder, "contexts", shard, keys=contexts, followers=np.stack(followers, 1).astype(np.uint32 if max(followers[0]) < 1 << 32 else np.uint64))
        distinct, _, seen, preceding = summed(words[at], counts, np.ones(len(at), np.int64))
        return pa.Table.from_batches([_counted_words(distinct, seen, preceding, shards)])

    def merge_words(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        read = lambda name: b"".join(table[name].to_pylist())
        seen, preceding = (np.frombuffer(read(name), "<i8") for name in ("runs", "counts"))
        words, _, seen, preceding = summed(long(read("first")), seen, preceding)
        kinds = [(np.minimum(preceding, 3) == n).sum() for n in (1, 2, 3)]
        totals = np.array([seen.sum(), len(words), preceding.sum(), *kinds])
        save_shard(folder, "words", shard, keys=words, counts=np.stack([seen, preceding], 1), occurring=occurring(preceding), totals=totals)
        return pa.table({"shard": pa.array([shard], pa.int32())})

    none = np.zeros(0, np.uint64)
    for shard in range(shards):
        save_shard(folder, "pairs", shard, keys=none, counts=none, occurring=np.zeros(4, np.int64))
        save_shard(folder, "contexts", shard, keys=none, followers=np.zeros((0, 4), np.int64))
        save_shard(folder, "words", shard, keys=none, counts=np.zeros((0, 2), np.int64), occurring=np.zeros(4, np.int64), totals=np.zeros(6, np.int64))
    pairs = texts.mapInArrow(count, PACKED).groupBy("shard").applyInArrow(merge_pairs, PACKED)
    pairs.groupBy("shard").applyInArrow(merge_words, "shard int").collect()


def _counted_words(words: np.ndarray, seen: np.ndarray, preceding: np.ndarray, shards: int) -> pa.RecordBatch:
    """Rows of ``PACKED`` holding, by range of ``words``, both counts of each."""
    cuts = np.searchsorted(shard_of(words, shards), np.arange(shards + 1))
    rows = [(s, short(words[a:b]), seen[a:b].astype("<i8").tobytes(), b"", preceding[a:b].astype("<i8").tobytes()) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
    names, types = [c.split()[0] for c in PACKED.split(", ")], [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


@lru_cache(maxsize=1)
def _opened(folder: str, shards: int) -> PairModel:
    return PairModel(folder, shards)


def score_texts(docs: DataFrame, learned: DataFrame, shards: int | None = None) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` under a model of the texts of ``learned``.

    Tokens are words (runs of characters other than ASCII white space, A-Z lower-cased) and an end
    after each text.  NULL texts are empty, rows without a ``doc_id`` take no part, other columns are
    ignored, and a model of no texts gives every token the same probability.  ``shards`` should
    grow with the input; it is ``spark.sql.shuffle.partitions`` unless given.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity``: tokens also in
    ``learned``, all its tokens, the log10 probability by word frequencies with one added to
    each, and by the model.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = shared_folder(new_work_path(spark, "word-pairs"))
    texts = lambda df: df.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    count_pairs(texts(learned), folder, shards)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _opened(folder, shards)
        for batch in batches:
            for part in texts_of(batch):
                words, before, begin = tokens_of(part)
                distinct, place = np.unique(words, return_inverse=True)
                seen, preceding = model.word_counts(distinct)[place].T
                base = np.log10((seen + 1) / (model.tokens + model.distinct + 1))
                found = np.log10(model.probabilities(before, words, preceding))
                sums = [np.add.reduceat(x, begin[:-1]) for x in (base, found, (seen > 0).astype(np.int64))]
                lengths = np.diff(begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (part.ids, lengths, sums[2], np.full(len(lengths), model.tokens), sums[0], sums[1], 10 ** (-sums[1] / lengths))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"],
                )

    return texts(docs).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    )
