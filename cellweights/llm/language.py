"""Language identification by compression.

For every language, a sample of its texts becomes a zstandard dictionary of raw content.  A
text is compressed with each dictionary in turn, and the language whose dictionary gives the
fewest bytes wins.  When the runner-up needs hardly more bytes, the answer is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) not in " \n")


def comparable(text: str) -> bytes:
    """Lower-cased UTF-8 without ASCII digits, signs and control characters."""
    return text.lower().encode("utf-8", "replace").translate(None, NOT_LETTERS)


def language_samples(labelled: DataFrame, texts_per_language: int = 100, dictionary_bytes: int = 110_000, pieces: int = 8) -> dict[str, bytes]:
    """One sample of comparable text per language of ``labelled`` (``doc_id, text, lang``).

    Takes at most ``texts_per_language`` texts, the first by a hash of ``doc_id``.  They share ``dictionary_bytes``
    evenly, and a text longer than its share gives ``pieces`` from its start to its end.  Rows without text or
    language teach nothing.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= texts_per_language)
    found = chosen.select("doc_id", "lang").collect()
    if not found:
        return {}
    shares = {lang: dictionary_bytes // n for lang, n in Counter(row["lang"] for row in found).items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    length = F.floor(share / pieces).cast("int")
    last = F.greatest(F.length("text") - length, F.lit(0))
    at = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substr("text", F.floor(i * last / max(1, pieces - 1)).cast("int") + 1, length))
    parts = F.when(F.length("text") > share, F.array_join(at, " ")).otherwise(F.col("text")).alias("text")
    samples: dict[str, list[bytes]] = {}
    for row in usable.where(F.col("doc_id").isin([row["doc_id"] for row in found])).select("lang", parts).collect():
        samples.setdefault(row["lang"], []).append(comparable(row["text"])[: shares[row["lang"]] - 1])
    return {lang: b"\n".join(sorted(parts))[:dictionary_bytes] for lang, parts in sorted(samples.items())}


def identify_language(
    docs: DataFrame, samples: dict[str, bytes], block: int = 4096, narrow: float = 0.02, level: int = 5
) -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score, rejected``.

    Whole texts are compressed, in blocks of ``block`` bytes so that long ones keep using the
    dictionaries.  ``score`` is the root of the share of bytes that the winner saves against the
    runner-up; ``rejected`` marks texts where that share is below ``narrow``.  Ties go to the language
    first in order.  Texts that are NULL or have no letter, and all texts if there are no
    ``samples``, are ``und`` with score 0 and rejected.  Rows without a ``doc_id`` keep a NULL there.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _coders(samples, level)
        for batch in batches:
            found = [_identified(text.as_py(), coders, block, narrow) for text in batch.column(1)]
            langs, scores, rejected = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(
    docs: DataFrame, samples: dict[str, bytes], block: int = 512, narrow: float = 0.02, level: int = 5, telling: int = 256
) -> DataFrame:
    """``docs`` without texts that have no letter or that miss the languages of ``samples``, in one pass.

    Every ``block`` of bytes is compared by itself, so a text may change its language on the way.  A margin below
    ``narrow`` over all blocks speaks against a text only if the runners-up need ``telling`` bytes or more.  In
    less, one match of a few bytes makes the whole margin, and very short texts match no dictionary at
    all; such texts stay.  Without ``samples``, every text with a letter stays.
    """

    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _coders(samples, level)
        for batch in batches:
            clear = [_has_letter(text) and not _unclear(text, coders, block, narrow, telling) for text in batch.column(text_at).to_pylist()]
            yield batch.filter(pa.array(clear, pa.bool_()))

    # Arrow functions take no column whose name holds a dot, so columns go by number on the way.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(keep, numbered.schema).toDF(*docs.columns)


def _coders(samples: dict[str, bytes], level: int) -> dict[str, zstandard.ZstdCompressor]:
    coders = {}
    for lang, sample in samples.items():
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=level)
        coders[lang] = zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False)
    return coders


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _sizes(text: str, coders: dict, block: int) -> list[tuple[int, str]]:
    """The compressed size of ``text`` by language, smallest first."""
    data = comparable(text)
    blocks = [data[i : i + block] for i in range(0, len(data), block)]
    return sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())


def _unclear(text: str, coders: dict, block: int, narrow: float, telling: int) -> bool:
    if len(coders) < 2:
        return False
    data = comparable(text)
    sizes = [sorted(len(coder.compress(data[i : i + block])) for coder in coders.values()) for i in range(0, len(data), block)]
    best, second = sum(size[0] for size in sizes), sum(size[1] for size in sizes)
    return second >= telling and 1 - best / second < narrow


def _identified(text: str | None, coders: dict, block: int, narrow: float) -> tuple[str, float, bool]:
    if not coders or not _has_letter(text):
        return UNDETERMINED, 0.0, True
    sizes = _sizes(text, coders, block)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, False
    saved = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], saved**0.5, saved < narrow
