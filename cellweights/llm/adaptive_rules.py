"""Quality rules whose limits follow what is usual in a document's language and source.

A log-scaled histogram per language, source and statistic serves as quantile sketch: it keeps every quantile
within one percent, and sketches merge by adding counts.  Limits lie around the median, several times as far
as the nearer of the outer deciles, so a source may be junk to a third without spoiling its own limits.
Sources with few documents take the merged sketch of their language, rare languages that of all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: What is compared, as an expression, and the smallest distance from the median that speaks against a text.
RULES = {
    "chars_per_word": ("word_chars / n_words", 0.5),
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.4),
    "repeated_words": ("n_repeat_words / n_words", 0.35),
}
GROWTH = math.log(1.02)


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(m.group(), len(known)) for m in WORD.finditer(text)), np.int64)
    chars = np.count_nonzero((data & 0xC0) != 0x80) - np.count_nonzero(SPACE[data])
    lines = [line for line in text.split(b"\n") if WORD.search(line)]
    symbols = np.count_nonzero(SYMBOL[data])
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words, len(known))


def repeated_words(words: np.ndarray, distinct: int) -> int:
    """How many of ``words``, given by numbers below ``distinct``, lie in three-word windows found twice or more."""
    if len(words) < 4:
        return 0
    pairs = np.unique(words[:-1] * distinct + words[1:], return_inverse=True)[1]
    _, window, found = np.unique(pairs[:-1] * distinct + words[2:], return_inverse=True, return_counts=True)
    twice = np.r_[False, False, found[window] > 1, False, False]
    return int(np.count_nonzero(twice[2:] | twice[1:-1] | twice[:-2]))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the ``COUNTS`` of every row of ``docs``; a NULL text has none of anything."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([count_text(text.as_py() or b"") for text in batch.column(3)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, found.T.copy())], ["doc_id", "lang", "source", *COUNTS])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(count, ", ".join(["doc_id long, lang string, source string", *[f"{name} long" for name in COUNTS]]))


def judge_quality(docs: DataFrame, reach: float = 4.0, least_words: int = 50, enough: int = 200, salts: int = 16) -> DataFrame:
    """Whether each row of ``docs`` (``doc_id, text, lang, source``) is usual enough to keep.

    Returns ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and ``outside``, the names of the broken rules.
    Texts with under ``least_words`` words, or with over half of them in repeated windows, fail from the
    start and teach nothing.  All others set the limits of :data:`RULES`: the median, plus and minus
    ``reach`` times the distance to the nearer outer decile.  Groups under ``enough`` documents take wider ones.
    NULL is a language and a source of its own.  Repeated rows count and are judged each; an empty table
    gives an empty result.
    """
    save = lambda df, name: write_and_reload(df.sparkSession, df, new_work_path(df.sparkSession, name))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = save(text_counts(docs).withColumn("base_failed", failed), "text-counts")
    limits = save(_limits(save(_sketches(counts), "quality-sketches"), reach, enough), "quality-limits")
    salted = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = counts.join(salted, same & (F.pmod(F.xxhash64("doc_id"), F.lit(salts)) == F.col("salt")), "left")
    broken = [F.when(~_value(rule).between(_limit(rule, "low"), _limit(rule, "high")), F.lit(rule)) for rule in RULES]
    outside = F.when(~F.col("base_failed"), F.array_compact(F.array(*broken))).otherwise(F.array().cast("array<string>"))
    return judged.select("doc_id", *COUNTS, "base_failed", outside.alias("outside")).withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))


def _value(rule: str) -> Column:
    return F.expr(RULES[rule][0])


def _limit(rule: str, side: str) -> Column:
    return F.col("limits")[rule][side]


def _sketches(counts: DataFrame) -> DataFrame:
    """``lang, source, rule, bucket, n``: how many texts have a value of about ``exp(GROWTH * bucket)``."""
    bucket = lambda rule: F.when(_value(rule) > 0, F.round(F.log(_value(rule)) / GROWTH)).cast("int")
    values = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), bucket(rule).alias("bucket")) for rule in RULES]))
    usable = counts.where(~F.col("base_failed")).select("lang", "source", values.alias("v"))
    return usable.groupBy("lang", "source", "v.rule", "v.bucket").agg(F.count(F.lit(1)).alias("n"))


def _limits(sketches: DataFrame, reach: float, enough: int) -> DataFrame:
    """``lang, source, limits`` of every group, from the narrowest merged sketch that holds ``enough`` documents."""
    own, lang, every = (_limits_of(sketches, scope, reach) for scope in (["lang", "source"], ["lang"], []))
    lang, every = lang.toDF("language", "lang_n", "lang_limits"), every.toDF("every_n", "every_limits")
    found = own.join(lang, F.col("lang").eqNullSafe(F.col("language"))).join(every, F.lit(True))
    chosen = F.when(F.col("n") >= enough, F.col("limits")).when(F.col("lang_n") >= enough, F.col("lang_limits")).otherwise(F.col("every_limits"))
    return found.select("lang", "source", chosen.alias("limits"))


def _limits_of(sketches: DataFrame, scope: Sequence[str], reach: float) -> DataFrame:
    """``scope``, the number of documents ``n`` and their ``limits``, a map of ``low`` and ``high`` by rule."""
    merged = sketches.groupBy(*scope, "rule", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*scope, "rule")
    placed = merged.withColumn("up_to", F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first()))).withColumn("all", F.sum("n").over(group))
    value = F.coalesce(F.exp(GROWTH * F.col("bucket")), F.lit(0.0))
    at = lambda share: F.min(F.when(F.col("up_to") >= share * F.col("all"), value))
    quantiles = placed.groupBy(*scope, "rule").agg(F.max("all").alias("n"), at(0.1).alias("low"), at(0.5).alias("mid"), at(0.9).alias("high"))
    least = F.create_map(*[F.lit(x) for rule, (_, least) in RULES.items() for x in (rule, least)])
    away = F.greatest(reach * F.least(F.col("mid") - F.col("low"), F.col("high") - F.col("mid")), least[F.col("rule")])
    limits = F.struct((F.col("mid") - away).alias("low"), (F.col("mid") + away).alias("high"))
    return quantiles.groupBy(*scope).agg(F.max("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("rule", limits))).alias("limits"))
