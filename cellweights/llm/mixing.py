"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a share of the words to take.  Within a source, each document expects
the same number of copies (share / size of the source).  The expected copies are summed
along the source, one random offset is added, and a document is emitted once for every
integer boundary that its stretch crosses.  Documents stand in order of size, so short and
long ones are taken alike and the words taken stay near the share.

The position of a document within its source is counted in two levels (strata of equal
size and hash, then rows inside a stratum), so no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweights.llm.exact_dedup import row_key
from cellweights.llm.names import columns_of, unused_name
from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has one row per source with ``source_size``.  Sources stand by code point,
    NULL last, and take the ``weights`` in turn, repeating.  Together they share ``share``
    times all words; a target stops at ``most`` times its source's size and the excess is
    shared again by weight.  That ends at ``min(most * size, level * weight)`` for one common
    level, found by filling the sources up in order of ``most * size / weight``.
    """
    n = len(weights)
    everything = Window.partitionBy()
    listed = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = listed.select(
        "source",
        "source_size",
        F.array(*[F.lit(float(w)) for w in weights])[(F.col("place") - 1) % n].alias("weight"),
        (F.lit(float(most)) * F.col("source_size")).alias("cap"),
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    open_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level")))
    return levels.withColumn("open", open_level.over(everything)["level"]).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("open") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    offset: float = 0.37,
    strata: int = 16,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` with one row per row
    of ``docs``; ``size`` counts words, ``taken`` is ``copies * size``.  ``offset`` in [0, 1) is the one
    random number of the sampling; the same rows and offset give the same mix.  NULL
    sources form a source of their own.  Texts that are NULL or without words have size 0
    and are counted like others, adding nothing.  Rows without a ``doc_id`` take no part.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    return _copies(named, [F.col("doc_id").cast("long").alias("doc_id")], F.xxhash64("doc_id"), weights, share, most, offset, strata)


def _copies(
    docs: DataFrame, names: list[Column], spread: Column, weights: Sequence[float], share: float, most: float, offset: float, strata: int
) -> DataFrame:
    """:func:`mix_sources` for rows that the columns ``names`` tell apart and order; the hash ``spread`` deals them to strata."""
    spark = docs.sparkSession
    measured = docs.select(
        *names,
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.pmod(spread, F.lit(strata)).alias("stratum"),
    )
    named = docs.select(*names).columns
    sized = write_and_reload(spark, measured, new_work_path(spark, "document-sizes"))
    counted = sized.groupBy("source", "size", "stratum").count()
    targets = source_targets(counted.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")), weights, share, most)
    in_source = Window.partitionBy("source").orderBy("size", "stratum").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.withColumn("before", F.coalesce(F.sum("count").over(in_source), F.lit(0)))
    starts = _join_source(starts, targets, []).drop("count")
    in_stratum = Window.partitionBy("source", "size", "stratum").orderBy(*named)
    placed = _join_source(sized.withColumn("place", F.row_number().over(in_stratum)), starts, ["size", "stratum"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    upto = lambda place: F.floor(F.lit(float(offset)) + rate * place)
    place = F.col("before") + F.col("place")
    return placed.withColumn("copies", (upto(place) - upto(place - 1)).cast("long")).select(
        *named, "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _join_source(left: DataFrame, right: DataFrame, also: list[str]) -> DataFrame:
    """Join on ``source``, NULL equal to NULL, and the columns ``also``."""
    renamed = right.withColumnsRenamed({c: f"{c}_right" for c in ["source", *also]})
    on = left["source"].eqNullSafe(renamed["source_right"])
    for c in also:
        on = on & (left[c] == renamed[f"{c}_right"])
    return left.join(renamed, on).drop(*[f"{c}_right" for c in ["source", *also]])


def take_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    offset: float = 0.37,
    strata: int = 16,
) -> DataFrame:
    """The documents of the mix: each row as often as :func:`mix_sources` takes it.

    Rows without a ``doc_id`` take part.  Rows that share ``doc_id``, text and source are one document
    that is taken as often as all of them together.
    """
    doc_id = F.col("doc_id").cast("long")
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256)
    row, times = unused_name(docs, "_row"), unused_name(docs, "_copies")
    rows = docs.withColumn(row, row_key(digest, doc_id, F.col("source")))
    spread = F.when(doc_id.isNull(), F.xxhash64(row)).otherwise(F.xxhash64("doc_id"))
    mixed = _copies(rows, [doc_id.alias("doc_id"), F.col(row)], spread, weights, share, most, offset, strata)
    copies = mixed.groupBy(row).agg(F.sum("copies").cast("int").alias(times)).where(F.col(times) > 0)
    taken = rows.dropDuplicates([row]).join(copies, row)
    return taken.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*columns_of(docs))
