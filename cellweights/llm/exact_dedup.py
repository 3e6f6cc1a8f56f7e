"""Exact deduplication of texts that stays even when one text holds a large share of all rows.

Copies are combined in three steps, each comparing whole contents and not only digests:

1. every scan task combines its own copies before anything is shuffled;
2. what the tasks found is merged by (digest, salt, content), the salt being the task's
   number modulo ``salts``, so a text that every task holds meets in several places;
3. the winners of the salts are merged by (digest, content).

A document then looks up the winner of its group by digest, a second hash and length.
Everything is a DataFrame expression; only groups with more than one row take part in
the lookup.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweights.llm.names import columns_of, unused_name


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_groups(docs: DataFrame, salts: int = 8) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they are identical after lower-casing A-Z.  The row with the
    largest ``doc_id`` of a group stays.  NULL texts count as empty, and empty texts are
    equal to each other.  Rows without a ``doc_id`` cannot be named and take no part; other
    columns of ``docs`` are ignored.  An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of ``docs``.
    """
    marked = _marked(docs.where(F.col("doc_id").isNotNull()), salts)
    groups = _winners(marked).where(F.col("copies") > 1).select("digest", *_second_look("content"), "winner", "copies")
    members = marked.select("doc_id", "digest", *_second_look("content"))
    return members.join(groups, ["digest", "hashed", "bytes"], "left").select(
        "doc_id",
        F.coalesce("winner", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("winner", "doc_id") == F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _marked(docs: DataFrame, salts: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _content().alias("content"))
    return texts.select("doc_id", "content", _digest(F.col("content")).alias("digest"), (F.spark_partition_id() % salts).alias("salt"))


def _winners(marked: DataFrame) -> DataFrame:
    """``digest, content, winner, copies`` of every distinct text."""
    salted = marked.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies")
    )
    return salted.groupBy("digest", "content").agg(F.max("winner").alias("winner"), F.sum("copies").alias("copies"))


def _content() -> Column:
    return lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _digest(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def _second_look(content: str) -> list[Column]:
    return [F.xxhash64(content).alias("hashed"), F.octet_length(content).alias("bytes")]


def row_key(digest: Column, *also: Column) -> Column:
    """One string for a row, from a digest of its text and what else tells rows apart, such as a ``doc_id`` or NULL."""
    return F.concat_ws(":", digest, *[F.coalesce(c.cast("string"), F.lit("-")) for c in also])


def drop_exact_copies(docs: DataFrame, salts: int = 8) -> DataFrame:
    """``docs`` with exactly one row, of the largest ``doc_id``, for every distinct text.

    Texts are equal as in :func:`exact_groups`.  Of rows that share both text and ``doc_id``, one stays.  Rows
    without a ``doc_id`` stand behind all others: one stays if no row with a ``doc_id`` has its text.
    """
    row = unused_name(docs, "_row")
    kept = _winners(_marked(docs, salts)).select(row_key(F.col("digest"), F.col("winner")).alias(row))
    rows = docs.withColumn(row, row_key(_digest(_content()), F.col("doc_id").cast("long")))
    return rows.dropDuplicates([row]).join(kept, row, "left_semi").select(*columns_of(docs))
