"""Sequence files: records that start with ``>`` and an id, and run over several lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.functions.parsing import parse_as
from cellweights.sources.parquet import write_and_reload


def ingest_sequences(spark: SparkSession, path: str, out: str, id_name: str = "id", sequence_name: str = "sequence") -> tuple[DataFrame, DataFrame]:
    """Write the records of all sequence files under ``path`` to ``out``: ``(records, quarantine)``.

    The text source cuts files at every ``>``, so several tasks read one large file.  A record's first line is its
    id, a whole number; the other lines are joined without their line feeds.  What stands before a
    file's first ``>`` is no record.  Records whose id is not a number go to the quarantine as ``file_name, record``.
    """
    pieces = spark.read.option("recursiveFileLookup", True).text(path, lineSep=">").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("at"),
        "value",
        F.regexp_replace(F.substring_index("value", "\n", 1), "\r$", "").alias("id"),
    )
    rest = F.expr("substr(value, char_length(substring_index(value, '\n', 1)) + 2)")
    parsed = pieces.select("file_name", "at", parse_as(F.col("id"), "bigint").alias("id"), F.replace(rest, F.lit("\n"), F.lit("")).alias("sequence"), "value")
    written = write_and_reload(spark, parsed.withColumn("value", F.when(F.col("id").isNull(), F.col("value"))), out)
    # The smallest number in a file's first block is the piece before its first record.
    before = written.where("at IS NOT NULL").groupBy("file_name").agg(F.min("at").alias("at")).select("at")
    records = written.join(before, "at", "left_anti")
    good = records.where("id IS NOT NULL").select(F.col("id").alias(id_name), F.col("sequence").alias(sequence_name))
    return good, records.where("id IS NULL").select("file_name", F.col("value").alias("record"))
