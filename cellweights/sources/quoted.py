"""Delimited text whose quoted fields may hold separators, quotes and line breaks.

Spark's CSV parser cuts the records.  A record may run over several lines, so a file is read by one task:
land large tables as many files.  Text without line breaks inside fields can use
:func:`cellweights.sources.landed.read_delimited_text`, which splits files between tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.functions.parsing import parse_as, parses_as
from cellweights.functions.rows import quoted


def layout_from_names(body: str, types: Mapping[str, str]) -> list[tuple[str, str]]:
    """``(name, type)`` of each column in the order of a names file, whose names are trimmed.

    Fails unless the file names every column of ``types`` exactly once.
    """
    names = [name.strip() for name in body.split(",")]
    if sorted(names) != sorted(types):
        raise ValueError(f"the names file gives {names}, expected {sorted(types)}")
    return [(name, types[name]) for name in names]


def read_quoted_records(
    spark: SparkSession, path: str, layout: Sequence[tuple[str, str]], separator: str, header: bool = False,
) -> DataFrame:
    """Records of the text files under ``path``, good and bad: the columns of ``layout``, then three about the record.

    Quotes inside a quoted field are doubled.  An empty field is NULL, ``""`` an empty string.  With
    ``header``, reading fails if a file does not start with the names in ``layout``.

    ``bad_reason`` is NULL for a good record, ``field_count`` for one with more or fewer fields, else ``type:`` and the
    first column that does not parse.  ``bad_fields`` then holds the fields as written, and ``file_name`` says where.
    """
    fields = F.array(*[F.col(quoted(name)) for name, _ in layout])
    raw = (
        spark.read.schema(", ".join([*[f"{quoted(name)} string" for name, _ in layout], "bad_record string"]))
        .options(sep=separator, quote='"', escape='"', lineSep="\n", multiLine=True, header=header, enforceSchema=False)
        .options(nullValue=uuid.uuid4().hex, emptyValue="", columnNameOfCorruptRecord="bad_record", recursiveFileLookup=True)
        .csv(path)
    )
    unparsed = [F.when(~parses_as(F.col(quoted(name)), kind), F.lit(f"type:{name}")) for name, kind in layout]
    reason = F.coalesce(F.when(F.col("bad_record").isNotNull(), F.lit("field_count")), *unparsed)
    return raw.select(
        *[parse_as(F.col(quoted(name)), kind).alias(name) for name, kind in layout],
        reason.alias("bad_reason"), F.when(reason.isNotNull(), fields).alias("bad_fields"), F.col("_metadata.file_path").alias("file_name"),
    )


def ingest_quoted_text(
    spark: SparkSession, path: str, layout: Sequence[tuple[str, str]], separator: str, out: str, header: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write the records under ``path`` to the new folder ``out`` in one pass: ``(records, quarantine)``.

    Arguments are those of :func:`read_quoted_records`.
    """
    found = read_quoted_records(spark, path, layout, separator, header)
    found.withColumn("good", F.col("bad_reason").isNull()).write.partitionBy("good").parquet(out)
    written = spark.read.schema(found.schema.add("good", "boolean")).parquet(out)
    records = written.where("good").select(*[quoted(name) for name, _ in layout])
    return records, written.where("NOT good").select("file_name", "bad_fields", "bad_reason")
