"""Prepare a corpus for training: from raw ``documents`` to packed sequences of tokens.

Documents without a clear language go, then exact copies and near copies; the sources are
mixed to target weights, and the mix is packed.  Every stage is written as Parquet
and read again, so a stage starts from what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellweights.llm import exact_dedup, language, mixing, near_dedup, packing
from cellweights.llm.queries import rank_file, vocabulary_file
from cellweights.session import new_work_path, table_path
from cellweights.sources.parquet import write_and_reload


def with_clear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` whose language compression tells, learned from their own ``lang`` column."""
    return language.keep_identified(docs, language.language_samples(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row, the largest ``doc_id``, of every group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row, the smallest ``doc_id``, of every group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` repeated or left out so that the sources come near their target weights."""
    return mixing.take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of ``docs`` in sequences of 1024."""
    return packing.pack_documents(docs, rank_file(), vocabulary_file(), unnamed=True)


STAGES = [
    ("language", with_clear_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, data_dir), new_work_path(spark, name.replace(" ", "-")))
    return docs
