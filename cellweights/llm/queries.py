"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweights.llm import adaptive_rules, chat, conversation_trie as trie, exact_dedup, language, language_model, manifest, mixing, near_dedup, packing, passage_dedup, quality, vector_search
from cellweights.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(doc_id: str, n: int) -> Column:
    """The fold, 0 to ``n`` - 1, of a document: CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level rank file of the tokenizer folder, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def vocabulary_file(folder: str | None = None) -> str:
    """The JSON file of the same tokenizer, with the tokens that it has beside its ranks, such as the end of a text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth one of ``embeddings``."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), rank_file(), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of all text to learn, read back from the formatted ``turns``."""
    return chat.read_conversations(chat.format_conversations(turns))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` with equal texts, ignoring the case of A-Z."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of ``documents``, learned from the labels outside a held-out quarter."""
    labels = _table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = quality.score_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` a mix with weights 3, 1, 2 and half as many words again takes."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each of ``documents``, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    samples = language.language_samples(docs.where(fold("doc_id", 3) != 1))
    found = language.identify_language(docs, samples)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of ``documents``, learned from six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = language_model.score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scored.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of ``documents`` without the 50-byte strings that an earlier one has."""
    cleaned = passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def verified_documents(recorded: DataFrame, received: DataFrame) -> DataFrame:
    """Every row of ``received`` against a manifest of ``recorded``, with a digest of its proof."""
    found = manifest.verify(manifest.build_manifest(recorded), received)
    return found.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), "folded_root", "verified")


def usual_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of ``documents`` keep to what is usual in their language and source, and what was counted in them."""
    return adaptive_rules.judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "outside"
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The turns that ``conversations`` share from their start, as a trie."""
    return trie.prefix_trie(turns, conversations)
