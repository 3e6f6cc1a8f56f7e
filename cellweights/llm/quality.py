"""Text quality scores from a sparse ensemble of rules over text statistics.

The statistics and the fitted rules are Spark column expressions, so scoring is one
projection over the documents.  Only the fit, on a bounded sample, happens on the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweights.llm.rules import RuleModel, fit_rules
from cellweights.operators.sampling import first_by_hash
from cellweights.session import new_work_path
from cellweights.sources.parquet import write_and_reload

#: What is counted in a text, as patterns.
COUNTED = {
    "digits": r"[0-9]",
    "capitals": r"\p{Lu}",
    "signs": r"[#$%&*|<>{}\[\]=_~^\\/@+]",
    "exclamations": r"[!?]",
    "points": r"[.,;:]",
    "lines": r"\n",
}
STATISTICS = ["chars", "words", "word_chars", "distinct_words", *COUNTED]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one double per name in ``STATISTICS`` for every row of ``docs``.

    Counts are per character, ``distinct_words`` per word, ``word_chars`` the mean length of a word;
    ``chars`` and ``words`` are logarithms.  A NULL or empty text has 0 everywhere.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    per = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    counts = [F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in COUNTED.items()]
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id",
        F.length("text").alias("chars"),
        F.size(words).alias("words"),
        F.size(F.array_distinct(words)).alias("distinct"),
        *counts,
    )
    return measured.select(
        "doc_id",
        F.log1p("chars").alias("chars"),
        F.log1p("words").alias("words"),
        per(F.col("chars"), F.col("words")).cast("double").alias("word_chars"),
        per(F.col("distinct"), F.col("words")).alias("distinct_words"),
        *[per(F.col(name), F.col("chars")).alias(name) for name in COUNTED],
    )


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> RuleModel:
    """Rules for ``labels.quality`` learned from at most ``sample_rows`` labelled documents.

    The sample is the first rows by a hash of ``doc_id``.  Rows whose label is neither 0 nor 1
    teach nothing.
    """
    usable = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
    joined = first_by_hash(statistics.join(usable, "doc_id"), F.xxhash64("doc_id"), F.col("doc_id"), sample_rows)
    sample = joined.select(*STATISTICS, "quality").toPandas().to_numpy(np.float64)
    return fit_rules(sample[:, :-1], sample[:, -1])


def rule_score(model: RuleModel) -> Column:
    """Probability of label 1 as an expression over the columns ``STATISTICS``."""
    odds = F.lit(model.intercept)
    for rule, weight in model.rules:
        sides = [F.col(STATISTICS[c.statistic]) > c.threshold if c.above else F.col(STATISTICS[c.statistic]) <= c.threshold for c in rule]
        odds = odds + F.when(reduce(Column.__and__, sides), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, learned from ``labels``.

    ``labels`` (``doc_id, quality``) names the documents to learn from.  ``score`` lies between 0 and 1
    and is higher where quality 1 is likelier; ``predicted`` is 1 from ``threshold`` on.  NULL
    texts score like empty ones; other columns are ignored.
    """
    measured = text_statistics(docs)
    kept = write_and_reload(docs.sparkSession, measured, new_work_path(docs.sparkSession, "text-statistics"))
    scored = kept.select("doc_id", rule_score(fit_quality(kept, labels, sample_rows)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
