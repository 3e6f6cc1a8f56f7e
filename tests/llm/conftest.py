from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows with NULLs in any column, empty and spaced texts, repeats, and columns of clashing names."""
    long_text = " ".join(f"word{i}" for i in range(60_000))
    rows = [
        (1, "One two three four five six", "en", "a", 1), (2, "one TWO three four five six", "en", None, 1),
        (3, None, None, None, None), (4, "", "en", "a", 0), (5, " \t\n ", "de", "b", 4), (6, "É é\x00 ß <s> [INST]", "fr", "b", 9),
        (7, long_text, "en", "a", 1), (8, long_text + " more", "en", "a", 1), (9, "12 34 !", None, "", 7), (None, "no id", "en", "a", 5),
        (10, "É É", "fr", "b", 3), (11, "é É", "fr", "b", 3),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    clashing = {"size": 1, "copies": 2, "digest": "x", "part": 3, "score": 0.5, "component": 4, "bands": "y", "rank": 6}
    df = spark.createDataFrame(rows, schema)
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(value) for name, value in clashing.items()})


@pytest.fixture(scope="session")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()
