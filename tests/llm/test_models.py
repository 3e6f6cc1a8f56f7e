"""Learned operators against held-out rows and brute force."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellweights.llm import language, language_model, quality, queries, vector_search
from cellweights.llm.hash_files import shared_folder
from cellweights.llm.ngram_files import PairModel
from cellweights.session import new_work_path

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def test_languages_of_held_out_documents(spark, data_dir, documents):
    truth = documents.where("lang IS NOT NULL").select("doc_id", "lang")
    found = queries.document_languages(spark, data_dir).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) >= 0.96
    assert np.mean([r["lang"] == r["lang_pred"] for r in found if not r["rejected"]]) >= 0.99


def test_languages_of_odd_rows(odd_documents):
    samples = {"en": b"the and one two three", "fr": "é le la les".encode()}
    found = {r["doc_id"]: r for r in language.identify_language(odd_documents, samples).collect()}
    assert len(found) == odd_documents.count()
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {3, 4, 5, 9}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify_language(odd_documents, {}).collect()} == {"und"}
    assert language.language_samples(odd_documents.where(F.lit(False))) == {}
    kept = language.keep_identified(odd_documents, samples)
    assert kept.schema == odd_documents.schema
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, 2, 6, 10, 11}


def test_short_texts_and_unlabelled_tables_keep_their_documents(spark, documents):
    samples = language.language_samples(documents)
    short = [(1, "This."), (2, "Von."), (3, "Edstou reinan ed for."), (4, "12."), (5, None)]
    table = spark.createDataFrame(short, "doc_id long, text string")
    assert {r["doc_id"] for r in language.keep_identified(table, samples).collect()} == {1, 2, 3}
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled, language.language_samples(unlabelled))
    assert kept.count() == documents.where(F.col("text").rlike(r"\p{L}")).count() > 0


def test_long_texts_of_no_clear_language_go(spark):
    rng = np.random.default_rng(8)
    samples = {lang: " ".join("".join(rng.choice(list(letters), 6)) for _ in range(900)).encode() for lang, letters in (("a", "abcdef"), ("b", "uvwxyz"))}
    texts = [(1, samples["a"][:2000].decode()), (2, "".join(rng.choice(list("ghijklmnopqrst"), 2000)))]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r["doc_id"] for r in language.keep_identified(table, samples).collect()] == [1]


def test_texts_that_change_their_language_stay(spark, documents):
    """Long clean texts joined from halves in different languages, some in turns of a few words."""
    samples = language.language_samples(documents)
    prose = documents.where("lang IS NOT NULL AND length(text) BETWEEN 800 AND 3000 AND text NOT RLIKE '[#*$%&|!0-9]'").orderBy("doc_id").limit(200)
    texts = [row["text"] for row in prose.collect()]
    mixed = [a + "\n" + b for a, b in zip(texts, texts[::-1])]
    table = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    assert len(mixed) > 50 and language.keep_identified(table, samples).count() == len(mixed)


def test_all_parts_of_a_text_teach(spark):
    """Made-up texts whose words tell their place; all of them share the sample evenly."""
    texts = [(i, "xx", " ".join(f"{chr(97 + i)}{chr(97 + at // 400)}" * 2 for at in range(8000))) for i in range(10)]
    sample = language.language_samples(spark.createDataFrame(texts, "doc_id long, lang string, text string"), dictionary_bytes=20_000)["xx"]
    assert len(sample) <= 20_000
    shares = dict(zip("abcdefghij", sample.split(b"\n"), strict=True))
    assert min(map(len, shares.values())) > 0.9 * 2000
    for text, share in shares.items():
        places = {word[1:2] for word in share.split() if len(word) == 4}
        assert {b"a", b"t"} < places and len(places) >= 8 and all(word[:1] == text.encode() for word in share.split() if len(word) == 4)


def test_quality_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = queries.document_quality(spark, data_dir).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in found]) >= 0.95


def test_quality_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (4, 0), (6, None), (7, 2)], "doc_id long, quality int")
    for known in (labels, labels.where("quality = 1"), labels.where(F.lit(False))):
        found = quality.score_quality(odd_documents, known).collect()
        assert len(found) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in found)


def brute_force(rows, k=10):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    want = {}
    for i in np.flatnonzero(ids % 100 == 0):
        far = np.sqrt(((points - points[i]) ** 2).sum(1))
        far[i] = np.inf
        want[int(ids[i])] = [(int(ids[j]), far[j]) for j in np.lexsort((ids, far))[: min(k, len(ids) - 1)]]
    return want


@pytest.mark.parametrize("part_rows", [2048, 60])
def test_recall_of_nearest_embeddings(spark, data_dir, part_rows):
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    want = brute_force([(r["vec_id"], r["embedding"]) for r in table.collect()])
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0, part_rows=part_rows).collect()
    got = {q: sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) for q in want}
    hits = [i in {v for _, v, _ in got[q]} for q, near in want.items() for i, _ in near]
    assert np.mean(hits) >= 0.9
    for q, near in got.items():
        assert [r for r, _, _ in near] == list(range(1, len(near) + 1))
        assert [(s, v) for _, v, s in near] == sorted((s, v) for _, v, s in near)


def test_odd_vectors_and_a_group_of_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(200)] + [(i, [float(i), 1.0]) for i in range(200, 230)]
    odd = [(300, None), (400, [0.0, 0.0]), (500, [nan, 1.0]), (600, [inf, 1.0]), (700, [None, 1.0]), (800, [1.0]), (900, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("part", F.lit("x"))
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0, block_rows=50).collect()
    got = {q: [(r["vec_id"], r["score"]) for r in sorted(found) if r["query_id"] == q] for q in {r["query_id"] for r in found}}
    assert got == brute_force(rows)
    assert vector_search.nearest_vectors(table.where(F.lit(False)), F.col("vec_id") % 100 == 0).count() == 0


def test_likelihoods_of_documents(spark, data_dir, documents):
    """Counts and the frequency score by plain Python; the model beats it on held-out texts."""
    from collections import Counter
    from math import log10
    from re import findall
    from zlib import crc32

    tokens = {r["doc_id"]: [*findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").translate(LOWER)), ""] for r in documents.collect()}
    counts = Counter(t for i, words in tokens.items() if crc32(str(i).encode()) % 7 != 2 for t in words)
    n, v = counts.total(), len(counts)
    found = queries.document_likelihoods(spark, data_dir).collect()
    assert {r["doc_id"] for r in found} == set(tokens)
    for r in found:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[t] > 0 for t in words), n)
        assert r["base_score"] == pytest.approx(sum(log10((counts[t] + 1) / (n + v + 1)) for t in words))
        assert r["score"] < 0
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_pair_probabilities_sum_to_one(spark, odd_documents):
    """Over all known words and one unknown, after a frequent, a rare and an unknown word."""
    rng = np.random.default_rng(4)
    texts = [(i, " ".join(f"w{int(x)}" for x in rng.zipf(1.5, 60) if x < 400)) for i in range(40)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    folder = shared_folder(new_work_path(spark, "pairs"))
    language_model.count_pairs(table, folder, 5)
    model = PairModel(folder, 5)
    words = np.unique(np.concatenate([np.asarray(keys) for keys in model.words.keys]))
    assert len(words) == model.distinct
    words = np.r_[words, np.uint64(12345)]
    for before in (language_model.START, words[3], np.uint64(99)):
        found = model.probabilities(np.full(len(words), before), words, model.word_counts(words)[:, 1])
        assert found.sum() == pytest.approx(1)
    scored = language_model.score_texts(odd_documents, odd_documents.where(F.lit(False))).collect()
    assert len(scored) == 11 and all(np.isfinite(r["score"]) for r in scored)
