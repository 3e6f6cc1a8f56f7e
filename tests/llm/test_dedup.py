"""Exact and near-duplicate groups against plain Python over all pairs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import functions as F

from cellweights.llm import exact_dedup, near_dedup
from cellweights.llm.components import connected_components

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def texts_of(df):
    return {r["doc_id"]: (r["text"] or "").translate(LOWER) for r in df.select("doc_id", "text").collect() if r["doc_id"] is not None}


def check_exact(df):
    texts, groups = texts_of(df), defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    want = {
        i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()
    }
    got = exact_dedup.exact_groups(df).collect()
    assert len(got) == len(want)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got} == want


def check_near(df):
    sets = {}
    for doc_id, text in texts_of(df).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders, root = defaultdict(list), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for doc_id, shingles in sets.items():
        shared = defaultdict(int)
        for s in shingles:
            for other in holders[s]:
                shared[other] += 1
            holders[s].append(doc_id)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(shingles) + len(sets[other]) - n):
                a, b = sorted((find(doc_id), find(other)))
                root[b] = a
    want = {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    got = near_dedup.near_duplicates(df).collect()
    assert len(got) == len(want)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == want


def test_exact_groups_of_documents(documents):
    check_exact(documents)


def test_exact_groups_of_odd_rows(odd_documents):
    check_exact(odd_documents)
    kept = exact_dedup.drop_exact_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 4, 5, 6, 7, 8, 9, 10, 11]


def test_exact_groups_run_without_python(documents):
    plan = exact_dedup.exact_groups(documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_near_duplicates_of_documents(documents):
    check_near(documents)


def test_near_duplicates_of_odd_rows(odd_documents):
    check_near(odd_documents)


def test_near_duplicates_of_a_large_group_and_chains(spark):
    """A group of near copies of one text, and a chain whose ends are no longer similar."""
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    rows = []
    for i in range(300):
        words = list(base)
        for at in rng.integers(0, 120, 2):
            words[at] = f"x{rng.integers(0, 9)}"
        rows.append((i, " ".join(words)))
    for i in range(12):
        rows.append((1000 + i, " ".join(f"c{j}" for j in range(8 * i, 8 * i + 100))))
    check_near(spark.createDataFrame(rows, "doc_id long, text string"))


def test_register_estimate_is_close():
    rng = np.random.default_rng(5)
    common, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (3000, 500, 500))
    sets = [np.unique(np.r_[common, a]), np.unique(np.r_[common, b])]
    signed = near_dedup.registers(sets)
    assert abs(near_dedup.estimated_similarity(*signed, *map(len, sets)) - 0.75) < 0.15


def test_fine_registers_never_rule_out_similar_sets():
    """Pairs at the threshold pass whatever their size, most pairs clearly below it do not."""
    rng = np.random.default_rng(6)
    near, far = [], []
    for size in np.repeat([1, 5, 40, 150, 2_000, 20_000], 50):
        hashes = rng.integers(0, 2**64, 4 * size, np.uint64)
        for found, common in ((near, 3 * size), (far, 2 * size)):
            rest = (4 * size - common + 1) // 2
            sets = [np.sort(hashes[: common + rest]), np.sort(np.r_[hashes[:common], hashes[common + rest :]])]
            found.append(near_dedup.finely_alike(*near_dedup.sparse_registers(sets, near_dedup.FINE_BITS), *map(len, sets), 0.75))
    assert all(near)
    assert np.mean(far) < 0.05


def test_empty_tables(documents):
    nothing = documents.where(F.lit(False))
    assert exact_dedup.exact_groups(nothing).count() == 0
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 400)] + [(401, 400), (399, 401), (7, 7)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 402)}}
