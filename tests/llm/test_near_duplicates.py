"""Near duplicates against a brute-force comparison of all shingle sets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineforge.llm import components as components_module
from lineforge.llm import near_duplicates as near_duplicates_module
from lineforge.llm.components import components
from lineforge.llm.near_duplicates import near_duplicates, signatures


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    ids = sorted(sets)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[:k]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), r, r == i) for i, r in roots(ids, links).items()}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


@pytest.mark.parametrize("chunk", [500, 7])
def test_edited_copies_and_unrelated_texts_equal_brute_force(documents, monkeypatch, chunk):
    """Also where the members of one hub are dealt to many chunks."""
    monkeypatch.setattr(near_duplicates_module, "CHUNK", chunk)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    rows = [(0, " ".join(base))]
    for i in range(1, 120):  # copies of one text with more and more words replaced
        copy = list(base)
        for _ in range(i // 10):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 90)))) for i in range(120, 200)]
    assert found(near_duplicates(documents(rows))) == expected(rows)


def test_odd_rows(documents):
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  TWO"), (6, "one two three"),
        (7, "a b c d e"), (8, "a b c d e"), (9, "É b c d e"), (10, "é b c d e"), (11, "x " * 50_000),
    ]
    assert found(near_duplicates(documents(rows))) == expected(rows)


def test_null_id_repeated_id_and_clashing_columns(documents):
    rows = [(None, "a b c d e", 1), (3, "a b c d e", 2), (3, "a b c d e", 3), (5, "a b c d e", 4)]
    df = documents(rows, "doc_id long, text string, component_id long").withColumn("bands", F.lit("x"))
    got = sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in near_duplicates(df).collect())
    assert got == [(0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(3)
    sets = rng.integers(1, 1 << 62, 900, dtype=np.uint64)
    a, b = np.sort(sets[:600]), np.sort(sets[300:])  # a third of all in both
    errors = []
    for seed in range(40):
        both = np.concatenate((a, b)) ^ np.uint64(seed * 7919)
        rows = signatures(both, np.array([0, 600, 1200]))
        errors.append((rows[0] == rows[1]).mean() - 1 / 3)
    assert abs(np.mean(errors)) < 0.03
    assert np.std(errors) < 0.06


@pytest.mark.parametrize("links_per_task", [500_000, 40])
def test_components_equal_union_find(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components_module, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [(i, i + 1) for i in range(200, 320)]
    want = roots({x for pair in links for x in pair}, links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if any(a != b and n in (a, b) for a, b in links)}
