"""Merkle manifest against a plain computation of all levels."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lineforge.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        below = found[-1]
        found.append([sha("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[str]:
    found = []
    for nodes in tree[:-1]:
        first = place - place % 3
        found += [n for i, n in enumerate(nodes[first : first + 3], first) if i != place]
        place //= 3
    return found


def expected(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof_sha256) of all rows."""
    groups = defaultdict(list)
    for row in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf, row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda x: x[:3])]) for s in names}
    last = levels([trees[s][-1][0] for s in names])
    return [
        (doc_id, leaf, trees[s][-1][0], last[-1][0], sha("".join(siblings(trees[s], i) + siblings(last, k))))
        for k, s in enumerate(names)
        for i, (_, _, leaf, doc_id) in enumerate(sorted(groups[s], key=lambda x: x[:3]))
    ]


def received(spark, rows, change):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, root int").repartition(5)
    return manifest.check_received(docs.withColumn("received", change))


# 2,300 leaves are more than three blocks; 1 to 4, 9, 10 and 730 lie at the edges of levels.
@pytest.mark.parametrize("sizes", [[2300, 1, 2, 3, 4], [9, 10, 730], [1]])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    sources = [None, "", "ä", "b", "Z"]
    rows = [(i * 7919 % 10007, sources[s], "en", i, f"text\n{i}", 0) for s, size in enumerate(sizes) for i in range(size)]
    got = received(spark, rows, F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    found = got.collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected([r[:5] for r in rows]))
    for r in found:
        assert r["verified"] == (r["doc_id"] % 2 == 1) == (r["folded_root"] == r["root"])


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, 1), (None, None, None, None, None, 1), (3, "a", None, 5, "", 1), (3, "a", None, 5, "", 1), (3, "a", "-", 5, None, 1), (4, "a", "x", 1, "long " * 200_000, 1)]
    found = received(spark, rows, F.col("text")).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(expected([r[:5] for r in rows]), key=key)
    assert all(r["verified"] for r in found)
    assert received(spark, [], F.col("text")).collect() == []


def test_values_cannot_run_into_each_other(spark):
    a, b = spark.createDataFrame([("1:a", None), ("1", "a")], "x string, y string").select(manifest.digest("x", "y")).collect()
    assert a != b
