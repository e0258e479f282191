"""Numbering, first-per-key and first-k agree with brute force, also when
blocks are tiny so that every group spans many blocks."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lineforge.operators.ordering import first_k, first_per_key, later_duplicates, number_within
from pyspark.sql import functions as F


def make(spark, data):
    return spark.createDataFrame(data, "g long, o long, v string")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 60)), min_size=1, max_size=60, unique=True))
def test_number_within_matches_brute_force(spark, pairs):
    df = make(spark, [(g, o, str(o)) for g, o in pairs])
    got = sorted((r.g, r.o, r.record_no) for r in number_within(df, "g", "o", block_lines=4).collect())
    want = []
    for g in sorted({g for g, _ in pairs}):
        for i, o in enumerate(sorted(o for gg, o in pairs if gg == g)):
            want.append((g, o, i + 1))
    assert got == sorted(want)


def test_first_per_key_and_later_duplicates(spark):
    data = [(1, 5, "b"), (1, 2, "a"), (1, 9, "a"), (2, 1, "a"), (2, 3, None)]
    df = make(spark, data)
    firsts = sorted(tuple(r) for r in first_per_key(df, ["g", "v"], "o").collect())
    assert firsts == [(1, 2, "a"), (1, 5, "b"), (2, 1, "a"), (2, 3, None)]
    later = sorted((r.g, r.o) for r in later_duplicates(df, ["g", "v"], "o").collect())
    assert later == [(1, 9)]


def test_first_k_small_blocks(spark):
    rnd = random.Random(7)
    data = [(g, o, f"s{o}") for g in (1, 2) for o in rnd.sample(range(1, 500), 40)]
    got = {r.g: r.top for r in first_k(make(spark, data), "g", "o", F.col("v"), 5, "top", block_lines=16).collect()}
    for g in (1, 2):
        assert got[g] == [f"s{o}" for o in sorted(o for gg, o, _ in data if gg == g)[:5]]
