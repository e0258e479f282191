"""Connected components of a link table, by union-find inside partitions and
star contraction between them. No component is gathered in one place."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.storage import stored

LINKS_PER_TASK = 500_000


def _forest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one partition: each node with the smallest
    node it reaches through them."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for part in parts:
        for a, b in zip(part["a"].tolist(), part["b"].tolist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    pairs = [(find(x), x) for x in parent]
    yield pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")


def _star(links: DataFrame, to_larger: bool) -> DataFrame:
    """Point neighbours at the smallest node next to them: the larger
    neighbours of each node, or the node and its smaller neighbours."""
    if to_larger:
        near = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        near = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    if to_larger:
        moved = near.filter("other > node").join(least, "node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = (
            near.join(least, "node")
            .select(F.col("least").alias("a"), F.col("other").alias("b"))
            .union(least.select("least", "node"))
        )
    return moved.filter("a < b")


def components(links: DataFrame) -> DataFrame:
    """``links`` holds columns a and b (integers, any direction). Returns node,
    component for every linked node; component is the smallest node reachable.
    Self links and nulls are ignored; no links give no rows.

    Union-find runs over at most ``LINKS_PER_TASK`` links a task; what more than one
    task holds is contracted between them until nothing moves."""
    clean = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b"), "links")
    tasks = -(-clean.count() // LINKS_PER_TASK)
    forest = clean.coalesce(max(1, tasks)).mapInPandas(_forest, "a long, b long")
    current, before = stored(forest, "forest"), None
    while tasks > 1:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_star(_star(current, True), False).distinct(), "forest")
    roots = current.select("a", "a").distinct()
    return stored(current.select("b", "a").union(roots).toDF("node", "component"), "components")
