"""Groups of articles that common reference numbers connect over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.config import cut_lineage
from lineforge.functions import text


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Move links to the smallest node beside each node: those of its larger
    neighbours, or its own and those of its smaller neighbours."""
    beside = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger_only:
        beside = beside.unionByName(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
    least = beside.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
    moved = beside.join(least, "node")
    moved = moved.filter("other > node") if larger_only else moved
    moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b"))
    return moved if larger_only else moved.unionByName(least.select(F.col("least").alias("a"), F.col("node").alias("b")))


def connect(links: DataFrame) -> DataFrame:
    """``links`` holds pairs a and b of comparable values. Returns ``(node, first)`` for
    every linked node: the smallest node that links lead to from it.

    In each pass links move towards the smallest nodes, until every node hangs on the
    first of its group; a chain takes about as many passes as its length has bits."""
    state, links = None, cut_lineage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = cut_lineage(_to_least(_to_least(links, True), False).filter("a < b").distinct())
    return links.select(F.col("b").alias("node"), F.col("a").alias("first")).unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("first")).distinct())


def interchange_groups(refs: DataFrame) -> DataFrame:
    """Every article of ``refs`` (dlnr, artnr, refnr) with its group's first article
    and the group's numbers of articles and suppliers. Articles are linked when they
    cite the same reference number, apart from case and punctuation."""
    ref = F.lower(text.normalize_part_number("refnr"))
    cited = refs.select(F.struct(text.trim_blanks("dlnr").alias("dlnr"), text.trim_blanks("artnr").alias("artnr")).alias("article"), ref.alias("ref"))
    cited = cut_lineage(cited.filter("article.dlnr != '' AND article.artnr != '' AND ref != ''").distinct())
    # One link per citing article: to the first that cites the same number.
    firsts = cited.groupBy("ref").agg(F.min("article").alias("a"))
    joined = connect(cited.join(firsts, "ref").select("a", F.col("article").alias("b")))
    articles = cited.select("article").distinct().join(joined, F.col("article") == F.col("node"), "left")
    articles = cut_lineage(articles.select("article", F.coalesce("first", "article").alias("first")))
    sizes = articles.groupBy("first").agg(F.count("*").alias("articles"), F.countDistinct("article.dlnr").alias("suppliers"))
    return articles.join(sizes, "first").select(
        "article.dlnr", "article.artnr", F.col("first.dlnr").alias("group_dlnr"), F.col("first.artnr").alias("group_artnr"), "articles", "suppliers"
    )
