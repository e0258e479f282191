"""Following replacement numbers to the number that is current today.

Each row says that a supplier replaces one article number by another. Most numbers
have one replacement, so these chains are shortened first, in as many steps as their
length has binary digits. What is left are numbers with several replacements; their
nearest current number spreads backwards, one fork per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.config import cut_lineage

NUMBER = ["dlnr", "artnr"]


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def _shorten(single: DataFrame) -> DataFrame:
    """``(dlnr, artnr, to, steps)`` of numbers with one replacement, where ``to`` is
    the first number ahead that has none or several; NULL where there is none."""
    ways, walked = cut_lineage(single), 1
    total = ways.count()
    while walked <= total:
        ahead = ways.select("dlnr", F.col("artnr").alias("to"), F.col("to").alias("further"), F.col("steps").alias("more"))
        moved = ways.join(ahead, ["dlnr", "to"], "left")
        ways = cut_lineage(moved.select(
            *NUMBER, F.coalesce("further", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("moved"),
        ))
        walked *= 2
        if _is_empty(ways.filter("moved")):
            break
    # Who still meets such a number after more steps than there are goes in a circle.
    circling = ways.select("dlnr", F.col("artnr").alias("to"), F.lit(True).alias("circling"))
    return ways.join(circling, ["dlnr", "to"], "left").select(*NUMBER, F.when(F.col("circling").isNull(), F.col("to")).alias("to"), "steps")


def current_numbers(replacements: DataFrame) -> DataFrame:
    """For every replaced ``(dlnr, artnr)`` the current number reached over the
    fewest replacements (of several the first by code point) and their count.

    ``replacements`` has the columns dlnr, artnr and ersatznr; repeated rows count
    once, and rows with a NULL are left out. A number is current if its supplier
    does not replace it. Both results are NULL where only circles are reached."""
    rows = cut_lineage(replacements.select(*NUMBER, "ersatznr").dropna().distinct())
    replaced = rows.select(*NUMBER).distinct()
    steps = rows.filter("ersatznr != artnr")
    one = steps.groupBy(*NUMBER).agg(F.count("*").alias("n"), F.min("ersatznr").alias("to")).filter("n = 1")
    ways = cut_lineage(_shorten(one.select(*NUMBER, "to", F.lit(1).cast("bigint").alias("steps"))))

    # Steps of the numbers with several replacements, each led on to its next fork or end.
    ahead = ways.select("dlnr", F.col("artnr").alias("ersatznr"), F.col("to").alias("further"), F.col("steps").alias("more"))
    forks = steps.join(ways, NUMBER, "left_anti").join(ahead, ["dlnr", "ersatznr"], "left").select(
        *NUMBER, F.when(F.col("more").isNull(), F.col("ersatznr")).otherwise(F.col("further")).alias("to"),
        (F.coalesce("more", F.lit(0)) + 1).alias("steps"),
    )
    legs = cut_lineage(forks.unionByName(ways).filter("to IS NOT NULL"))
    nearest = F.min(F.struct("steps", F.col("to").alias("number"))).alias("nearest")
    ends = legs.join(replaced.withColumnRenamed("artnr", "to"), ["dlnr", "to"], "left_anti")
    best = cut_lineage(ends.groupBy(*NUMBER).agg(nearest))
    between = legs.join(replaced.withColumnRenamed("artnr", "to"), ["dlnr", "to"], "left_semi")
    while True:
        known = best.select("dlnr", F.col("artnr").alias("to"), F.col("nearest").alias("rest"))
        through = between.join(known, ["dlnr", "to"]).select(
            *NUMBER, F.struct((F.col("steps") + F.col("rest.steps")).alias("steps"), F.col("rest.number").alias("number")).alias("nearest")
        )
        better = cut_lineage(best.unionByName(through).groupBy(*NUMBER).agg(F.min("nearest").alias("nearest")))
        settled = _is_empty(better.join(best, [*NUMBER, "nearest"], "left_anti"))
        best = better
        if settled:
            break
    return replaced.join(best, NUMBER, "left").select(
        *NUMBER, F.col("nearest.number").alias("current_number"), F.col("nearest.steps").cast("int").alias("steps")
    )
