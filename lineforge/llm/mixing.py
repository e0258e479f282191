"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash. A source gives each document as many whole
times as its budget allows, and once more those whose hash lies below a
threshold. The threshold comes from a histogram: tokens are summed by source and
leading hash bits, the bucket in which the budget ends is found, and only that
bucket is summed again by its next bits. Budgets nest: what a smaller budget takes,
a larger one takes too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineforge.llm.storage import stored

LEVEL_BITS = 10
LEVELS = 4
MOST_TIMES = 3


def word_count(text: str) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_times: float = MOST_TIMES) -> DataFrame:
    """``sizes`` holds source and source_size, a row per source. Adds target.

    Sources by name, null last, weigh ``weights`` in turn and share the total of
    all sizes. A target stops at ``most_times`` the source's size; the excess
    goes to the others by weight. With one common factor f a target is the
    smaller of f x weight and the source's most, so f follows from the sources
    in the order in which they reach their most. The windows hold a row per source."""
    spread = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighed = sizes.withColumn("weight", F.element_at(spread, (place - 1) % len(weights) + 1)).withColumn(
        "most", F.col("source_size") * float(most_times)
    )
    by_reach = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    factor = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The first source that stays below its most fixes the factor for all after it.
    tried = weighed.withColumn("factor", factor).withColumn("below", F.col("factor") * F.col("weight") <= F.col("most"))
    common = F.min(F.when(F.col("below"), F.struct(F.col("most") / F.col("weight"), F.col("factor").alias("factor")))).over(everyone)
    return tried.select("source", "source_size", F.least(common["factor"] * F.col("weight"), F.col("most")).alias("target"))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source of ``budgets`` (source, part: the tokens of the extra copy),
    the number of leading hash steps to take: documents with a draw below
    ``threshold`` belong to the extra copy."""
    found = budgets.select("source", "part", F.lit(0).cast("long").alias("threshold"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        rest = F.shiftright("draw", shift + LEVEL_BITS)
        own = found.select(F.col("source").alias("of"), "part", "threshold")
        sums = (
            sized.join(own, sized["source"].eqNullSafe(own["of"]) & (rest == own["threshold"]))
            .groupBy("of", "part", F.shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size").alias("tokens"))
        )
        upto = F.sum("tokens").over(Window.partitionBy("of").orderBy("bucket"))
        ends = sums.withColumn("upto", upto).filter(F.col("upto") > F.col("part"))
        ends = ends.groupBy("of").agg(F.min(F.struct("bucket", (F.col("part") - F.col("upto") + F.col("tokens")).alias("part"), "tokens")).alias("end"))
        last = level == LEVELS
        # The last bucket is taken whole if that comes nearer to the budget.
        step = F.when(F.lit(last) & (F.col("end.part") * 2 > F.col("end.tokens")), 1).otherwise(0)
        found = stored(
            found.join(ends, found["source"].eqNullSafe(ends["of"]), "left").select(
                "source",
                F.coalesce("end.part", F.lit(0.0)).alias("part"),
                # No end: the budget covers all that is left.
                F.coalesce(F.col("end.bucket") + step, F.shiftleft(F.col("threshold") + 1, LEVEL_BITS) - F.lit(0 if last else 1)).alias("threshold"),
            ),
            "mix",
        )
    return found.select("source", "threshold")


def mixture(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_times: int = MOST_TIMES) -> tuple[DataFrame, DataFrame]:
    """``docs`` holds doc_id, source and text. Returns two tables: the sized
    documents (doc_id, source, size, draw) and, per source, source_size, target,
    times and threshold. A document is taken ``times`` times, and once more if
    its draw is below the threshold.

    A missing text has size 0. Rows that repeat a doc_id are drawn together. Rows
    without a source form a source of their own, after the others."""
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size"), draw("doc_id").alias("draw")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_times).withColumn(
        "times", F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0)).cast("int")
    )
    part = F.greatest(F.lit(0.0), F.col("target") - F.col("times") * F.col("source_size"))
    targets = stored(targets.withColumn("part", part), "targets")
    limits = _thresholds(sized, targets).withColumnRenamed("source", "of")
    plan = targets.join(limits, targets["source"].eqNullSafe(limits["of"])).withColumn("threshold", F.when(F.col("part") > 0, F.col("threshold")).otherwise(0))
    return sized, stored(plan.select("source", "source_size", "target", "times", "threshold"), "plan")


def draw(doc_id: str) -> Column:
    """A document's fixed place in the order in which its source is taken."""
    bits = LEVEL_BITS * LEVELS
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id).cast("long"), F.lit("mix")), 64 - bits)


def taken_times(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``sized`` (source, draw and more) with the plan's columns and
    ``taken_times``."""
    own = plan.withColumnRenamed("source", "of")
    extra = (F.col("draw") < F.col("threshold")).cast("int")
    return sized.join(own, sized["source"].eqNullSafe(own["of"])).withColumn("taken_times", F.col("times") + extra).drop("of", "times", "threshold")
