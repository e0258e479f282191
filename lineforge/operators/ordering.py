"""Order-dependent operators: numbering records, keeping the first record
per key, and the first few rows per group.

None of them sorts a whole file in one task. A file may hold a third of all
lines, so line numbers are cut into blocks of bounded size: each block is
numbered on its own, and a small table of per-block counts gives every block
its offset. Keeping the first row per key is a plain aggregation, combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineforge.plans.sizing import broadcast_if_small

# Lines per numbering block: bounds the rows one task sorts for one group.
BLOCK_LINES = 1 << 20


def _block(order: str, block_lines: int) -> Column:
    return F.floor((F.col(order) - F.lit(1)) / F.lit(block_lines)).cast("bigint")


def number_within(
    df: DataFrame, group: str, order: str, out: str = "record_no", block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Number rows 1, 2, 3 ... within each ``group`` by ascending ``order``
    (unique within the group), without sorting a group in one task."""
    blocked = df.withColumn("_block", _block(order, block_lines))
    counts = blocked.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(group, "_block", (F.sum("_n").over(w) - F.col("_n")).alias("_before"))
    inner = Window.partitionBy(group, "_block").orderBy(order)
    numbered = blocked.withColumn("_rn", F.row_number().over(inner))
    return (
        numbered.join(broadcast_if_small(offsets), [group, "_block"])
        .withColumn(out, (F.col("_before") + F.col("_rn")).cast("bigint"))
        .drop("_block", "_rn", "_before")
    )


def first_per_key(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """The row with the lowest ``order`` per ``group``; every other column
    comes from that row. Aggregated map-side first, so a hot key costs one
    row per task before the shuffle."""
    rest = [c for c in df.columns if c not in group]
    firsts = df.groupBy(*group).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_first"))
    return firsts.select(*group, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def later_duplicates(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Rows whose key already occurred on a lower ``order`` in the group."""
    firsts = df.groupBy(*group).agg(F.min(order).alias("_first"))
    return df.join(firsts, group).filter(F.col(order) > F.col("_first")).drop("_first")


def first_k(
    df: DataFrame, group: str, order: str, value: Column, k: int, out: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Per group, the ``k`` values with the lowest ``order``, ascending.

    The k smallest are first picked within bounded blocks, then among the
    at most k per block, so no group is gathered whole."""
    blocked = df.select(group, order, value.alias("_value"), _block(order, block_lines).alias("_block"))
    w1 = Window.partitionBy(group, "_block").orderBy(order)
    per_block = blocked.withColumn("_rk", F.row_number().over(w1)).filter(F.col("_rk") <= k)
    w2 = Window.partitionBy(group).orderBy(order)
    top = per_block.withColumn("_rk", F.row_number().over(w2)).filter(F.col("_rk") <= k)
    return top.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(order, "_value"))), lambda s: s["_value"]).alias(out)
    )
