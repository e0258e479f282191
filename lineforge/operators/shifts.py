"""Where a record layout has shifted.

A supplier whose records have become longer has put a field in or made one wider.
Which one shows in the characters: up to the new ones, every position holds what it
holds in records of today's layout, and behind them everything has moved on. For
each place where a column starts, or where the record ends, the two parts are
compared with today's records, position by position; the place that explains the
lines best is where the layout has to be mended.

Lines are reduced to counts of characters per position before anything is shuffled,
so what is compared grows with the number of suppliers, not of lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.config import cut_lineage
from lineforge.operators.layouts import FixedLayout
from lineforge.operators.records import ParserSet
from lineforge.plans.sizing import broadcast_if_small

SUPPLIER_COLUMN = "dlnr"


def fixed_layouts(parsers: ParserSet, record_lengths: Mapping[str, int]) -> dict[str, FixedLayout]:
    """The fixed layout that reads records of the expected length, per table that has one."""
    return {
        table: variant.layout
        for table, parser in parsers.parsers.items()
        for variant in reversed(parser.variants)
        if isinstance(variant.layout, FixedLayout) and variant.layout.min_len == record_lengths.get(table)
    }


def _character_counts(lines: DataFrame, *by: str) -> DataFrame:
    """How often each character stands at each position (from 0) of the lines."""
    length = F.length("line")
    placed = lines.filter(length > 0).select(*by, "line", length.alias("length"), F.explode(F.sequence(F.lit(0), length - 1)).alias("at"))
    return placed.groupBy(*by, "length", "at", F.substring("line", F.col("at") + 1, F.lit(1)).alias("char")).agg(F.count("*").alias("n"))


def _layout_rows(lines: DataFrame, layouts: Mapping[str, FixedLayout]) -> DataFrame:
    """Per table: expected length, places where a shift can begin with the column that
    starts there, and where the supplier's number stands."""
    rows = []
    for table, layout in sorted(layouts.items()):
        starts = {s.start: s.name for s in layout.slices}
        own = next((s for s in layout.slices if s.name == SUPPLIER_COLUMN), None)
        cuts = [*sorted(starts.items()), (layout.min_len, None)]
        rows.append((table, layout.min_len, cuts, own.start if own else None, own.length if own else None))
    return lines.sparkSession.createDataFrame(
        rows, "table_name string, expected int, cuts array<struct<position:int,column_name:string>>, own_start int, own_length int"
    )


def _known_shares(known: DataFrame, spec: DataFrame) -> DataFrame:
    """The share of each character at each place of records of today's layout."""
    expected = known.join(F.broadcast(spec), "table_name").filter(F.length("line") == F.col("expected"))
    at_place = Window.partitionBy("table_name", "at")
    counted = _character_counts(expected, "table_name")
    return counted.select("table_name", F.col("at").alias("place"), "char", (F.col("n") / F.sum("n").over(at_place)).alias("known_share"))


def find_layout_shifts(lines: DataFrame, known: DataFrame, layouts: Mapping[str, FixedLayout]) -> DataFrame:
    """The shift of every supplier's records of every table in ``layouts``.

    ``lines`` holds id (the supplier), table_name and line, and is what is in
    question. ``known`` holds table_name and line; its lines of the expected length
    show today's layout. Empty lines and lines without an id are left out. Returns
    per id and table:

    * lines: how many there are;
    * shift: by how many characters their most frequent length differs from the
      expected one (the nearest one where several are as frequent);
    * position: where the new characters start, from 0, and column_name: the column
      that starts there today, NULL at the record's end. Both are NULL unless
      records have become longer.

    The supplier number is expected to be the id where that fits the column, as other
    suppliers' records cannot show it."""
    spec = _layout_rows(lines, layouts)
    asked = lines.filter(F.col("table_name").isin(list(layouts)) & F.col("id").isNotNull())
    counted = cut_lineage(_character_counts(asked, "id", "table_name"))

    by = F.col("length") - F.col("expected")
    lengths = counted.filter("at = 0").groupBy("id", "table_name", "length").agg(F.sum("n").alias("n")).join(F.broadcast(spec), "table_name")
    usual = F.max_by(F.struct(by.alias("shift"), "n"), F.struct("n", -F.abs(by), by))
    groups = lengths.groupBy("id", "table_name").agg(F.sum("n").alias("lines"), usual.alias("usual"))

    moved = groups.filter("usual.shift > 0").select("id", "table_name", "usual.shift", F.col("usual.n").alias("of")).join(F.broadcast(spec), "table_name")
    found = counted.join(moved, ["id", "table_name"]).filter(F.col("length") == F.col("expected") + F.col("shift"))
    # Each character may stand where it always stood, or have moved on.
    places = F.array(
        F.struct(F.col("at").alias("place"), F.lit(False).alias("behind")),
        F.struct((F.col("at") - F.col("shift")).alias("place"), F.lit(True).alias("behind")),
    )
    placed = found.withColumn("share", F.col("n") / F.col("of")).select(
        "id", "table_name", "expected", "cuts", "own_start", "own_length", "char", "share", F.inline(places)
    ).filter("place >= 0 AND place < expected")
    in_number = (F.length("id") == F.col("own_length")) & F.col("place").between(F.col("own_start"), F.col("own_start") + F.col("own_length") - 1)
    own = (F.substring("id", F.col("place") - F.col("own_start") + 1, F.lit(1)) == F.col("char")).cast("double")
    usual_share = F.when(in_number, own).otherwise(F.coalesce("known_share", F.lit(0.0)))
    alike = placed.join(broadcast_if_small(_known_shares(known, spec)), ["table_name", "place", "char"], "left").withColumn(
        "alike", F.least("share", usual_share)
    )
    explained = (
        alike.select("id", "table_name", "place", "behind", "alike", F.inline("cuts"))
        .filter(F.col("behind") == (F.col("place") >= F.col("position")))
        .groupBy("id", "table_name", "position", "column_name")
        .agg(F.round(F.sum("alike"), 9).alias("alike"))
    )
    best = explained.groupBy("id", "table_name").agg(F.max_by(F.struct("position", "column_name"), F.struct("alike", -F.col("position"))).alias("best"))
    return groups.join(best, ["id", "table_name"], "left").select(
        "id", "table_name", "lines", F.col("usual.shift").alias("shift"), "best.position", "best.column_name"
    )
