"""Parsing table by table, and which rows of a load have to be compared by key."""

from pyspark.sql import functions as F
from lineforge.sources.inputs import Inputs


def test_parsed_by_table_as_in_one_pass(spark, small):
    parsers = Inputs(spark, small).parsers
    # Made-up lines: digits, padding, whitespace other than spaces, blank and of every length in use.
    texts = ["".join(part)[:n] for n in (20, 42, 48, 61, 71, 102, 140) for part in (["0417 7  "] * 20, ["  9\t\xa0ü "] * 20, ["x"] + [" "] * 139, [" "] * 140)]
    made = [(i, t, text) for t in parsers.parsers for i, text in enumerate(texts)]
    exact = [(1000 + i, t, ("12 4" * 80)[: spec["min_len"]]) for i, ((t, _), spec) in enumerate(parsers.specs().items())]
    lines = spark.createDataFrame(made + exact, "line_no long, table_name string, line string").withColumn("file_id", F.lit(1).cast("bigint"))

    def rows(df):
        return {(r.table_name, r.line_no): (r.accepted, r.reject_reason, r.fields) for r in df.collect()}

    found = rows(parsers.parse_by_table(lines))
    assert found == rows(parsers.classify(lines))
    assert {t for (t, _), r in found.items() if r[0]} == set(parsers.parsers)
