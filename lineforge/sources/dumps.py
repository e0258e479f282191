"""Restore tables from a plain-text database dump, without a database.

In such a dump the rows of a table stand between a line ``COPY schema.table (columns)
FROM stdin;`` and a line ``\\.``. No row can look like that last line, as backslashes
inside values are doubled; a row may well look like a statement. The dump is read as
numbered lines, so after the scan all work is spread, also for a compressed file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineforge.config import cut_lineage
from lineforge.plans.sizing import broadcast_if_small
from lineforge.sources.inputs import spread
from lineforge.sources.lines import read_flat_files

_HEADER = r'^COPY (?:"?([^" .\t]+)"?\.)?"?([^" .\t]+)"? \(([^)\t]*)\) FROM stdin;$'
_END = "\\."
# Escapes inside values and what they stand for, besides the doubled backslash.
_ESCAPES = {"\\b": "\b", "\\f": "\f", "\\n": "\n", "\\r": "\r", "\\t": "\t", "\\v": "\v"}


def _value(written: Column) -> Column:
    """A value as it was before it was written; ``\\N`` is NULL. The text is cut at
    doubled backslashes first, so that one of them never begins another escape."""
    def read(part: Column) -> Column:
        for escape, char in _ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(char))
        return part

    whole = F.array_join(F.transform(F.split(written, r"\\\\", -1), read), "\\")
    return F.when(written != "\\N", F.when(written.contains("\\"), whole).otherwise(written))


def _sections(lines: DataFrame) -> DataFrame:
    """One row per table of the dump: the lines around its rows, and what its header says."""
    ends = lines.filter(F.col("line") == _END).groupBy("path").agg(F.array_sort(F.collect_list("line_no")).alias("ends"))
    headers = cut_lineage(lines.filter(F.col("line").rlike(_HEADER)).join(ends, "path", "left").select(
        "path", "line_no", "line", F.get(F.filter("ends", lambda end: end > F.col("line_no")), 0).alias("last")
    ))
    unfinished = headers.filter("last IS NULL").select("path", "line").take(1)
    if unfinished:
        raise ValueError(f"{unfinished[0].path} ends within the rows of: {unfinished[0].line}")
    # Only the first header before an end is one; the others are rows that look like it.
    first = headers.groupBy("path", "last").agg(F.min("line_no").alias("first"), F.min_by("line", "line_no").alias("header"))
    columns = F.transform(F.split(F.regexp_extract("header", _HEADER, 3), ", *"), lambda c: F.btrim(c, F.lit('"')))
    return first.select(
        "path", "first", "last", F.regexp_extract("header", _HEADER, 1).alias("schema_name"), F.regexp_extract("header", _HEADER, 2).alias("table_name"),
        columns.alias("columns"),
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all tables of a dump: schema_name, table_name, and fields, a map
    from column name to the value as text. Statements outside of ``COPY`` restore
    nothing. A row with more or fewer values than columns fails the job, and so does
    a dump that is cut off within a table."""
    lines = read_flat_files(spark, [path], encoding="UTF-8")
    rows = spread(lines).join(broadcast_if_small(_sections(lines)), "path").filter("line_no > first AND line_no < last")
    values = F.transform(F.split("line", "\t", -1), _value)
    return rows.select("schema_name", "table_name", F.map_from_arrays("columns", values).alias("fields"))


def restore_dump(spark: SparkSession, path: str, types: Mapping[str, StructType], folder: str) -> dict[str, DataFrame]:
    """Write the tables of a dump named in ``types`` as Parquet below ``folder``, with
    these columns and types, and return them by name. A value that does not fit its
    type fails the job. Where several schemas hold a table, all its rows come together."""
    rows = read_dump(spark, path)
    for table, columns in types.items():
        typed = [F.col("fields")[c.name].cast(c.dataType).alias(c.name) for c in columns]
        rows.filter(F.col("table_name") == table).select(*typed).write.mode("errorifexists").parquet(f"{folder}/{table}")
    return {table: spark.read.parquet(f"{folder}/{table}") for table in types}
