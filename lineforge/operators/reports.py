"""Reports over deliveries and loaded tables.

All of them are aggregations. Where a group could be huge (one supplier may
deliver a third of all lines, one text may repeat everywhere) they aggregate
in stages, so each stage combines map-side before its shuffle and no group
is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions import text


def duplicate_records(lines: DataFrame) -> DataFrame:
    """Per (supplier, table): lines, distinct texts, repeats within a file
    and texts found in two or more files.

    Equal texts are brought together first: most texts occur once, so counting them
    where they are read would only fill each task's memory."""
    together = lines.select("supplier", "table_name", "line", "file_id").repartition("supplier", "table_name", "line")
    per_file = together.groupBy("supplier", "table_name", "line", "file_id").agg(F.count("*").alias("n"))
    per_text = per_file.groupBy("supplier", "table_name", "line").agg(
        F.sum("n").alias("n"), F.count("*").alias("files")
    )
    return per_text.groupBy("supplier", "table_name").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("*").alias("distinct_lines"),
        (F.sum("n") - F.sum("files")).cast("bigint").alias("repeats_in_file"),
        F.count_if(F.col("files") >= 2).alias("texts_in_several_files"),
    )


def reference_key(refnr) -> F.Column:
    """Search form of a reference number: normalised, lower-cased."""
    return F.lower(text.normalize_part_number(refnr))


def cross_supplier_references(refs: DataFrame) -> DataFrame:
    """Reference numbers cited by two or more suppliers."""
    keyed = refs.select(reference_key("refnr").alias("ref"), text.trim_blanks("dlnr").alias("supplier")).filter(
        F.col("ref") != ""
    )
    # One row per (ref, supplier) first: a hot reference costs one row per
    # supplier, not one per citation, in the final shuffle.
    pairs = keyed.groupBy("ref", "supplier").agg(F.count("*").alias("n"))
    return (
        pairs.groupBy("ref")
        .agg(
            F.count("supplier").alias("suppliers"),
            F.sum("n").cast("bigint").alias("rows"),
            F.array_sort(F.collect_list("supplier")).alias("supplier_list"),
        )
        .filter(F.col("suppliers") >= 2)
    )


def interchange_parts(refs: DataFrame, supplier_id: str) -> DataFrame:
    """Articles of other suppliers citing the same normalised reference as
    the given supplier's articles. Both sides are reduced to distinct
    (ref, article) first, so the join emits each result pair once."""
    keyed = refs.select(
        reference_key("refnr").alias("ref"), text.trim_blanks("dlnr").alias("supplier"), "artnr"
    ).filter(F.col("ref") != "")
    sid = supplier_id.strip(" ")
    mine = keyed.filter(F.col("supplier") == sid).select("ref", "artnr").distinct()
    others = (
        keyed.filter(F.col("supplier") != sid)
        .select("ref", F.col("supplier").alias("other_dlnr"), F.col("artnr").alias("other_artnr"))
        .distinct()
    )
    return mine.join(others, "ref").select("ref", "artnr", "other_dlnr", "other_artnr")


def compare_copies(lines: DataFrame) -> DataFrame:
    """Per (id, table): distinct texts only in the archive copy, only in the
    folder copy, and in both. ``lines`` carries ``id``, ``table_name``,
    ``line`` and ``is_archive``."""
    per_text = lines.groupBy("id", "table_name", "line").agg(
        F.max(F.col("is_archive").cast("int")).alias("a"), F.max((~F.col("is_archive")).cast("int")).alias("f")
    )
    return per_text.groupBy("id", "table_name").agg(
        F.count_if((F.col("a") == 1) & (F.col("f") == 0)).alias("only_archive"),
        F.count_if((F.col("a") == 0) & (F.col("f") == 1)).alias("only_folder"),
        F.count_if((F.col("a") == 1) & (F.col("f") == 1)).alias("in_both"),
    )


def approx_distinct_references(refs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per supplier, an estimate of distinct normalised reference numbers
    (HyperLogLog++, relative error ``rsd``) and the exact row count."""
    ref = text.normalize_part_number("refnr")
    return refs.groupBy(text.trim_blanks("dlnr").alias("dlnr")).agg(
        F.approx_count_distinct(F.when(ref != "", ref), rsd).cast("double").alias("approx_distinct"),
        F.count("*").alias("rows"),
    )


def record_length_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per table, approximate p50, p99 and p99.9 of the line length."""
    q = F.percentile_approx(F.length("line"), [0.5, 0.99, 0.999], accuracy)
    return lines.groupBy("table_name").agg(F.count("*").alias("lines"), q.alias("q")).select(
        "table_name",
        "lines",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p99"),
        F.col("q")[2].cast("double").alias("p999"),
    )
