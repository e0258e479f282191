"""Work on loaded tables: selecting and purging a supplier, recomputing
derived columns for one supplier, repairing padding, and exporting bulk-load
text.

Every operation here is a DataFrame transformation;
:func:`replace_supplier_rows` publishes a change by writing only the rows of
the supplier it touches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineforge.functions import text
from lineforge.operators.layouts import Catalog


class SupplierIdError(ValueError):
    """The id cannot be compared with a table's supplier column."""


def supplier_filter(df: DataFrame, supplier_id: str, column: str = "dlnr"):
    """Predicate selecting one supplier's rows, chosen by the column type:
    trimmed text equality for text, integer equality for integers (the id
    normalised first; a non-numeric id is refused)."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return text.matches_supplier(column, supplier_id)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        ident = supplier_id.strip()
        if not ident.isdigit() or not ident.isascii():
            raise SupplierIdError(f"supplier id {supplier_id!r} is not numeric but {column} is {dtype.simpleString()}")
        return F.coalesce(F.col(column) == F.lit(int(ident)), F.lit(False))
    return F.coalesce(F.trim(F.col(column).cast("string")) == F.lit(supplier_id.strip(" ")), F.lit(False))


def check_supplier_id(tables: Mapping[str, DataFrame], supplier_id: str, column: str = "dlnr") -> None:
    """Refuse an id that some table cannot compare, before anything changes."""
    for df in tables.values():
        if column in df.columns:
            supplier_filter(df, supplier_id, column)


def match_supplier(tables: Mapping[str, DataFrame], supplier_id: str) -> DataFrame:
    """Rows matching the supplier per table (one row per table)."""
    check_supplier_id(tables, supplier_id)
    parts = [
        df.agg(F.count_if(supplier_filter(df, supplier_id)).alias("rows_matched")).select(
            F.lit(name).alias("table_name"), "rows_matched"
        )
        for name, df in tables.items()
        if "dlnr" in df.columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def purge_supplier(tables: Mapping[str, DataFrame], supplier_id: str) -> dict[str, DataFrame]:
    """Every table without the supplier's rows. Rows with a NULL supplier and
    tables without a supplier column are kept whole."""
    check_supplier_id(tables, supplier_id)
    return {
        name: (df.filter(~supplier_filter(df, supplier_id)) if "dlnr" in df.columns else df) for name, df in tables.items()
    }


def publish_purge(tables: Mapping[str, DataFrame], catalog: Catalog, supplier_id: str, folder: str) -> dict[str, DataFrame]:
    """Purge a supplier from catalogue tables by recording it in the new ``folder``,
    children before the parents they cite. No table is rewritten: whoever reads one
    leaves out the recorded supplier. Returns the tables as they are then."""
    remaining = purge_supplier(tables, supplier_id)
    depths = purge_depths(catalog)
    order = sorted((t for t in tables if catalog.has_column(t, "dlnr")), key=lambda t: (depths[t], t))
    rows = [(i, t, supplier_id.strip(" ")) for i, t in enumerate(order, start=1)]
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame(rows, "position int, table_name string, _id string").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_purged")
    return remaining


def purge_summary(tables: Mapping[str, DataFrame], supplier_id: str) -> DataFrame:
    """Rows deleted per table that loses any, and a 'total' row with the
    sum and the number of tables touched."""
    per_table = match_supplier(tables, supplier_id).filter(F.col("rows_matched") > 0).select(
        "table_name", F.col("rows_matched").alias("rows_deleted"), F.lit(None).cast("int").alias("tables_touched")
    )
    total = per_table.agg(
        F.coalesce(F.sum("rows_deleted"), F.lit(0)).cast("bigint").alias("rows_deleted"),
        F.count("*").cast("int").alias("tables_touched"),
    ).select(F.lit("total").alias("table_name"), "rows_deleted", "tables_touched")
    return per_table.unionByName(total)


def purge_depths(catalog: Catalog) -> dict[str, int | None]:
    """Foreign-key depth of each table: 0 when no table references it, else
    one more than the deepest table referencing it; NULL on a cycle. Purging
    by ascending depth removes children before their parents."""
    referrers: dict[str, set[str]] = {t: set() for t in catalog.tables}
    for t, cols in catalog.columns.items():
        for c in cols:
            if c.ref_table and c.ref_table != t:
                referrers.setdefault(c.ref_table, set()).add(t)
    depth: dict[str, int | None] = {}
    # Settle tables whose referrers are all settled, until nothing changes;
    # whatever is left lies on, or behind, a reference cycle.
    changed = True
    while changed:
        changed = False
        for t, refs in referrers.items():
            if t not in depth and all(r in depth for r in refs):
                depth[t] = 1 + max(depth[r] for r in refs) if refs else 0
                changed = True
    return {t: depth.get(t) for t in referrers}


def normalized_part_numbers(articles: DataFrame) -> DataFrame:
    return articles.select("artnr", "dlnr", text.normalize_part_number("artnr").alias("normalized"))


def update_scoped(articles: DataFrame, supplier_id: str) -> DataFrame:
    """Recompute artnr_raw for the supplier's rows only; every other row
    keeps every value. ``changed`` marks rows whose artnr_raw changed."""
    sel = supplier_filter(articles, supplier_id)
    new = F.when(sel, text.normalize_part_number("artnr")).otherwise(F.col("artnr_raw"))
    return articles.select(
        "artnr", "dlnr", "sa", "beznr", "lflag",
        new.alias("artnr_raw"),
        (sel & ~new.eqNullSafe(F.col("artnr_raw"))).alias("changed"),
    )


def _enriched(df: DataFrame, supplier_id: str | None, number: str, raw: str, vectors: str) -> DataFrame:
    sel = F.lit(True) if supplier_id is None else supplier_filter(df, supplier_id)
    value = F.when(sel, text.normalize_part_number(number)).otherwise(F.col(raw))
    return df.withColumn(raw, value).withColumn(
        vectors, F.when(sel, text.search_vector(F.col(raw))).otherwise(F.lit(None).cast(text.SEARCH_VECTOR_TYPE))
    )


def enrich_references(refs: DataFrame, supplier_id: str | None = None) -> DataFrame:
    """refnr_raw from refnr, and the search vector of the new value, for one
    supplier or for all; other rows keep refnr_raw and get no vector. The stored
    key is not recomputed."""
    return _enriched(refs, supplier_id, "refnr", "refnr_raw", "short_name_vectors")


def enrich_articles(articles: DataFrame, supplier_id: str | None = None) -> DataFrame:
    """artnr_raw from artnr and its search vector, as in :func:`enrich_references`."""
    return _enriched(articles, supplier_id, "artnr", "artnr_raw", "artnr_raw_vectors")


def repair_country_padding(countries: DataFrame) -> DataFrame:
    """Trim plain spaces from stored country codes; other whitespace stays."""
    new = F.when(F.col("lkz").isNotNull(), text.trim_blanks("lkz"))
    return countries.select(
        "dlnr", "docno", F.col("lkz").alias("old_lkz"), new.alias("lkz"),
        F.coalesce(new != F.col("lkz"), F.lit(False)).alias("changed"),
    )


def write_repaired_countries(countries: DataFrame, folder: str) -> DataFrame:
    """Write the table with repaired country codes to the new ``folder``."""
    countries.withColumn("lkz", text.trim_blanks("lkz")).write.mode("errorifexists").parquet(folder)
    return countries.sparkSession.read.schema(countries.schema).parquet(folder)


def copy_text_lines(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as tab-separated bulk-load text (``line``), NULL and '' as \\N."""
    return df.select(*keep, F.concat_ws("\t", *[text.copy_text_value(c) for c in columns]).alias("line"))


def write_copy_text(lines: DataFrame, path: str) -> None:
    """UTF-8 text files, one LF-terminated line per row."""
    lines.select("line").write.mode("errorifexists").option("lineSep", "\n").text(path)


def replace_supplier_rows(current: DataFrame, changed: DataFrame, supplier_id: str, folder: str) -> DataFrame:
    """Write only the supplier's rows of ``changed`` to the new ``folder``, and
    return the table with them: all other rows are read from where they are. A
    column that only ``changed`` has is NULL in these."""
    changed.filter(supplier_filter(changed, supplier_id)).write.mode("errorifexists").parquet(folder)
    others = current.filter(~supplier_filter(current, supplier_id))
    written = current.sparkSession.read.schema(changed.schema).parquet(folder)
    return written.unionByName(others, allowMissingColumns=True)
