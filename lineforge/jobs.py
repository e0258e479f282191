"""Ready-made jobs over a folder of catalogue inputs.

Every function takes a ``SparkSession`` and the folder holding the input
tables (``record_lines``, ``delivery_files``, ``table_columns``,
``layout_fields``, the stored tables and the job ledger) and returns a
DataFrame. They are thin: the work lives in the operator modules, and these
functions only choose inputs and parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.config import cut_lineage, new_run_dir
from lineforge.functions import text
from lineforge.operators import articles, changes, delimited, groups, matching, ordering, replacements, reports, validate
from lineforge.operators import layouts as L
from lineforge.operators.records import TableParser, Variant, builtin_parser, compare_parsers, mapped_parsers
from lineforge.plans import landing, ledger, loads, maintenance
from lineforge.sources import archives, inventory
from lineforge.sources import lines as lines_mod
from lineforge.sources.inputs import Inputs, spread
from lineforge.streaming import streams

KEYS = ("file_id", "line_no")
# The supplier the catalogue's examples focus on.
FOCUS_SUPPLIER = "0417"


# --- inventory -------------------------------------------------------------


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files (named NNN.SSSS) of every root and delivery, each routed to its table tNNN."""
    return inventory.discover_files(Inputs(spark, folder).listing)


def route_known_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each data file labelled 'load' when the catalogue knows its table, else 'skipped'."""
    src = Inputs(spark, folder)
    return inventory.route_known_tables(src.files, src.table("table_columns"))


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per root and overall: table groups, data files, and files and names of unknown tables."""
    src = Inputs(spark, folder)
    return inventory.inventory_summary(src.files, src.table("table_columns"))


def exclude_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-root deliveries that must not load (logistics, unsafe names, hidden entries), with the reason."""
    return inventory.exclude_deliveries(Inputs(spark, folder).listing)


def delivery_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The batch root's loadable deliveries, one per supplier id (archive preferred), ranked by id as text."""
    return inventory.delivery_plan(Inputs(spark, folder).listing)


def union_table_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier's files per table from all roots, duplicates kept, numbered in load order."""
    return inventory.union_table_files(Inputs(spark, folder).files)


def supplier_table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per planned supplier and table: files, lines and bytes, to size a batch."""
    src = Inputs(spark, folder)
    return inventory.supplier_table_coverage(inventory.delivery_plan(src.listing), src.files, src.record_lines)


def normalize_supplier_id(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery names as the supplier number rows carry: zero-padded text, and the integer when numeric."""
    names = Inputs(spark, folder).listing.select("delivery").distinct()
    ident = text.supplier_of("delivery")
    return names.select("delivery", text.supplier_id_text(ident).alias("dlnr_text"), text.supplier_id_int(ident).alias("dlnr_int"))


# --- lines -----------------------------------------------------------------


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every data file with its file, table and delivery, text unchanged."""
    src = Inputs(spark, folder)
    return lines_mod.scan_lines(src.record_lines, src.files)


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of data files; blank and whitespace-only lines are neither records nor rejects."""
    src = Inputs(spark, folder)
    return lines_mod.drop_blank_lines(src.lines).select("file_id", "line_no", "line")


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of the data files inside archives. An archive that cannot be
    read is one row with readable false, so the others can still be looked at."""
    lines = archives.unpack_archives(spread(Inputs(spark, folder).table("archive_blobs")), "name", report_unreadable=True)
    return lines.filter("NOT readable OR line_no IS NOT NULL").select(
        "archive_id", text.supplier_of("name").alias("delivery"), "readable", "member",
        F.concat(F.lit("t"), F.substring(inventory.file_name("member"), 1, 3)).alias("table_name"), "line_no", "line",
    )


def read_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of delivery files that arrive as bytes: stored as text files
    and read back, large ones in several splits."""
    files = Inputs(spark, folder).table("record_bytes").withColumn("file_name", inventory.file_name("path"))
    files = files.filter(F.col("file_name").rlike(inventory.DATA_FILE_NAME))
    lines = lines_mod.read_stored_files(files.select("file_id", "content"), f"{new_run_dir(spark, 'landing')}/files")
    tables = files.select("file_id", F.concat(F.lit("t"), F.substring("file_name", 1, 3)).alias("table_name"))
    return lines.join(tables, "file_id").select("file_id", "line_no", "table_name", "line")


# --- fixed-width scans -----------------------------------------------------


def _parse(src: Inputs, table: str, parser: TableParser) -> DataFrame:
    return parser.parse(lines_mod.drop_blank_lines(src.fixed_lines(table)))


def scan_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Criteria records (t210) sliced by absolute positions with a minimum length; longer lines are accepted."""
    return _parse(Inputs(spark, folder), "t210", builtin_parser("t210", L.CRITERIA_LAYOUT)).select(
        *KEYS, *L.CRITERIA_LAYOUT.names
    )


def scan_schema_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Generic-article records (t211) sliced by widths derived from the column types; exact length only."""
    src = Inputs(spark, folder)
    layout = L.widths_layout(src.catalog, "t211")
    return _parse(src, "t211", builtin_parser("t211", layout)).select(*KEYS, *layout.names)


def scan_position_map(spark: SparkSession, folder: str) -> DataFrame:
    """The position map resolved into usable slices and a minimum line length per table."""
    return L.scan_position_map(Inputs(spark, folder).table("layout_fields"))


def scan_fitted_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle-type records (t120) sliced by a layout fitted from types and the record length."""
    src = Inputs(spark, folder)
    layout = L.fitted_layout(src.table("layout_fields"), "t120")
    return _parse(src, "t120", builtin_parser("t120", layout)).select(*KEYS, *layout.names)


def scan_t030_variable(spark: SparkSession, folder: str) -> DataFrame:
    """Description records read with the variable supplier layout: fixed prefix, free text, final flag."""
    p = TableParser("t030", (Variant(L.DESCRIPTION_SUPPLIER),))
    return _parse(Inputs(spark, folder), "t030", p).select(*KEYS, *L.DESCRIPTION_SUPPLIER.names)


def scan_t030_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Description records of exactly 102 characters read with the standard layout."""
    p = builtin_parser("t030", L.DESCRIPTION_STANDARD)
    return _parse(Inputs(spark, folder), "t030", p).select(*KEYS, *L.DESCRIPTION_STANDARD.names)


def scan_mixed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Description records, each line read by the layout its length selects."""
    p = TableParser("t030", (Variant(L.DESCRIPTION_STANDARD, lambda c: F.length(c) == 102), Variant(L.DESCRIPTION_SUPPLIER)))
    lines = lines_mod.drop_blank_lines(Inputs(spark, folder).fixed_lines("t030"))
    line = F.col("line")
    vals = p.values(line)
    return lines.filter(p.accepts(line)).select(
        *KEYS,
        p.layout_name(line).alias("layout"),
        *[vals[c].alias(c) for c in ("reserviert", "dlnr", "sa", "beznr", "sprachnr", "bez", "lflag")],
    )


def _builtin_scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    p = builtin_parser(table, L.BUILTIN_LAYOUTS[table])
    return _parse(Inputs(spark, folder), table, p)


def scan_t203(spark: SparkSession, folder: str) -> DataFrame:
    """Reference-number records of 71 characters, with the refnr alias and the trimmed composite key."""
    return _builtin_scan(spark, folder, "t203").select(
        *KEYS, *L.BUILTIN_LAYOUTS["t203"].names, "refnr", "artnr_dlnr_khernr_refnr_sort"
    )


def scan_t204(spark: SparkSession, folder: str) -> DataFrame:
    """Replacement-number records of 61 characters, with the ersatznr alias and the raw 48-character key."""
    return _builtin_scan(spark, folder, "t204").select(
        *KEYS, *L.BUILTIN_LAYOUTS["t204"].names, "ersatznr", "ersatznr_artnr_dlnr"
    )


def scan_t209(spark: SparkSession, folder: str) -> DataFrame:
    """EAN records of 48 characters with the raw 42-character key."""
    return _builtin_scan(spark, folder, "t209").select(*KEYS, *L.BUILTIN_LAYOUTS["t209"].names, "artnr_dlnr_lkz_eannr")


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Articles in the target table's column order; columns the line does
    not carry are NULL and search vectors are left out."""
    src = Inputs(spark, folder)
    layout = L.widths_layout(src.catalog, "t200")
    parsed = _parse(src, "t200", builtin_parser("t200", layout))
    cols = [F.col(c) if c in layout.names else F.lit(None).cast("string").alias(c) for c in src.catalog.column_names("t200")]
    return parsed.select(*KEYS, *cols)


def _key_scan(spark: SparkSession, folder: str, table: str, layout: L.FixedLayout) -> DataFrame:
    key = L.COMPOSITE_KEYS[table].column
    return _parse(Inputs(spark, folder), table, builtin_parser(table, layout)).select(*KEYS, key)


def key_t210(spark: SparkSession, folder: str) -> DataFrame:
    """The criteria records' key: raw article and supplier plus the first three characters of the criterion."""
    return _key_scan(spark, folder, "t210", L.CRITERIA_LAYOUT)


def key_t211(spark: SparkSession, folder: str) -> DataFrame:
    """The generic-article records' raw 31-character key."""
    src = Inputs(spark, folder)
    return _key_scan(spark, folder, "t211", L.widths_layout(src.catalog, "t211"))


def key_t232(spark: SparkSession, folder: str) -> DataFrame:
    """The image records' raw key, right-padded to 29 characters."""
    src = Inputs(spark, folder)
    return _key_scan(spark, folder, "t232", L.widths_layout(src.catalog, "t232"))


def key_t400(spark: SparkSession, folder: str) -> DataFrame:
    """The linkage records' raw 52-character key from six slices."""
    return _key_scan(spark, folder, "t400", L.LINKAGE_LAYOUT)


def trim_keep_padding(spark: SparkSession, folder: str) -> DataFrame:
    """The EAN records' country code trimmed, an all-blank code kept as it is."""
    lines = Inputs(spark, folder).fixed_lines("t209").filter(F.length("line") == 48)
    raw = F.substring("line", 30, 3)
    return lines.select(*KEYS, raw.alias("raw_lkz"), text.trim_keep_padding(raw).alias("lkz"))


def force_empty_string(spark: SparkSession, folder: str) -> DataFrame:
    """The country records' country code fully trimmed: a blank code becomes ''."""
    lines = Inputs(spark, folder).fixed_lines("t042").filter(F.length("line") == 20)
    raw = F.substring("line", 8, 3)
    return lines.select(*KEYS, raw.alias("raw_lkz"), text.strip_ws(raw).alias("lkz"))


def alias_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered reference and replacement numbers copied into their alias columns."""
    src = Inputs(spark, folder)
    lines = src.fixed_lines("t203", "t204")
    is203 = F.col("table_name") == "t203"
    raw = F.when(is203, F.substring("line", 36, 22)).otherwise(F.substring("line", 30, 22))
    value = text.trim_keep_padding(raw)
    return lines.filter(F.when(is203, F.length("line") == 71).otherwise(F.length("line") == 61)).select(
        *KEYS,
        "table_name",
        F.when(is203, F.lit("refnr")).otherwise(F.lit("ersatznr")).alias("alias_column"),
        value.alias("raw_value"),
        value.alias("alias_value"),
    )


def delivery_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's header record, checked against the delivery name."""
    src = Inputs(spark, folder)
    parsed = builtin_parser("t001", L.HEADER_LAYOUT).parse(
        src.fixed_lines("t001"), keep=("file_id", "line_no", "delivery")
    )
    return parsed.select(
        *KEYS, "delivery", "dlnr", "release", "datum", "kzvoll", "marke", "format",
        F.coalesce(F.col("dlnr") == text.supplier_of("delivery"), F.lit(False)).alias("matches"),
    )


# --- parsing all tables ----------------------------------------------------


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every fixed-width line of a known table parsed by the layout its table uses, as a map of values."""
    src = Inputs(spark, folder)
    return (
        src.parsers.classify(src.fixed_lines())
        .filter("accepted")
        .select(*KEYS, "table_name", "layout", "fields")
    )


def reject_bad_length(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-width lines set aside for their length, with the reason."""
    src = Inputs(spark, folder)
    return (
        src.parsers.classify(src.fixed_lines())
        .filter(~F.col("accepted"))
        .select(*KEYS, "table_name", F.length("line").alias("line_length"), "reject_reason", "line")
    )


def supplier_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: reference-number records loaded (exactly 71
    characters), rejected, and distinct normalised reference numbers."""
    lines = lines_mod.drop_blank_lines(Inputs(spark, folder).fixed_lines("t203"))
    loaded = F.length("line") == 71
    ref = text.normalize_part_number(text.trim_keep_padding(F.substring("line", 36, 22)))
    return (
        lines.select(
            text.trim_keep_padding(F.substring("line", 23, 4)).alias("supplier"),
            loaded.alias("loaded"),
            F.when(loaded & (ref != ""), ref).alias("ref"),
        )
        .groupBy("supplier")
        .agg(
            F.count_if("loaded").alias("loaded"),
            F.count_if(~F.col("loaded")).alias("rejected"),
            F.countDistinct("ref").alias("distinct_refs"),
        )
    )


def layout_conformance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, line lengths against the expected record length, to spot layout drift."""
    expected = F.create_map(*[x for t, n in sorted(L.RECORD_LENGTHS.items()) for x in (F.lit(t), F.lit(n))])
    lines = lines_mod.drop_blank_lines(Inputs(spark, folder).fixed_lines(*L.RECORD_LENGTHS))
    n = F.length("line")
    exp = F.element_at(expected, F.col("table_name"))
    return (
        lines.select("table_name", exp.alias("expected_length"), n.alias("n"))
        .groupBy("table_name", "expected_length")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("n") == F.col("expected_length")).alias("at_expected"),
            F.count_if(F.col("n") < F.col("expected_length")).alias("shorter"),
            F.count_if(F.col("n") > F.col("expected_length")).alias("longer"),
            F.min("n").alias("min_length"),
            F.max("n").alias("max_length"),
        )
    )


# --- delimited files -------------------------------------------------------


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited lines split on ';' with quoting, kept when the field count matches the table."""
    src = Inputs(spark, folder)
    return delimited.scan_delimited(src.delimited_lines(), src.catalog)


def reject_field_count(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited lines set aside for too few or too many fields."""
    src = Inputs(spark, folder)
    return delimited.reject_field_count(src.delimited_lines(), src.catalog)


def empty_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """Delimited fields with '' turned into NULL, except in force-empty columns."""
    src = Inputs(spark, folder)
    return delimited.empty_as_null(delimited.scan_delimited(src.delimited_lines(), src.catalog), src.catalog)


# --- order -----------------------------------------------------------------


def number_records(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of each file numbered from 1 in file order, rejects included."""
    # The numbering reads its input twice (block counts, then numbers within
    # blocks); materialise the narrow (file, line) pairs once instead of
    # scanning the text twice.
    lines = cut_lineage(lines_mod.drop_blank_lines(Inputs(spark, folder).lines).select("file_id", "line_no"))
    return ordering.number_within(lines, "file_id", "line_no")


def _address_rows(src: Inputs) -> DataFrame:
    return _parse(src, "t040", builtin_parser("t040", L.ADDRESS_LAYOUT))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first address record per (type, supplier) within each file."""
    rows = _address_rows(Inputs(spark, folder))
    kept = ordering.first_per_key(rows, ["file_id", *L.FIRST_PER_KEY["t040"]], "line_no")
    return kept.select(*KEYS, "dlnr", "sa", "adressart", "name", "lflag")


# --- validation and joins ------------------------------------------------------


def _header_parents(src: Inputs) -> DataFrame:
    headers = src.fixed_lines("t001").filter(F.length("line") == 58)
    return headers.select(text.trim_keep_padding(F.substring("line", 1, 4)).alias("value")).distinct()


def cast_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every type, length, NOT NULL, key and foreign-key violation of the reference-number records."""
    src = Inputs(spark, folder)
    # The checks read the parsed rows three times (per-row rules, keys
    # repeated in a file, missing parents): parse once.
    rows = cut_lineage(_builtin_scan(spark, folder, "t203"))
    return validate.violations(rows, src.catalog, "t203", {"dlnr": _header_parents(src)})


def new_rows_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming reference-number records whose key is not yet loaded."""
    src = Inputs(spark, folder)
    incoming = _builtin_scan(spark, folder, "t203")
    key = L.COMPOSITE_KEYS["t203"].column
    stored = src.table("stored_refs").select(key).distinct()
    return incoming.join(stored, key, "left_anti").select(*KEYS, key, "dlnr")


def _country_rows(src: Inputs) -> DataFrame:
    lines = src.fixed_lines("t042").filter(F.length("line") == 20)
    docno = text.strip_ws(F.substring("line", 11, 9))
    return lines.select(
        *KEYS,
        text.trim_keep_padding(F.substring("line", 1, 4)).alias("dlnr"),
        text.trim_keep_padding(F.substring("line", 5, 3)).alias("sa"),
        text.strip_ws(F.substring("line", 8, 3)).alias("lkz"),
        F.when(docno.rlike("^[0-9]+$"), docno.try_cast("int")).alias("docno"),
        text.trim_keep_padding(F.substring("line", 20, 1)).alias("lflag"),
    )


def new_rows_by_content(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming country records equal to no loaded row on all columns, NULL never matching."""
    src = Inputs(spark, folder)
    cols = ["dlnr", "sa", "lkz", "docno", "lflag"]
    stored = src.table("stored_countries").select(*cols).distinct()
    return _country_rows(src).join(stored, cols, "left_anti").select(*KEYS, *cols)


# --- supplier scope --------------------------------------------------------


def _stored(src: Inputs) -> dict[str, DataFrame]:
    return {name: src.table(name) for name in ("stored_articles", "stored_refs", "stored_countries")}


def match_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the focus supplier in each loaded table."""
    return maintenance.match_supplier(_stored(Inputs(spark, folder)), FOCUS_SUPPLIER)


def purge_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded reference numbers after the focus supplier is purged from every table."""
    src = Inputs(spark, folder)
    return maintenance.publish_purge(stored_targets(src), src.catalog, FOCUS_SUPPLIER, new_run_dir(spark, "purge"))["t203"]


def purge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a purge of the focus supplier deletes per table, and the total."""
    return maintenance.purge_summary(_stored(Inputs(spark, folder)), FOCUS_SUPPLIER)


def purge_table_order(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue tables in purge order, children before the parents they reference."""
    src = Inputs(spark, folder)
    depths = maintenance.purge_depths(src.catalog)
    order = sorted((d, t) for t, d in depths.items() if d is not None)
    position = {t: i + 1 for i, (_, t) in enumerate(order)}
    rows = [(t, depths[t], position.get(t), src.catalog.has_column(t, "dlnr")) for t in sorted(depths)]
    return spark.createDataFrame(rows, "table_name string, depth int, purge_position int, has_dlnr boolean")


# --- part numbers ----------------------------------------------------------


def normalize_part_number(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded articles' part numbers normalised for search."""
    return maintenance.normalized_part_numbers(Inputs(spark, folder).table("stored_articles"))


def search_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded articles' lexeme vectors built from their normalised part numbers."""
    arts = Inputs(spark, folder).table("stored_articles")
    return arts.select("artnr", "dlnr", text.search_vector(text.normalize_part_number("artnr")).alias("artnr_raw_vectors"))


def fold_name(spark: SparkSession, folder: str) -> DataFrame:
    """Specification labels folded for name matching."""
    spec = Inputs(spark, folder).table("spec_fields")
    return spec.select("field_id", "label", text.fold_name("label").alias("folded"))


def update_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded articles with artnr_raw recomputed for the focus supplier only."""
    stored = Inputs(spark, folder).table("stored_articles")
    updated = maintenance.update_scoped(stored, FOCUS_SUPPLIER)
    table = maintenance.replace_supplier_rows(stored, updated, FOCUS_SUPPLIER, f"{new_run_dir(spark, 'update')}/articles")
    return table.withColumn("changed", F.coalesce("changed", F.lit(False)))


def enrich_part_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded reference numbers with normalised numbers and search vectors for the
    focus supplier only; its articles are updated the same way."""
    src = Inputs(spark, folder)
    run = new_run_dir(spark, "enriched")
    stored = src.table("stored_articles")
    maintenance.replace_supplier_rows(stored, maintenance.enrich_articles(stored, FOCUS_SUPPLIER), FOCUS_SUPPLIER, f"{run}/articles")
    stored = src.table("stored_refs")
    refs = maintenance.replace_supplier_rows(stored, maintenance.enrich_references(stored, FOCUS_SUPPLIER), FOCUS_SUPPLIER, f"{run}/refs")
    return refs.select("artnr_dlnr_khernr_refnr_sort", "dlnr", "refnr", "refnr_raw", "short_name_vectors")


def repair_country_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded country codes with padding spaces trimmed; the table is written anew."""
    countries = Inputs(spark, folder).table("stored_countries")
    maintenance.write_repaired_countries(countries, f"{new_run_dir(spark, 'repair')}/countries")
    return maintenance.repair_country_padding(countries)


def export_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded articles as tab-separated bulk-load text, also written as files."""
    src = Inputs(spark, folder)
    lines = maintenance.copy_text_lines(src.table("stored_articles"), src.catalog.column_names("t200"), keep=("artnr", "dlnr"))
    maintenance.write_copy_text(lines, f"{new_run_dir(spark, 'export')}/articles")
    return lines


def _planned_rows(src: Inputs, *tables: str) -> DataFrame:
    """Accepted rows of the deliveries that a batch would load."""
    planned = inventory.delivery_plan(src.listing).select("delivery")
    lines = src.fixed_lines(*tables).filter(F.col("root") == src.landing.batch_root).join(planned, "delivery", "left_semi")
    return src.parsers.classify(lines).filter("accepted").select("table_name", "fields")


def article_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the planned deliveries say about each article, as one record."""
    return articles.article_catalogue(_planned_rows(Inputs(spark, folder)))


def vehicle_parts(spark: SparkSession, folder: str) -> DataFrame:
    """For every vehicle and generic article, the parts of all suppliers that fit it."""
    return articles.vehicle_parts(_planned_rows(Inputs(spark, folder), "t120", "t400"))


def interchange_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Articles of all suppliers grouped by the reference numbers that connect them."""
    return groups.interchange_groups(Inputs(spark, folder).table("stored_refs"))


def part_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every lexeme of a part or reference number with the articles it leads to.
    The enriched tables are written first and the index is built from them."""
    src = Inputs(spark, folder)
    run = new_run_dir(spark, "enriched")
    maintenance.enrich_articles(src.table("stored_articles")).write.parquet(f"{run}/articles")
    maintenance.enrich_references(src.table("stored_refs")).write.parquet(f"{run}/refs")
    return articles.part_search_index(spark.read.parquet(f"{run}/articles"), spark.read.parquet(f"{run}/refs"))


def refresh_part_index(spark: SparkSession, folder: str) -> DataFrame:
    """What a load of the whole plan changes in the part number index. Only articles
    that the load touched are looked at, and only their changes are written."""
    src = Inputs(spark, folder)
    targets = stored_targets(src)

    def index(rows: dict[str, DataFrame]) -> DataFrame:
        return articles.part_search_index(maintenance.enrich_articles(rows["t200"]), maintenance.enrich_references(rows["t203"]))

    run = new_run_dir(spark, "part-index")
    index(targets).write.parquet(f"{run}/index")
    _, _, _, warehouse = _run_whole_plan(src)
    after = loads.tables_after(spark, targets, warehouse, src.catalog)
    article = ["dlnr", "artnr"]
    touched = cut_lineage(reduce(DataFrame.union, [loads.touched_rows(spark, targets, warehouse, src.catalog, t, article) for t in ("t200", "t203")]).distinct())
    now = index({t: after[t].join(touched, article, "left_semi") for t in ("t200", "t203")})
    stored = spark.read.parquet(f"{run}/index").join(touched, article, "left_semi")
    articles.index_changes(stored, now).write.parquet(f"{run}/changes")
    return spark.read.parquet(f"{run}/changes")


def resolve_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Every replaced article number with the number that is current today."""
    lines = read_delivery_files(spark, folder).filter("table_name = 't204'")
    rows = builtin_parser("t204", L.BUILTIN_LAYOUTS["t204"]).parse(lines)
    return replacements.current_numbers(rows.select(*[text.strip_or_null(c).alias(c) for c in ("dlnr", "artnr", "ersatznr")]))


# --- ledger ----------------------------------------------------------------


def job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's latest state folded from the ledger."""
    return ledger.job_status(Inputs(spark, folder).table("job_events"))


def recent_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty newest jobs with their latest state."""
    return ledger.recent_jobs(Inputs(spark, folder).table("job_events"), limit=50)


def job_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded load error with its job, file and record number."""
    return ledger.job_error_log(Inputs(spark, folder).table("job_events"))


def resume_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers still to load for every unfinished batch, the interrupted one marked."""
    return ledger.resume_points(Inputs(spark, folder).table("job_events"))


def stale_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Planned suppliers whose delivery changed since their last successful load, or never loaded."""
    src = Inputs(spark, folder)
    plan = inventory.delivery_plan(src.listing)
    entries = src.listing.filter((F.col("root") == src.landing.batch_root) & F.col("member").isNotNull()).join(
        F.broadcast(plan.select("id", "delivery")), "delivery"
    )
    newest = entries.groupBy("id").agg(F.max("modified_at").alias("newest_file_at"))
    loaded = ledger.last_loaded(src.table("job_events"))
    return (
        plan.select("id")
        .join(newest, "id", "left")
        .join(loaded, "id", "left")
        .select(
            "id", "newest_file_at", "last_loaded_at",
            (F.col("last_loaded_at").isNull() | (F.col("newest_file_at") > F.col("last_loaded_at"))).alias("stale"),
        )
    )


def sync_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The archives a sync would load, in name order; recorded as a completed
    dry-run job, and no table changes."""
    selected = inventory.sync_dry_run(Inputs(spark, folder).listing)
    names = [r.delivery for r in selected.orderBy("position").collect()]
    book = ledger.Ledger(spark, f"{new_run_dir(spark, 'dry-run')}/_ledger")
    job = book.start("sync", dry_run=True)
    book.record(job, "dry_run", message=f"{len(names)} archives selected", names=names)
    book.finish(job, total_rows=0)
    return selected


# --- reports ---------------------------------------------------------------


def duplicate_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated records per supplier and table, within files and across files and copies."""
    lines = lines_mod.drop_blank_lines(Inputs(spark, folder).fixed_lines())
    return reports.duplicate_records(lines)


def cross_supplier_references(spark: SparkSession, folder: str) -> DataFrame:
    """Reference numbers cited by more than one supplier."""
    return reports.cross_supplier_references(Inputs(spark, folder).table("stored_refs"))


def find_interchange_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Other suppliers' articles citing the same normalised reference numbers as the focus supplier's."""
    return reports.interchange_parts(Inputs(spark, folder).table("stored_refs"), FOCUS_SUPPLIER)


def compare_delivery_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, records that differ between a supplier's archive and folder copies."""
    src = Inputs(spark, folder)
    batch = src.listing.filter(F.col("root") == src.landing.batch_root).select("delivery", "kind").distinct()
    ids = batch.select(text.supplier_of("delivery").alias("id"), (F.col("delivery").endswith(".7z") & (F.col("kind") == "archive")).alias("a"), (F.col("kind") == "folder").alias("f"))
    both = ids.groupBy("id").agg(F.max("a").alias("a"), F.max("f").alias("f")).filter("a and f").select("id")
    lines = lines_mod.drop_blank_lines(src.lines.filter(F.col("root") == src.landing.batch_root))
    copies = lines.withColumn("id", F.col("supplier")).join(F.broadcast(both), "id").filter(
        (F.col("delivery") == F.col("id")) | (F.col("delivery") == F.concat(F.col("id"), F.lit(".7z")))
    )
    return reports.compare_copies(copies.withColumn("is_archive", F.col("delivery").endswith(".7z")))


def foreign_supplier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records whose supplier number differs from the delivery they came in."""
    src = Inputs(spark, folder)
    roots = [src.landing.batch_root] + [r for r in src.landing.root_order if r not in (src.landing.batch_root, src.landing.delimited_root)]
    parsed = src.parsers.classify(
        src.fixed_lines().filter(F.col("root").isin(roots)), keep=("file_id", "line_no", "table_name", "delivery")
    ).filter("accepted")
    row_dlnr = F.col("fields")["dlnr"]
    delivery_dlnr = text.supplier_id_text(text.supplier_of("delivery"))
    return parsed.select(*KEYS, "table_name", "delivery", row_dlnr.alias("row_dlnr"), delivery_dlnr.alias("delivery_dlnr")).filter(
        F.col("row_dlnr").isNull() | (text.trim_blanks("row_dlnr") != F.col("delivery_dlnr"))
    )


def approx_distinct_part_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier, an estimate of distinct normalised reference numbers."""
    return reports.approx_distinct_references(Inputs(spark, folder).table("stored_refs"))


def approx_record_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, approximate median and high percentiles of line length."""
    return reports.record_length_quantiles(lines_mod.drop_blank_lines(Inputs(spark, folder).fixed_lines()))


# --- specification matching ------------------------------------------------


def match_by_folded_name(spark: SparkSession, folder: str) -> DataFrame:
    """Specification fields matched to catalogue columns, with the rule that matched."""
    src = Inputs(spark, folder)
    return matching.match_by_folded_name(src.table("spec_fields"), src.table("table_columns"), src.table("name_aliases"))


def _new_position_map(src: Inputs) -> DataFrame:
    return matching.build_position_map(src.table("spec_fields"), src.table("table_columns"), src.table("name_aliases"))


def build_position_map(spark: SparkSession, folder: str) -> DataFrame:
    """The position map built from the matched specification fields, also written
    as the CSV that drives the fixed-width scans."""
    position_map = _new_position_map(Inputs(spark, folder))
    matching.write_position_map(position_map, f"{new_run_dir(spark, 'position-map')}/map")
    return position_map


def position_map_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Per table of a newly built position map: how many lines it would accept, and
    how many it would read differently from today. The map is read from its CSV."""
    src = Inputs(spark, folder)
    path = f"{new_run_dir(spark, 'position-map')}/map"
    matching.write_position_map(_new_position_map(src).filter("status = 'matched'"), path)
    new = mapped_parsers(matching.read_position_map(spark, path))
    return compare_parsers(src.fixed_lines(*new.parsers), src.parsers, new)


# --- loads -----------------------------------------------------------------

# The stored tables that hold the current contents of three catalogue tables.
STORED_TABLES = {"t200": "stored_articles", "t203": "stored_refs", "t042": "stored_countries"}


def stored_targets(src: Inputs) -> dict[str, DataFrame]:
    return {t: src.table(name) for t, name in STORED_TABLES.items()}


def known_data_files(src: Inputs) -> DataFrame:
    routed = inventory.route_known_tables(src.files, src.table("table_columns")).filter("route = 'load'")
    return src.files.join(routed.select("file_id"), "file_id")


def _run(src: Inputs, plan: loads.LoadPlan, targets: dict, mode: str, kind: str, events: DataFrame | None = None, **options):
    """Load into a new folder. ``events`` is the ledger of a job to continue."""
    warehouse = new_run_dir(src.spark, kind)
    book = ledger.Ledger(src.spark, f"{warehouse}/_ledger")
    if events is not None:
        book.take_over(events)
    rows, purged = loads.execute(
        src.lines, plan, src.parsers, src.catalog, targets, mode, warehouse, ledger=book, kind=kind, on_violation="quarantine", **options
    )
    return rows, purged, warehouse


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Every data file of a known table under the batch root, appended in
    table and file order; violating rows are quarantined."""
    src = Inputs(spark, folder)
    files = known_data_files(src).filter(F.col("root") == src.landing.batch_root)
    rows, _, _ = _run(src, loads.single_step(files), stored_targets(src), "append", "local")
    return loads.per_file(rows, files)


def _delivery_files(src: Inputs, delivery: str) -> DataFrame:
    return known_data_files(src).filter((F.col("root") == src.landing.batch_root) & (F.col("delivery") == delivery))


def _per_table_empty(spark: SparkSession, tables: list[str], cols: list[str]) -> DataFrame:
    return spark.createDataFrame([(t, *[0] * len(cols)) for t in tables], "table_name string, " + ", ".join(f"{c} bigint" for c in cols))


def load_supplier_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Replace one supplier: purge its rows from every table with a supplier
    column, then load its delivery folder. A delivery without data files of
    known tables changes nothing."""
    src = Inputs(spark, folder)
    cols = ["rows_purged", "rows_appended", "rows_rejected", "rows_quarantined"]
    files = _delivery_files(src, FOCUS_SUPPLIER)
    if files.limit(1).count() == 0:
        return _per_table_empty(spark, src.catalog.tables, cols)
    rows, purged, _ = _run(src, loads.single_step(files, FOCUS_SUPPLIER), stored_targets(src), "replace", "folder")
    return loads.per_table(loads.LoadOutcome(rows, purged), src.catalog.tables).select("table_name", *cols)


def load_supplier_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The focus supplier's delivery loaded without purging, adding only new keys; rows per table."""
    src = Inputs(spark, folder)
    files = _delivery_files(src, FOCUS_SUPPLIER)
    rows, purged, _ = _run(src, loads.single_step(files), stored_targets(src), "insert", "folder")
    out = loads.per_table(loads.LoadOutcome(rows, purged), src.catalog.tables)
    return out.select(
        "table_name", F.col("rows_appended").alias("rows_inserted"), "rows_skipped", "rows_rejected", "rows_quarantined"
    )


def load_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Empty every catalogue table, then load all archives a sync selects."""
    src = Inputs(spark, folder)
    names = inventory.sync_dry_run(src.listing).select("delivery")
    files = known_data_files(src).filter((F.col("root") == src.landing.batch_root) & (F.col("kind") == "archive")).join(
        F.broadcast(names), "delivery"
    )
    fetched = {"download": {"archives": [r.delivery for r in names.orderBy("delivery").collect()]}, "extract": {"files": files.count()}}
    rows, purged, _ = _run(src, loads.single_step(files), {}, "refresh", "sync", before=fetched)
    out = loads.per_table(loads.LoadOutcome(rows, purged), src.catalog.tables)
    return out.select("table_name", "rows_appended", "rows_rejected", "rows_quarantined")


def _run_whole_plan(src: Inputs):
    """Load the whole delivery plan; also returns its steps."""
    plan = inventory.delivery_plan(src.listing)
    files = (
        known_data_files(src)
        .filter(F.col("root") == src.landing.batch_root)
        .join(plan.select("delivery", F.col("position").alias("step")), "delivery")
    )
    loaded = files.select("step").distinct()
    steps = plan.join(loaded, plan["position"] == loaded["step"], "left").select(
        "id", "position", F.when(F.col("step").isNotNull(), F.lit("loaded")).otherwise(F.lit("empty")).alias("status"),
        F.col("position").alias("step"),
    )
    # An empty delivery purges nothing, but is done when its turn has come.
    purged_id = F.when(F.col("status") == "loaded", F.col("id"))
    lp = loads.LoadPlan(files, steps.select("step", purged_id.alias("id"), F.col("id").alias("supplier")))
    return steps, *_run(src, lp, stored_targets(src), "replace", "batch")


def load_batch_all_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Load every planned delivery in plan order, each replacing its
    supplier; the result equals loading them one by one."""
    steps, rows, purged, _ = _run_whole_plan(Inputs(spark, folder))
    out = loads.per_step(loads.LoadOutcome(rows, purged), steps)
    return out.select(
        "id", "position", "status",
        *[F.col(f"_{c}").alias(c) for c in ("rows_purged", "rows_appended", "rows_rejected", "rows_quarantined")],
    )


def load_publish_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the tables after the whole plan is loaded, with its key and
    the line it came from, to compare a batch with loading one by one."""
    src = Inputs(spark, folder)
    _, _, _, warehouse = _run_whole_plan(src)
    parts = []
    for t, df in loads.tables_after(spark, stored_targets(src), warehouse, src.catalog).items():
        key = [F.col(c).cast("string") for c in src.catalog.primary_key(t)]
        dlnr = F.col("dlnr") if "dlnr" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(
            F.lit(t).alias("table_name"), dlnr.alias("dlnr"), *KEYS, F.array(*key).cast("array<string>").alias("key_values")
        ))
    return reduce(DataFrame.unionByName, parts)


def finish_interrupted_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the suppliers that the newest unfinished batch still had to load, and carry
    its ledger on. A supplier that is no longer delivered ends the batch there."""
    src = Inputs(spark, folder)
    events = src.table("job_events")
    points = ledger.resume_points(events)
    newest = points.agg(F.max("job_id").alias("job_id"))
    planned = inventory.delivery_plan(src.listing).select("id", "delivery")
    pending = cut_lineage(points.join(newest, "job_id").join(planned, "id", "left"))
    job = pending.agg(F.max("job_id")).first()[0]
    if job is None:
        return spark.createDataFrame([], "job_id bigint, id string, plan_position int, status string, rows_purged bigint, rows_appended bigint, rows_rejected bigint, rows_quarantined bigint")
    emptied_before = ledger.truncated_first(events, job)
    last = pending.filter("delivery IS NULL").agg(F.coalesce(F.min("plan_position"), F.lit(loads.FOREVER)).alias("last")).first().last
    reached = pending.filter(F.col("plan_position") < last)
    files = known_data_files(src).filter(F.col("root") == src.landing.batch_root).join(
        reached.select("delivery", F.col("plan_position").alias("step")), "delivery"
    )
    loaded = files.select("step").distinct().withColumn("loaded", F.lit(True))
    steps = pending.withColumn("step", F.col("plan_position")).join(loaded, "step", "left")
    # Tables emptied at the start hold only what the interrupted supplier left.
    purged_id = F.when(F.col("loaded") & (F.col("interrupted") | F.lit(not emptied_before)), F.col("id"))
    plan = loads.LoadPlan(files, steps.filter(F.col("step") < last).select("step", purged_id.alias("id"), F.col("id").alias("supplier")))
    gone = pending.filter(F.col("plan_position") == last).select("id").collect()
    cut_off = f"supplier {gone[0].id} is no longer delivered" if gone else None
    rows, purged, _ = _run(src, plan, stored_targets(src), "replace", "batch", events=events, job=job, cut_off=cut_off)
    status = (
        F.when(F.col("plan_position") == last, "missing").when(F.col("plan_position") > last, "not_reached")
        .when(F.col("loaded"), "loaded").otherwise("empty")
    )
    out = loads.per_step(loads.LoadOutcome(rows, purged), steps)
    return out.select(
        "job_id", "id", "plan_position", status.alias("status"),
        *[F.col(f"_{c}").alias(c) for c in ("rows_purged", "rows_appended", "rows_rejected", "rows_quarantined")],
    )


def load_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files and archives of a landing folder loaded into empty tables, one job per
    delivery; a file with any row that breaks a rule is rolled back and ends its job."""
    src = Inputs(spark, folder)
    archived = src.table("archive_blobs").select(F.col("name").alias("path"), "content")
    texts = src.table("record_bytes").select("path", "content")
    return landing.load_landing(texts, archived, src.parsers, src.catalog, new_run_dir(spark, "landing"))


def supplier_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, references and country records that the planned deliveries would
    add to the loaded tables, remove from them or change."""
    src = Inputs(spark, folder)
    plan = inventory.delivery_plan(src.listing)
    files = known_data_files(src).filter(F.col("root") == src.landing.batch_root).join(plan.select("id", "delivery"), "delivery")
    lines = src.fixed_lines(*STORED_TABLES).join(files.select("file_id", "id", loads.load_order(src.landing, "id").alias("file")), "file_id")
    parsed = src.parsers.classify(lines, keep=("id", "file", "line_no", "table_name")).filter("accepted")
    own = text.trim_blanks(F.col("fields")["dlnr"]) == F.col("id")
    # Three tables are compared; the lines are parsed once for all of them.
    parsed = cut_lineage(parsed.filter(own).select("id", "file", "line_no", "table_name", "fields"))
    delivered, stored = [], []
    for table, rows in stored_targets(src).items():
        key = src.catalog.primary_key(table)
        carried = src.parsers.parsers[table].names()
        compared = [c for c in rows.columns if c in carried and c not in (*key, "artnr_raw", "refnr_raw")]
        delivered.append(changes.comparable_rows(
            parsed.filter(F.col("table_name") == table), src.catalog, table, compared, lambda c: F.col("fields")[c], F.struct("file", "line_no")
        ))
        loaded = rows.withColumn("id", text.trim_blanks("dlnr")).join(files.select("id").distinct(), "id", "left_semi")
        stored.append(changes.comparable_rows(loaded, src.catalog, table, compared, F.col, F.array(*[F.col(c).cast("string") for c in key])))
    return changes.changed_keys(delivered, stored)


# --- load reports ----------------------------------------------------------


def _batch_root_rows(src: Inputs) -> DataFrame:
    """Accepted rows of fixed-width files under the batch root, with
    repeated address records dropped."""
    files = known_data_files(src).filter((F.col("root") == src.landing.batch_root) & ~F.col("delimited"))
    parsed = src.parsers.classify(src.lines.filter((F.col("root") == src.landing.batch_root) & ~F.col("delimited")))
    acc = parsed.filter("accepted").select("file_id", "line_no", "table_name", "fields")
    t040 = acc.filter(F.col("table_name") == "t040").select(
        "file_id", "line_no", *[F.col("fields")[c].alias(c) for c in L.FIRST_PER_KEY["t040"]]
    )
    dropped = ordering.later_duplicates(t040, ["file_id", *L.FIRST_PER_KEY["t040"]], "line_no").select("file_id", "line_no")
    return files, acc.join(dropped, ["file_id", "line_no"], "left_anti")


def load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows per supplier, table and file, with subtotals and a grand total."""
    src = Inputs(spark, folder)
    files, rows = _batch_root_rows(src)
    per_file = rows.groupBy("file_id").agg(F.count("*").alias("n"))
    base = files.select("supplier", "table_name", "file_id").join(per_file, "file_id", "left").fillna(0, ["n"])
    return base.rollup("supplier", "table_name", "file_id").agg(F.sum("n").cast("bigint").alias("rows_loaded"))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of loaded rows over each table's files in load order."""
    src = Inputs(spark, folder)
    files, rows = _batch_root_rows(src)
    per_file = rows.groupBy("file_id").agg(F.count("*").alias("rows_loaded"))
    ordered = inventory.union_table_files(files).select("file_id", "file_order")
    w = Window.partitionBy("supplier", "table_name").orderBy("file_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        files.select("supplier", "table_name", "file_id")
        .join(ordered, "file_id")
        .join(per_file, "file_id", "left")
        .fillna(0, ["rows_loaded"])
        .select(
            "supplier", "table_name", "file_id", "file_order", F.col("rows_loaded").cast("bigint"),
            F.sum("rows_loaded").over(w).cast("bigint").alias("running_rows"),
        )
    )


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per data file of a known table: rejected lines and dropped repeated
    address records, with the first five of each."""
    src = Inputs(spark, folder)
    files = known_data_files(src)
    fixed = src.parsers.classify(src.lines.filter(~F.col("delimited")))
    rej_fixed = fixed.filter(~F.col("accepted")).select("file_id", "line_no", F.substring("line", 1, 120).alias("sample"))
    rej_delim = delimited.reject_field_count(src.delimited_lines(), src.catalog).select(
        "file_id", "line_no", F.substring("line", 1, 200).alias("sample")
    )
    # Rejects and repeats are few next to the lines: materialise them once
    # for the counts and the samples.
    rejects = cut_lineage(rej_fixed.unionByName(rej_delim))
    t040 = builtin_parser("t040", L.ADDRESS_LAYOUT).parse(
        lines_mod.drop_blank_lines(src.fixed_lines("t040")), keep=("file_id", "line_no", "line")
    )
    dups = cut_lineage(
        ordering.later_duplicates(t040, ["file_id", *L.FIRST_PER_KEY["t040"]], "line_no").select(
            "file_id", "line_no", F.substring("line", 1, 120).alias("sample")
        )
    )

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("file_id").agg(F.count("*").alias(name))

    rs = ordering.first_k(rejects, "file_id", "line_no", F.col("sample"), 5, "reject_samples")
    ds = ordering.first_k(dups, "file_id", "line_no", F.col("sample"), 5, "duplicate_samples")
    empty = F.array().cast("array<string>")
    return (
        files.select("file_id")
        .join(counts(rejects, "rejected"), "file_id", "left")
        .join(counts(dups, "duplicates"), "file_id", "left")
        .join(rs, "file_id", "left")
        .join(ds, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates"),
            F.coalesce("reject_samples", empty).alias("reject_samples"),
            F.coalesce("duplicate_samples", empty).alias("duplicate_samples"),
        )
    )


# --- streams ---------------------------------------------------------------


def stream_delivery_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse lines as they arrive and keep per-supplier, per-table accepted
    and rejected counts; returns the counts once all present input is in."""
    src = Inputs(spark, folder)
    run = new_run_dir(spark, "ingest")
    lines = streams.read_table_stream(spark, folder, "record_lines")
    listing = streams.read_table_stream(spark, folder, "delivery_files")
    q = streams.start_ingest(spark, lines, listing, lambda: streams.read_table_now(spark, folder, "delivery_files"), src.parsers, run, f"{run}/_checkpoint")
    q.awaitTermination()
    return streams.latest_counts(spark, f"{run}/counts")


def stream_job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each job's latest state current as ledger rows arrive; returns
    the state once all present rows are in."""
    run = new_run_dir(spark, "jobs")
    events = streams.read_table_stream(spark, folder, "job_events")
    q = streams.start_job_status(spark, events, f"{run}/state", f"{run}/_checkpoint")
    q.awaitTermination()
    return streams.latest_snapshot(spark, f"{run}/state", ledger.JOB_STATE_SCHEMA).select(*ledger.JOB_STATE_COLUMNS)


# --- reference SQL -----------------------------------------------------------
# DuckDB statements of what some jobs return, over views named after the
# input tables. They re-derive each result from the raw columns, sharing no
# code with the Spark jobs, and serve as independent checks.

_WS = "'" + text.WHITESPACE + "'"
_DATA_FILES = r"""
files AS (
    SELECT file_id, any_value(root) AS root, any_value(delivery) AS delivery, any_value(kind) AS kind,
           any_value(member) AS member, any_value(size_bytes) AS size_bytes
    FROM delivery_files GROUP BY file_id
),
data_files AS (
    SELECT *, regexp_extract(member, '[^/]*$') AS fname,
           't' || substr(regexp_extract(member, '[^/]*$'), 1, 3) AS table_name,
           regexp_replace(delivery, '\.7z$', '') AS supplier
    FROM files
    WHERE regexp_full_match(regexp_extract(member, '[^/]*$'), '[0-9]{3}[.][0-9]{4}')
),
lines AS (
    SELECT r.file_id, r.line_no, r.line, d.table_name, d.root, d.delivery, d.supplier
    FROM record_lines r JOIN data_files d USING (file_id)
)"""


def _keep(expr: str) -> str:
    return f"coalesce(nullif(trim({expr}, {_WS}), ''), {expr})"


DISCOVER_FILES_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, root, delivery, member, table_name FROM data_files
"""

DROP_BLANK_LINES_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, line_no, line FROM lines WHERE trim(line, {_WS}) <> ''
"""

NUMBER_RECORDS_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, line_no, CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS BIGINT) AS record_no
FROM lines WHERE trim(line, {_WS}) <> ''
"""

SUPPLIER_REFERENCE_REPORT_SQL = f"""
WITH {_DATA_FILES},
refs AS (
    SELECT line FROM lines
    WHERE table_name = 't203' AND root <> '/landing/delimited' AND trim(line, {_WS}) <> ''
)
SELECT {_keep("substr(line, 23, 4)")} AS supplier,
       CAST(count(*) FILTER (WHERE length(line) = 71) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE length(line) <> 71) AS BIGINT) AS rejected,
       CAST(count(DISTINCT CASE WHEN length(line) = 71 THEN
           nullif(regexp_replace({_keep("substr(line, 36, 22)")}, '^0+|[^a-zA-Z0-9]+', '', 'g'), '') END) AS BIGINT)
           AS distinct_refs
FROM refs GROUP BY 1
"""

LAYOUT_CONFORMANCE_REPORT_SQL = f"""
WITH {_DATA_FILES},
expected(table_name, expected_length) AS (VALUES {", ".join(f"('{t}', {n})" for t, n in sorted(L.RECORD_LENGTHS.items()))})
SELECT table_name, CAST(expected_length AS INTEGER) AS expected_length,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE length(line) = expected_length) AS BIGINT) AS at_expected,
       CAST(count(*) FILTER (WHERE length(line) < expected_length) AS BIGINT) AS shorter,
       CAST(count(*) FILTER (WHERE length(line) > expected_length) AS BIGINT) AS longer,
       CAST(min(length(line)) AS INTEGER) AS min_length, CAST(max(length(line)) AS INTEGER) AS max_length
FROM lines JOIN expected USING (table_name)
WHERE root <> '/landing/delimited' AND trim(line, {_WS}) <> ''
GROUP BY table_name, expected_length
"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH {_DATA_FILES},
addr AS (
    SELECT file_id, line_no,
           {_keep("substr(line, 1, 4)")} AS dlnr, {_keep("substr(line, 5, 3)")} AS sa,
           {_keep("substr(line, 8, 3)")} AS adressart, {_keep("substr(line, 11, 30)")} AS name,
           {_keep("substr(line, 41, 1)")} AS lflag
    FROM lines
    WHERE table_name = 't040' AND root <> '/landing/delimited' AND trim(line, {_WS}) <> '' AND length(line) >= 41
)
SELECT file_id, line_no, dlnr, sa, adressart, name, lflag FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, adressart, dlnr ORDER BY line_no) AS rn FROM addr
) WHERE rn = 1
"""

KEY_T211_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, line_no, substr(line, 1, 26) || substr(line, 30, 5) AS artnr_dlnr_genartnr
FROM lines WHERE table_name = 't211' AND root <> '/landing/delimited' AND length(line) = 35
"""

NEW_ROWS_BY_KEY_SQL = f"""
WITH {_DATA_FILES},
incoming AS (
    SELECT file_id, line_no,
           {_keep("substr(line, 1, 22)")} || {_keep("substr(line, 23, 4)")} || {_keep("substr(line, 30, 6)")}
           || {_keep("substr(line, 36, 22)")} || {_keep("substr(line, 63, 5)")} AS artnr_dlnr_khernr_refnr_sort,
           {_keep("substr(line, 23, 4)")} AS dlnr
    FROM lines WHERE table_name = 't203' AND root <> '/landing/delimited' AND length(line) = 71
)
SELECT * FROM incoming
WHERE artnr_dlnr_khernr_refnr_sort NOT IN (SELECT artnr_dlnr_khernr_refnr_sort FROM stored_refs)
"""

EXCLUDE_DELIVERIES_SQL = r"""
SELECT root, delivery, id, reason IS NOT NULL AS excluded, reason FROM (
    SELECT root, delivery, regexp_replace(delivery, '\.7z$', '') AS id,
           CASE WHEN contains(lower(delivery), '_logistics') THEN 'logistics'
                WHEN NOT regexp_full_match(regexp_replace(delivery, '\.7z$', ''), '[A-Za-z0-9_.-]+') THEN 'bad_name'
                WHEN starts_with(delivery, '.') THEN 'hidden' END AS reason
    FROM (SELECT DISTINCT root, delivery FROM delivery_files WHERE root = '/landing/dtaf')
)
"""

DELIVERY_PLAN_SQL = r"""
WITH entries AS (
    SELECT DISTINCT delivery, kind, regexp_replace(delivery, '\.7z$', '') AS id FROM delivery_files
    WHERE root = '/landing/dtaf' AND NOT contains(lower(delivery), '_logistics')
      AND regexp_full_match(regexp_replace(delivery, '\.7z$', ''), '[A-Za-z0-9_.-]+')
      AND NOT starts_with(delivery, '.')
),
kept AS (
    SELECT id, arg_min(kind, CASE WHEN kind = 'archive' THEN 0 ELSE 1 END) AS kind,
           arg_min(delivery, CASE WHEN kind = 'archive' THEN 0 ELSE 1 END) AS delivery
    FROM entries GROUP BY id
)
SELECT id, kind, delivery, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position FROM kept
"""

NORMALIZE_PART_NUMBER_SQL = r"""
SELECT artnr, dlnr, regexp_replace(artnr, '^0+|[^a-zA-Z0-9]+', '', 'g') AS normalized FROM stored_articles
"""

MATCH_SUPPLIER_SQL = """
SELECT 'stored_articles' AS table_name, CAST(count(*) FILTER (WHERE trim(dlnr) = '0417') AS BIGINT) AS rows_matched FROM stored_articles
UNION ALL
SELECT 'stored_refs', CAST(count(*) FILTER (WHERE trim(dlnr) = '0417') AS BIGINT) FROM stored_refs
UNION ALL
SELECT 'stored_countries', CAST(count(*) FILTER (WHERE trim(dlnr) = '0417') AS BIGINT) FROM stored_countries
"""

REPAIR_COUNTRY_PADDING_SQL = """
SELECT dlnr, docno, lkz AS old_lkz, trim(lkz, ' ') AS lkz, coalesce(trim(lkz, ' ') <> lkz, false) AS changed
FROM stored_countries
"""

DUPLICATE_RECORDS_REPORT_SQL = f"""
WITH {_DATA_FILES},
l AS (SELECT supplier, table_name, file_id, line FROM lines WHERE root <> '/landing/delimited' AND trim(line, {_WS}) <> ''),
per_text AS (SELECT supplier, table_name, line, count(DISTINCT file_id) AS files FROM l GROUP BY ALL)
SELECT g.supplier, g.table_name, g.lines, g.distinct_lines, g.lines - g.pairs AS repeats_in_file,
       CAST(coalesce(s.several, 0) AS BIGINT) AS texts_in_several_files
FROM (
    SELECT supplier, table_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines,
           CAST(count(DISTINCT (file_id, line)) AS BIGINT) AS pairs
    FROM l GROUP BY ALL
) g LEFT JOIN (
    SELECT supplier, table_name, count(*) FILTER (WHERE files >= 2) AS several FROM per_text GROUP BY ALL
) s USING (supplier, table_name)
"""

UNION_TABLE_FILES_SQL = f"""
WITH {_DATA_FILES}
SELECT supplier, table_name, file_id, root, member,
       CAST(row_number() OVER (PARTITION BY supplier, table_name ORDER BY fname,
           CASE root WHEN '/landing/dtaf' THEN 1 WHEN '/landing/extra' THEN 2 WHEN '/landing/delimited' THEN 3 ELSE 4 END,
           member, file_id) AS INTEGER) AS file_order
FROM data_files
"""

_T203_FIELDS = [
    ("artnr", 1, 22), ("dlnr", 23, 4), ("sa", 27, 3), ("khernr", 30, 6), ("refnr_raw", 36, 22),
    ("referenzinfo", 58, 3), ("exclude", 61, 1), ("additiv", 62, 1), ("sort", 63, 5), ("lkz", 68, 3), ("lflag", 71, 1),
]

CAST_AND_VALIDATE_SQL = f"""
WITH {_DATA_FILES},
parsed AS (
    SELECT file_id, line_no,
           {", ".join(f"{_keep(f'substr(line, {a}, {n})')} AS {c}" for c, a, n in _T203_FIELDS)},
           {_keep("substr(line, 36, 22)")} AS refnr,
           {" || ".join(_keep(f"substr(line, {a}, {n})") for c, a, n in _T203_FIELDS if c in ("artnr", "dlnr", "khernr", "refnr_raw", "sort"))}
               AS artnr_dlnr_khernr_refnr_sort
    FROM lines WHERE table_name = 't203' AND root <> '/landing/delimited' AND length(line) = 71
),
vals AS (
    UNPIVOT parsed ON {", ".join([c for c, _, _ in _T203_FIELDS] + ["refnr", "artnr_dlnr_khernr_refnr_sort"])}
    INTO NAME column_name VALUE value
),
cols AS (SELECT * FROM table_columns WHERE table_name = 't203' AND data_type <> 'tsvector'),
checked AS (
    SELECT v.file_id, v.line_no, v.column_name, v.value, c.data_type, c.char_max_len, c.numeric_precision,
           c.numeric_scale, c.is_nullable, nullif(trim(v.value, {_WS}), '') AS num
    FROM vals v JOIN cols c USING (column_name)
),
per_row AS (
    SELECT file_id, line_no, 'bad_cast' AS rule, column_name, value FROM checked
    WHERE data_type IN ('numeric', 'smallint', 'integer', 'bigint') AND num IS NOT NULL AND NOT (
        regexp_full_match(num, '[+-]?[0-9]+') AND CASE data_type
            WHEN 'numeric' THEN length(regexp_replace(num, '^[+-]?0*', '')) <= coalesce(numeric_precision, 38) - coalesce(numeric_scale, 0)
            WHEN 'smallint' THEN TRY_CAST(num AS HUGEINT) BETWEEN -32768 AND 32767
            WHEN 'integer' THEN TRY_CAST(num AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            ELSE TRY_CAST(num AS BIGINT) IS NOT NULL END)
    UNION ALL
    SELECT file_id, line_no, 'too_long', column_name, value FROM checked
    WHERE data_type NOT IN ('numeric', 'smallint', 'integer', 'bigint') AND length(value) > char_max_len
    UNION ALL
    SELECT file_id, line_no, 'not_null', column_name, NULL FROM checked
    WHERE NOT is_nullable AND (CASE WHEN data_type IN ('numeric', 'smallint', 'integer', 'bigint') THEN num ELSE value END) IS NULL
),
parents AS (
    SELECT DISTINCT {_keep("substr(line, 1, 4)")} AS dlnr FROM lines
    WHERE table_name = 't001' AND root <> '/landing/delimited' AND length(line) = 58
)
SELECT * FROM per_row
UNION ALL
SELECT file_id, line_no, 'duplicate_key', 'artnr_dlnr_khernr_refnr_sort', artnr_dlnr_khernr_refnr_sort FROM (
    SELECT *, min(line_no) OVER (PARTITION BY file_id, artnr_dlnr_khernr_refnr_sort) AS first_line FROM parsed
) WHERE line_no > first_line
UNION ALL
SELECT file_id, line_no, 'missing_parent', 'dlnr', dlnr FROM parsed WHERE dlnr NOT IN (SELECT dlnr FROM parents)
"""

ROUTE_KNOWN_TABLES_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, table_name,
       CASE WHEN table_name IN (SELECT table_name FROM table_columns) THEN 'load' ELSE 'skipped' END AS route
FROM data_files
"""

INVENTORY_SUMMARY_SQL = f"""
WITH {_DATA_FILES},
tagged AS (SELECT *, table_name NOT IN (SELECT table_name FROM table_columns) AS unknown FROM data_files),
per_root AS (
    SELECT root, CAST(count(DISTINCT table_name) AS BIGINT) AS tables, CAST(count(*) AS BIGINT) AS files,
           CAST(count(*) FILTER (WHERE unknown) AS BIGINT) AS skipped_files,
           coalesce(list_sort(list(DISTINCT table_name) FILTER (WHERE unknown)), []) AS skipped_tables
    FROM tagged GROUP BY root
)
SELECT * FROM per_root
UNION ALL
SELECT '*', CAST(count(DISTINCT table_name) AS BIGINT), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE unknown) AS BIGINT),
       coalesce(list_sort(list(DISTINCT table_name) FILTER (WHERE unknown)), [])
FROM tagged
"""

SUPPLIER_TABLE_COVERAGE_SQL = f"""
WITH {_DATA_FILES},
plan AS ({DELIVERY_PLAN_SQL}),
counts AS (SELECT file_id, count(*) AS n FROM record_lines GROUP BY file_id)
SELECT p.id, d.table_name, CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(d.size_bytes), 0) AS BIGINT) AS bytes
FROM data_files d JOIN plan p ON d.delivery = p.delivery AND d.root = '/landing/dtaf'
LEFT JOIN counts c USING (file_id)
GROUP BY p.id, d.table_name
"""

SCAN_T209_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, line_no,
       {_keep("substr(line, 1, 22)")} AS artnr, {_keep("substr(line, 23, 4)")} AS dlnr, {_keep("substr(line, 27, 3)")} AS sa,
       {_keep("substr(line, 30, 3)")} AS lkz, {_keep("substr(line, 33, 1)")} AS exclude,
       {_keep("substr(line, 34, 13)")} AS eannr, {_keep("substr(line, 47, 1)")} AS lflag,
       substr(line, 1, 26) || substr(line, 30, 3) || substr(line, 34, 13) AS artnr_dlnr_lkz_eannr
FROM lines WHERE table_name = 't209' AND root <> '/landing/delimited' AND length(line) = 48
"""

FORCE_EMPTY_STRING_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, line_no, substr(line, 8, 3) AS raw_lkz, trim(substr(line, 8, 3), {_WS}) AS lkz
FROM lines WHERE table_name = 't042' AND root <> '/landing/delimited' AND length(line) = 20
"""

KEY_T232_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, line_no, rpad(substr(line, 1, 26) || substr(line, 30, 2), 29, ' ') AS artnr_dlnr_sortnr
FROM lines WHERE table_name = 't232' AND root <> '/landing/delimited' AND length(line) = 47
"""

KEY_T400_SQL = f"""
WITH {_DATA_FILES}
SELECT file_id, line_no, substr(line, 1, 26) || substr(line, 30, 26) AS artnr_dlnr_genartnr_vknzielart_vknzielnr_lfdnr
FROM lines WHERE table_name = 't400' AND root <> '/landing/delimited' AND trim(line, {_WS}) <> '' AND length(line) >= 56
"""

SYNC_DRY_RUN_SQL = r"""
SELECT delivery, CAST(row_number() OVER (ORDER BY delivery) AS INTEGER) AS position FROM (
    SELECT DISTINCT delivery FROM delivery_files
    WHERE root = '/landing/dtaf' AND ends_with(delivery, '.7z') AND NOT starts_with(delivery, '.')
      AND NOT contains(lower(delivery), '_logistics')
      AND regexp_full_match(regexp_replace(delivery, '\.7z$', ''), '[A-Za-z0-9_.-]+')
)
"""

CROSS_SUPPLIER_REFERENCES_SQL = r"""
WITH keyed AS (
    SELECT lower(regexp_replace(refnr, '^0+|[^a-zA-Z0-9]+', '', 'g')) AS ref, trim(dlnr) AS supplier FROM stored_refs
)
SELECT ref, CAST(count(DISTINCT supplier) AS BIGINT) AS suppliers, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list(DISTINCT supplier) FILTER (WHERE supplier IS NOT NULL)) AS supplier_list
FROM keyed WHERE ref <> '' GROUP BY ref HAVING count(DISTINCT supplier) >= 2
"""

REFERENCE_SQL = {
    "route_known_tables": ROUTE_KNOWN_TABLES_SQL,
    "inventory_summary": INVENTORY_SUMMARY_SQL,
    "supplier_table_coverage": SUPPLIER_TABLE_COVERAGE_SQL,
    "scan_t209": SCAN_T209_SQL,
    "force_empty_string": FORCE_EMPTY_STRING_SQL,
    "key_t232": KEY_T232_SQL,
    "key_t400": KEY_T400_SQL,
    "sync_dry_run": SYNC_DRY_RUN_SQL,
    "cross_supplier_references": CROSS_SUPPLIER_REFERENCES_SQL,
    "cast_and_validate": CAST_AND_VALIDATE_SQL,
    "discover_files": DISCOVER_FILES_SQL,
    "drop_blank_lines": DROP_BLANK_LINES_SQL,
    "number_records": NUMBER_RECORDS_SQL,
    "supplier_reference_report": SUPPLIER_REFERENCE_REPORT_SQL,
    "layout_conformance_report": LAYOUT_CONFORMANCE_REPORT_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "key_t211": KEY_T211_SQL,
    "new_rows_by_key": NEW_ROWS_BY_KEY_SQL,
    "exclude_deliveries": EXCLUDE_DELIVERIES_SQL,
    "delivery_plan": DELIVERY_PLAN_SQL,
    "normalize_part_number": NORMALIZE_PART_NUMBER_SQL,
    "match_supplier": MATCH_SUPPLIER_SQL,
    "repair_country_padding": REPAIR_COUNTRY_PADDING_SQL,
    "duplicate_records_report": DUPLICATE_RECORDS_REPORT_SQL,
    "union_table_files": UNION_TABLE_FILES_SQL,
}


# --- pre-load diagnostics --------------------------------------------------


def reject_reasons_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per supplier, table and reason (length rules for
    fixed-width files, field count for delimited ones), to see which
    suppliers' deliveries break which layouts."""
    src = Inputs(spark, folder)
    fixed = src.parsers.classify(src.fixed_lines(), keep=("file_id", "line_no", "table_name", "supplier")).filter(
        ~F.col("accepted")
    ).select("supplier", "table_name", "reject_reason")
    delim = delimited.with_fields(src.delimited_lines(), src.catalog).filter(
        F.col("field_count") != F.col("expected_count")
    ).select("supplier", "table_name", F.lit("field_count").alias("reject_reason"))
    return (
        fixed.unionByName(delim)
        .groupBy("supplier", "table_name", "reject_reason")
        .agg(F.count("*").alias("lines"))
    )


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, primary keys carried by more than one accepted fixed-width
    line across all deliveries, and the lines carrying them: what a plain
    append of everything would quarantine for an existing key."""
    src = Inputs(spark, folder)
    parsed = src.parsers.classify(src.fixed_lines()).filter("accepted")
    # One pass: each line's key is picked by its table.
    key = None
    for t in src.catalog.tables:
        pk = src.catalog.primary_key(t)
        if pk:
            k = F.array(*[F.col("fields")[c] for c in pk])
            key = F.when(F.col("table_name") == t, k) if key is None else key.when(F.col("table_name") == t, k)
    keys = parsed.select("table_name", key.alias("key")).filter(F.col("key").isNotNull())
    per_key = keys.filter(~F.exists("key", lambda x: x.isNull())).groupBy("table_name", "key").agg(F.count("*").alias("n"))
    return per_key.filter(F.col("n") > 1).groupBy("table_name").agg(
        F.count("*").alias("repeated_keys"), F.sum("n").cast("bigint").alias("lines")
    )
