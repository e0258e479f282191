"""The delivery inventory: which files exist, which table each feeds, which
deliveries may load and in which order.

A listing row describes one file of a delivery: ``file_id, root, delivery,
kind ('folder' or 'archive'), member (path inside the delivery),
size_bytes, modified_at``. Listings are small next to the lines they
describe, so everything here is cheap; the line-level work happens in
:mod:`lineforge.sources.lines` and :mod:`lineforge.operators.records`.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.config import LANDING, Landing
from lineforge.functions.text import supplier_of
from lineforge.sources.storage import entries, files_below

# A data file is named NNN.SSSS: three digits of the table, four of the sequence.
DATA_FILE_NAME = r"^[0-9]{3}\.[0-9]{4}$"
# Delivery ids may only hold ASCII letters, digits, '_', '.' and '-'.
SAFE_ID = r"^[A-Za-z0-9_.-]+$"


def file_name(member: Column | str = "member") -> Column:
    """Last '/'-separated segment of a member path."""
    m = F.col(member) if isinstance(member, str) else member
    return F.element_at(F.split(m, "/"), -1)


def data_files(listing: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """One row per distinct data file of the listing (repeated listing rows
    count once), with its table, file name, supplier id and format."""
    name = file_name("member")
    return (
        listing.dropDuplicates(["file_id"])
        .withColumn("file_name", name)
        .filter(F.col("file_name").rlike(DATA_FILE_NAME))
        .withColumn("table_name", F.concat(F.lit("t"), F.substring("file_name", 1, 3)))
        .withColumn("supplier", supplier_of("delivery"))
        .withColumn("delimited", F.col("root") == F.lit(landing.delimited_root))
    )


def discover_files(listing: DataFrame, landing: Landing = LANDING) -> DataFrame:
    return data_files(listing, landing).select("file_id", "root", "delivery", "member", "table_name")


def known_tables(table_columns: DataFrame) -> DataFrame:
    return table_columns.select("table_name").distinct()


def route_known_tables(files: DataFrame, table_columns: DataFrame, strict: bool = False) -> DataFrame:
    """Label each data file 'load' when the catalogue knows its table, else
    'skipped'. In strict mode an unknown table is an error before loading."""
    known = known_tables(table_columns).withColumn("known", F.lit(True))
    routed = (
        files.join(F.broadcast(known), "table_name", "left")
        .select(
            "file_id",
            "table_name",
            F.when(F.col("known"), F.lit("load")).otherwise(F.lit("skipped")).alias("route"),
        )
    )
    if strict:
        unknown = [r.table_name for r in routed.filter("route = 'skipped'").select("table_name").distinct().collect()]
        if unknown:
            raise ValueError(f"unknown tables in delivery: {sorted(unknown)}")
    return routed


def nothing_to_load(files: DataFrame, table_columns: DataFrame) -> bool:
    """True when no file routes to a known table."""
    return route_known_tables(files, table_columns).filter("route = 'load'").limit(1).count() == 0


def inventory_summary(files: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Per root and overall ('*'): distinct tables, data files, files of
    unknown tables and the sorted unknown table names."""
    known = known_tables(table_columns).withColumn("known", F.lit(True))
    tagged = files.join(F.broadcast(known), "table_name", "left").withColumn(
        "unknown", F.col("known").isNull()
    )
    aggs = [
        F.countDistinct("table_name").alias("tables"),
        F.count("*").alias("files"),
        F.count_if("unknown").alias("skipped_files"),
        F.array_sort(F.collect_set(F.when(F.col("unknown"), F.col("table_name")))).alias("skipped_tables"),
    ]
    per_root = tagged.groupBy("root").agg(*aggs)
    overall = tagged.agg(*aggs).select(F.lit("*").alias("root"), "*")
    return per_root.unionByName(overall)


def exclusion_reason(delivery: Column | str = "delivery") -> Column:
    """Why a delivery must not load: 'logistics', 'bad_name' or 'hidden',
    checked in that order; NULL when it may load."""
    d = F.col(delivery) if isinstance(delivery, str) else delivery
    ident = supplier_of(d)
    return (
        F.when(F.lower(d).contains("_logistics"), F.lit("logistics"))
        .when(~F.coalesce(ident.rlike(SAFE_ID), F.lit(False)), F.lit("bad_name"))
        .when(d.startswith("."), F.lit("hidden"))
    )


def exclude_deliveries(listing: DataFrame, landing: Landing = LANDING) -> DataFrame:
    reason = exclusion_reason("delivery")
    return (
        listing.filter(F.col("root") == landing.batch_root)
        .select("root", "delivery")
        .distinct()
        .select(
            "root",
            "delivery",
            supplier_of("delivery").alias("id"),
            reason.isNotNull().alias("excluded"),
            reason.alias("reason"),
        )
    )


def delivery_plan(listing: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """The batch root's loadable deliveries, one per supplier id: the archive
    when an id is delivered both as archive and as folder. ``position`` ranks
    ids as text (code-point order)."""
    entries = (
        listing.filter(F.col("root") == landing.batch_root)
        .select("delivery", "kind")
        .distinct()
        .filter(exclusion_reason("delivery").isNull())
        .withColumn("id", supplier_of("delivery"))
    )
    kept = entries.groupBy("id").agg(
        F.min_by(F.struct("kind", "delivery"), F.when(F.col("kind") == "archive", 0).otherwise(1)).alias("e")
    )
    return kept.select(
        "id",
        F.col("e.kind").alias("kind"),
        F.col("e.delivery").alias("delivery"),
        F.row_number().over(Window.orderBy("id")).cast("int").alias("position"),
    )


def sync_dry_run(listing: DataFrame, landing: Landing = LANDING, limit: int | None = None) -> DataFrame:
    """Archive names a sync would load, after exclusions, in name order."""
    names = (
        listing.filter((F.col("root") == landing.batch_root) & F.col("delivery").endswith(".7z"))
        .select("delivery")
        .distinct()
        .filter(~F.col("delivery").startswith(".") & exclusion_reason("delivery").isNull())
    )
    ranked = names.select("delivery", F.row_number().over(Window.orderBy("delivery")).cast("int").alias("position"))
    return ranked.filter(F.col("position") <= limit) if limit is not None else ranked


def root_rank(landing: Landing = LANDING) -> Column:
    """Position of a file's root in the load order; unknown roots go last."""
    pos = F.array_position(F.array(*[F.lit(r) for r in landing.root_order]), F.col("root"))
    return F.when(pos == 0, F.lit(len(landing.root_order) + 1)).otherwise(pos)


def file_load_order(landing: Landing = LANDING) -> list[Column]:
    return [F.col("file_name"), root_rank(landing), F.col("member"), F.col("file_id")]


def union_table_files(files: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """Each supplier's files per table from all roots, duplicates kept, in
    load order: file name, then root, then member, then file id."""
    w = Window.partitionBy("supplier", "table_name").orderBy(*file_load_order(landing))
    return files.select(
        "supplier",
        "table_name",
        "file_id",
        "root",
        "member",
        F.row_number().over(w).cast("int").alias("file_order"),
    )


def planned_files(plan: DataFrame, files: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """Data files of each plan entry (the kept archive or folder per id)."""
    entries = plan.select("id", "position", "delivery")
    return files.filter(F.col("root") == landing.batch_root).join(F.broadcast(entries), "delivery")


def supplier_table_coverage(plan: DataFrame, files: DataFrame, lines: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """Per planned supplier and table: data files, all their lines (blank
    ones included) and bytes."""
    pf = planned_files(plan, files, landing)
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    return (
        pf.join(line_counts, "file_id", "left")
        .groupBy("id", "table_name")
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


ROOT_SCHEMA = "delivery string, kind string, data_files bigint"


def scan_delivery_root(spark: SparkSession, root: str) -> DataFrame:
    """What lies directly in a delivery root in storage: ``(delivery, kind, data_files)``,
    also empty folders and names with a dot or an underscore. Folders are counted
    from a few threads, as each is a request to the storage."""
    def count(entry: tuple[str, bool]) -> tuple[str, str, int | None]:
        name, is_folder = entry
        if not is_folder:
            return name, "archive", None
        return name, "folder", sum(re.match(DATA_FILE_NAME, file) is not None for file in files_below(spark, f"{root.rstrip('/')}/{name}"))

    with ThreadPoolExecutor(max_workers=16) as pool:
        return spark.createDataFrame(list(pool.map(count, entries(spark, root))), ROOT_SCHEMA)


def list_delivery_root(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of a delivery root, why it is skipped, and its position in the plan
    if it is not. Entries without a reason are those of :func:`delivery_plan`."""
    found = scan_delivery_root(spark, root).select("delivery", "kind", supplier_of("delivery").alias("id"), exclusion_reason("delivery").alias("excluded"), "data_files")
    packed = found.filter("kind = 'archive' AND excluded IS NULL").select("id", F.lit("archive_exists").alias("packed")).distinct()
    reason = F.coalesce("excluded", F.when(F.col("kind") == "folder", F.col("packed")))
    judged = found.join(packed, "id", "left").withColumn("skip_reason", reason)
    position = F.when(F.col("skip_reason").isNull(), F.row_number().over(Window.partitionBy(F.col("skip_reason").isNull()).orderBy("id")))
    return judged.select("delivery", "kind", "id", "skip_reason", position.cast("int").alias("position"), "data_files")
