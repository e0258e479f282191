"""Loading a landing folder as it stands in storage: text files in delivery folders,
and archives.

Every delivery is one job, in plan order. A file is loaded whole or not at all: one
row that breaks its table's rules rolls the file back and ends its job, while the files
before it stay. Whether a file is valid depends on what earlier files left in the
tables, so a loader could go file by file. Here all files are checked at once against
the files assumed to be loaded, and again as long as that assumption changes. A file
depends on earlier files only, so what comes out is what going file by file gives, and
every pass settles at least one more delivery.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.config import LANDING, Landing, cut_lineage
from lineforge.operators.layouts import FIRST_PER_KEY, Catalog
from lineforge.operators.ordering import later_duplicates
from lineforge.operators.records import ParserSet
from lineforge.plans.ledger import LEDGER_SCHEMA
from lineforge.plans.loads import FOREVER, check_specs, cited_parents, own_key, publish, row_violations
from lineforge.sources.archives import unpack_archives
from lineforge.sources.inputs import spread
from lineforge.sources.inventory import DATA_FILE_NAME, delivery_plan, file_name
from lineforge.sources.lines import read_stored_files


def list_landing_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Text files and archives below a storage folder, as ``(path, content)`` with
    the path below that folder. Archives lie in the folder itself."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    # The source leaves out empty files, but lists them.
    listed = spark.createDataFrame([(unquote(f),) for f in found.inputFiles()], "uri string")
    names = found.select(F.regexp_replace("path", "^([a-z0-9]+:)/+", "$1/").alias("at"), "content")
    files = listed.withColumn("at", F.regexp_replace("uri", "^([a-z0-9]+:)/+", "$1/")).join(names, "at", "left")
    # Found paths come with a scheme, which the given one may lack.
    top = "/" + path.split(":", 1)[-1].strip("/") + "/"
    below = F.substr("at", F.locate(top, "at") + F.lit(len(top)))
    files = files.select(below.alias("path"), F.coalesce("content", F.lit(b"")).alias("content"))
    in_folder = F.col("path").contains("/")
    return files.filter(in_folder), files.filter(~in_folder & F.col("path").endswith(".7z"))


def plan_landing(texts: DataFrame, archives: DataFrame, landing: Landing = LANDING) -> DataFrame:
    """The deliveries to load, by the rules of every batch: see ``delivery_plan``."""
    folders = texts.select(F.substring_index("path", "/", 1).alias("delivery"), F.lit("folder").alias("kind"))
    packed = archives.select(F.col("path").alias("delivery"), F.lit("archive").alias("kind"))
    return delivery_plan(folders.unionByName(packed).distinct().withColumn("root", F.lit(landing.batch_root)), landing)


def read_landing(texts: DataFrame, archives: DataFrame, plan: DataFrame, catalog: Catalog, work_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Files of known tables, numbered in load order as ``file_id``; their lines; and
    the deliveries whose archive cannot be read."""
    spark = plan.sparkSession
    member = F.expr("substring(path, length(delivery) + 2)")
    folders = texts.withColumn("delivery", F.substring_index("path", "/", 1)).join(plan.filter("kind = 'folder'"), "delivery")
    folders = folders.select("id", "position", member.alias("member"), "content")
    packed = spread(archives.withColumnRenamed("path", "delivery").join(plan.filter("kind = 'archive'"), "delivery"))
    unpacked = unpack_archives(packed.select("id", "position", "delivery", "content"), "delivery", report_unreadable=True)
    unpacked.write.mode("errorifexists").parquet(f"{work_dir}/unpacked")
    unpacked = spark.read.schema(unpacked.schema).parquet(f"{work_dir}/unpacked")

    listed = folders.select("id", "position", "member").unionByName(unpacked.filter("readable").select("id", "position", "member").distinct())
    name = file_name("member")
    known = listed.withColumn("table_name", F.concat(F.lit("t"), F.substring(name, 1, 3))).filter(
        name.rlike(DATA_FILE_NAME) & F.col("table_name").isin(catalog.tables)
    )
    order = Window.orderBy("position", "table_name", name, "member")
    files = cut_lineage(known.withColumn("file_id", F.row_number().over(order).cast("bigint")))
    place = files.select("file_id", "id", "member")
    lines = read_stored_files(folders.join(place, ["id", "member"]).select("file_id", "content"), f"{work_dir}/files").unionByName(
        unpacked.filter("line_no IS NOT NULL").join(place, ["id", "member"]).select("file_id", "line_no", "line")
    )
    return files, lines.join(files.select("file_id", "table_name"), "file_id"), unpacked.filter("NOT readable").select("id", "position")


def _first_failing(files: DataFrame, rows: DataFrame) -> DataFrame:
    """``(position, stop)``: the first file of each delivery that breaks a rule."""
    has_key = rows.filter("key IS NOT NULL").groupBy("table_name", "key", "file_id").agg(F.count("*").alias("n"))
    keys = cut_lineage(has_key)
    # A key that one file holds alone is free whatever the other files do.
    shared = keys.groupBy("table_name", "key").agg(F.count("*").alias("files")).filter("files > 1").drop("files")
    shared = cut_lineage(keys.join(shared, ["table_name", "key"], "left_semi").drop("n"))
    refs = cut_lineage(rows.select("file_id", F.explode("refs").alias("ref")).select("file_id", "ref.parent", "ref.value").distinct())
    named = refs.select("parent").distinct()
    offered = rows.select("file_id", "table_name", F.explode("fields").alias("column", "value")).select(
        "file_id", F.concat_ws(".", "table_name", "column").alias("parent"), "value"
    )
    offered = cut_lineage(offered.join(named, "parent", "left_semi").join(refs.select("parent", "value").distinct(), ["parent", "value"], "left_semi").distinct())
    broken = cut_lineage(rows.filter("broken").select("file_id").unionByName(keys.filter("n > 1").select("file_id")).distinct())

    def stops(failing: DataFrame) -> DataFrame:
        return cut_lineage(files.join(failing.distinct(), "file_id").groupBy("position").agg(F.min("file_id").alias("stop")))

    found = stops(broken)
    while True:
        loaded = files.join(found, "position", "left").filter("stop IS NULL OR file_id < stop").select("file_id")
        held = shared.join(loaded, "file_id").groupBy("table_name", "key").agg(F.min("file_id").alias("since"))
        taken = shared.join(held, ["table_name", "key"]).filter("since < file_id")
        there = offered.join(loaded, "file_id").groupBy("parent", "value").agg(F.min("file_id").alias("since"))
        orphans = refs.join(there, ["parent", "value"], "left").filter("since IS NULL OR since >= file_id")
        again = stops(broken.unionByName(taken.select("file_id")).unionByName(orphans.select("file_id")))
        settled = again.exceptAll(found).limit(1).count() == 0 and found.exceptAll(again).limit(1).count() == 0
        found = again
        if settled:
            return found


def _events(plan: DataFrame, outcome: DataFrame) -> DataFrame:
    """The ledger rows of all jobs: start, rows per loaded table, and how it ended."""
    text = F.lit(None).cast("string")
    start = plan.select("position", F.lit(1).alias("part"), text.alias("table_name"), F.lit("running").alias("status"), F.lit("start").alias("phase"),
                        F.to_json(F.struct(F.lit("folder").alias("kind"), F.col("id").alias("supplier"))).alias("detail"))
    per_table = outcome.filter("status = 'loaded'").groupBy("position", "table_name").agg(F.sum("rows_appended").alias("rows"), F.sum("rows_rejected").alias("rejected"))
    load = per_table.select("position", F.lit(2).alias("part"), "table_name", text.alias("status"), F.lit("load").alias("phase"),
                            F.to_json(F.struct(F.col("table_name").alias("table"), "rows", "rejected")).alias("detail"))
    ends = plan.join(outcome.groupBy("position").agg(
        F.sum("rows_appended").alias("total_rows"), F.count_if(F.col("status") == "failed").alias("failed"),
        F.max(F.when(F.col("status") == "failed", F.col("path"))).alias("file"),
    ), "position", "left")
    failed = F.coalesce(F.col("failed") > 0, F.lit(False))
    end = ends.select("position", F.lit(3).alias("part"), text.alias("table_name"), F.when(failed, "failed").otherwise("completed").alias("status"),
                      F.when(failed, "error").otherwise("done").alias("phase"),
                      F.to_json(F.struct(F.coalesce("total_rows", F.lit(0)).alias("total_rows"), "file")).alias("detail"))
    seq = F.row_number().over(Window.partitionBy("position").orderBy("part", "table_name"))
    rows = start.unionByName(load).unionByName(end).select(
        F.col("position").cast("bigint").alias("job_id"), seq.alias("seq"), F.current_timestamp().alias("logged_at"), "status", "phase",
        F.when(F.col("phase") == "start", F.lit(False)).alias("dry_run"), text.alias("message"), "detail",
    )
    return rows.to(plan.sparkSession.createDataFrame([], LEDGER_SCHEMA).schema)


def load_landing(texts: DataFrame, archives: DataFrame, parsers: ParserSet, catalog: Catalog, warehouse: str, landing: Landing = LANDING) -> DataFrame:
    """Load text files and archives, both ``(path, content)``, into empty tables.

    Publishes the tables and the job ledger below ``warehouse``, a new folder, and
    returns one row per file: 'loaded', 'failed' or 'not_reached', with the rows
    appended and those rejected for their length. An archive that cannot be read is
    one failed row without a path."""
    spark = texts.sparkSession
    plan = cut_lineage(plan_landing(texts, archives, landing))
    files, lines, unreadable = read_landing(texts, archives, plan, catalog, f"{warehouse}/_work")
    parsed = cut_lineage(parsers.classify(lines).select("file_id", "line_no", "table_name", "accepted", "fields"))
    fields = F.col("fields")
    accepted = parsed.filter("accepted").drop("accepted")
    for table, columns in FIRST_PER_KEY.items():
        same = accepted.filter(F.col("table_name") == table).select("file_id", "line_no", *[fields[c].alias(c) for c in columns])
        repeated = later_duplicates(same, ["file_id", *columns], "line_no").select("file_id", "line_no")
        accepted = accepted.join(repeated, ["file_id", "line_no"], "left_anti")
    key = own_key(fields)
    rows = cut_lineage(accepted.join(check_specs(spark, catalog), "table_name").select(
        "file_id", "line_no", "table_name", "fields",
        (F.size(row_violations(fields, F.col("cols"))) > 0).alias("broken"),
        F.when((F.size(key) > 0) & ~F.exists(key, lambda x: x.isNull()), key).alias("key"),
        F.filter(cited_parents(fields), lambda r: r["value"].isNotNull()).alias("refs"),
    ))
    stops = _first_failing(files, rows)
    status = F.when(F.col("stop").isNull() | (F.col("file_id") < F.col("stop")), "loaded").when(F.col("file_id") == F.col("stop"), "failed").otherwise("not_reached")
    judged = cut_lineage(files.join(stops, "position", "left").withColumn("status", status))
    loaded = judged.filter("status = 'loaded'").select("file_id")
    entered = rows.join(loaded, "file_id", "left_semi")
    appended = entered.groupBy("file_id").agg(F.count("*").alias("rows_appended"))
    rejected = parsed.filter("NOT accepted").join(loaded, "file_id", "left_semi").groupBy("file_id").agg(F.count("*").alias("rows_rejected"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_appended", "rows_rejected")]
    outcome = judged.join(appended, "file_id", "left").join(rejected, "file_id", "left").select(
        "id", "position", F.col("member").alias("path"), "table_name", "status", *counts
    )
    none, zero = F.lit(None).cast("string"), F.lit(0).cast("bigint")
    outcome = cut_lineage(outcome.unionByName(unreadable.select(
        "id", "position", none.alias("path"), none.alias("table_name"), F.lit("failed").alias("status"), zero.alias("rows_appended"), zero.alias("rows_rejected")
    )))
    published = entered.select("file_id", "line_no", "table_name", "fields", F.lit("appended").alias("status"), none.alias("rule"), F.lit(FOREVER).alias("until"))
    publish(published, spark.createDataFrame([], "_id string"), catalog, warehouse)
    _events(plan, outcome).write.mode("errorifexists").parquet(f"{warehouse}/_ledger")
    return outcome.drop("position")
