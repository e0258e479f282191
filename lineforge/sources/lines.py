"""Lines of data files with their lineage.

Lines arrive either as a table ``(file_id, line_no, line)`` or straight from
files on shared storage (:func:`read_flat_files`). Both give the same shape,
so every parser downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.config import shared_dir
from lineforge.functions.text import is_blank
from lineforge.plans.sizing import broadcast_if_small


def with_file_lineage(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each line's file row (table, delivery, root, ...) and drop
    lines of files that are not data files. The listing side is broadcast
    when its size allows, so the line scan is not shuffled."""
    return lines.join(broadcast_if_small(files), "file_id")


def scan_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    return with_file_lineage(lines, files).select("file_id", "line_no", "table_name", "delivery", "line")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines; line numbers keep their
    physical values."""
    return lines.filter(~is_blank("line"))


def _cp1252_high_half() -> tuple[str, str]:
    """Characters cp1252 assigns to the bytes 0x80-0x9F, as read through
    ISO-8859-1; bytes cp1252 leaves undefined become U+FFFD."""
    latin = "".join(chr(b) for b in range(0x80, 0xA0))
    cp = "".join(bytes([b]).decode("cp1252", errors="replace") for b in range(0x80, 0xA0))
    return latin, cp


def decode_cp1252(raw) -> F.Column:
    """Decode raw line bytes as cp1252; undecodable bytes become U+FFFD."""
    latin, cp = _cp1252_high_half()
    return F.translate(F.decode(raw, "ISO-8859-1"), latin, cp)


def read_flat_files(spark: SparkSession, paths: list[str], encoding: str = "cp1252") -> DataFrame:
    """Read delivery text files into ``(path, line_no, line)``.

    The text source splits large files across tasks. Line numbers come from
    each split's start offset plus the row's place inside the split: one
    small aggregate of line counts per split gives every split its offset,
    so no file is ever sorted in a single task. The reader keeps bytes as
    they are, so cp1252 is decoded here."""
    return number_lines(with_split(spark.read.format("text").load(paths)), encoding)


def with_split(texts: DataFrame) -> DataFrame:
    """What a text source reads, with the file and split each line comes from."""
    return texts.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split_start"), "value")


def number_lines(texts: DataFrame, encoding: str = "cp1252") -> DataFrame:
    """``(path, line_no, line)`` of whole files as :func:`with_split` gives them,
    straight from the scan."""
    spark = texts.sparkSession
    raw = texts.select("path", "split_start", F.monotonically_increasing_id().alias("row_id"), F.col("value").cast("binary").alias("raw"))
    if encoding.lower() in ("cp1252", "windows-1252"):
        text = decode_cp1252(F.col("raw"))
    else:
        text = F.decode(F.col("raw"), encoding)
    # Materialise the scan once so that row ids and offsets agree, also when
    # an executor is lost and a task re-runs.
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    scanned = raw.select("path", "split_start", "row_id", text.alias("line")).checkpoint()
    splits = scanned.groupBy("path", "split_start").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("n")
    )
    offsets = splits.select(
        "path",
        "split_start",
        "first_id",
        (F.sum("n").over(Window.partitionBy("path").orderBy("split_start")) - F.col("n")).alias("before"),
    )
    return scanned.join(broadcast_if_small(offsets), ["path", "split_start"]).select(
        "path",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )


def store_files(files: DataFrame, folder: str) -> None:
    """Put files given as ``(file_id, content)`` into a new folder of shared
    storage, one text file each. A last line without an end gets one; empty files
    have no lines and are left out."""
    content = F.col("content").cast("string")
    # The writer ends each file with LF, so one that is there already is taken off.
    body = F.when(F.right(F.hex("content"), F.lit(2)) == "0A", F.expr("cast(substring(content, 1, length(content) - 1) as string)")).otherwise(content)
    files.filter(F.length("content") > 0).select("file_id", body.alias("value")).write.mode("errorifexists").partitionBy("file_id").text(folder)


def read_stored_files(files: DataFrame, folder: str) -> DataFrame:
    """Store ``(file_id, content)`` in ``folder`` and read the files back as
    ``(file_id, line_no, line)``, large ones in several splits."""
    store_files(files, folder)
    lines = read_flat_files(files.sparkSession, [folder]).select(
        F.regexp_extract("path", r"/file_id=([0-9]+)/", 1).cast("bigint").alias("file_id"), "line_no", "line"
    )
    # The text source takes a byte-order mark off the first line; put it back.
    mark = b"\xef\xbb\xbf"
    marked = files.filter(F.substring("content", 1, 3) == F.lit(mark)).select("file_id", F.lit(1).cast("bigint").alias("line_no"), F.lit(mark.decode("cp1252")).alias("mark"))
    return lines.join(marked, ["file_id", "line_no"], "left").select("file_id", "line_no", F.concat(F.coalesce("mark", F.lit("")), "line").alias("line"))
