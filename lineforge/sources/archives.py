"""Reading data files packed in archive deliveries, on the executors.

Archives come as rows with their bytes, from Spark's binary file source or a
table. A pandas map unpacks each in the task that holds it and emits the lines of
its data-file members, for all tables at once. An archive that cannot be read
fails the task, and with it the load, or is reported, as the caller chooses.
"""

from __future__ import annotations

import io
import re
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lineforge.sources.sevenzip import BadArchive, read_members

MEMBER_NAME = re.compile(r"[0-9]{3}\.[0-9]{4}")
LINE_BREAK = re.compile(r"\r\n|\r|\n")
LINES_SCHEMA = "readable boolean, member string, line_no long, line string"
# Lines emitted per pandas batch, bounding memory for large members.
BATCH_LINES = 65536


class UnreadableArchive(RuntimeError):
    """An archive that cannot be opened or read."""


def _members(path: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    lower = path.lower()
    try:
        if lower.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for info in z.infolist():
                    if not info.is_dir():
                        yield info.filename, z.read(info)
        elif lower.endswith((".tar", ".tar.gz", ".tgz", ".tar.xz", ".tar.bz2")):
            with tarfile.open(fileobj=io.BytesIO(content)) as t:
                for m in t.getmembers():
                    if m.isfile():
                        yield m.name, t.extractfile(m).read()
        elif lower.endswith(".7z"):
            yield from read_members(content)
        else:
            raise UnreadableArchive(f"{path}: unknown archive type")
    except (zipfile.BadZipFile, tarfile.TarError, BadArchive, EOFError, OSError) as e:
        raise UnreadableArchive(f"{path}: {e}") from e


def split_lines(text: str) -> list[str]:
    """Lines split at LF, CRLF or a lone CR, as a text reader does; a final
    line break does not start another line."""
    parts = LINE_BREAK.split(text)
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def _data_files(name: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    return ((member, data) for member, data in _members(name, content) if MEMBER_NAME.fullmatch(member.rsplit("/", 1)[-1]))


def _readable(name: str, content: bytes) -> bool:
    try:
        for _ in _members(name, content):
            pass
    except UnreadableArchive:
        return False
    return True


def unpack_archives(archives: DataFrame, name: str, report_unreadable: bool = False, encoding: str = "cp1252") -> DataFrame:
    """Lines of every data file in ``archives``, whose column ``name`` holds the
    file name and ``content`` the bytes; all columns but ``content`` are kept.

    An empty data file is one row without a line. With ``report_unreadable`` an
    archive that cannot be read to its end is one row with ``readable`` false and
    none of its lines; otherwise it fails the job and is named."""
    kept = archives.drop("content")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                content = bytes(row.pop("content") or b"")
                # Members are checked first and unpacked again for their lines,
                # so that no more than one is held in memory.
                if report_unreadable and not _readable(row[name], content):
                    yield pd.DataFrame([{**row, "readable": False, "member": None, "line_no": None, "line": None}])
                    continue
                for member, data in _data_files(row[name], content):
                    lines = split_lines(data.decode(encoding, errors="replace"))
                    for start in range(0, max(len(lines), 1), BATCH_LINES):
                        part = lines[start : start + BATCH_LINES]
                        numbers = range(start + 1, start + 1 + len(part)) if part else [None]
                        yield pd.DataFrame({"line_no": pd.array(numbers, "Int64"), "line": part or [None]}).assign(**row, readable=True, member=member)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return archives.mapInPandas(unpack, f"{schema}, {LINES_SCHEMA}")


def read_archive_lines(spark: SparkSession, paths: list[str], encoding: str = "cp1252") -> DataFrame:
    """Lines of every data file in the archives at ``paths``.

    Spark's binary source holds a whole archive in one row (files up to
    2 GiB), and archives do not split, so the parallelism is one task per
    archive."""
    raw = spark.read.format("binaryFile").load(paths).select("path", "content")
    return unpack_archives(raw, "path", encoding=encoding).filter("line_no IS NOT NULL").select("path", "member", "line_no", "line")
