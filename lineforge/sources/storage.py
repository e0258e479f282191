"""Shared storage as Hadoop's ``FileSystem`` sees it: what exists, and what lies in a
folder. Unlike Spark's file sources it also sees empty files, empty folders and names
that start with a dot or an underscore."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system of a path, and the path as it takes it."""
    jvm = spark._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), at


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = file_system(spark, path)
    return fs.exists(at)


def entries(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Name, and whether it is a folder, of all that lies directly in ``path``, by
    name; nothing where the folder does not exist."""
    fs, at = file_system(spark, path)
    if not fs.exists(at):
        return []
    return sorted((status.getPath().getName(), status.isDirectory()) for status in fs.listStatus(at))


def files_below(spark: SparkSession, path: str) -> list[str]:
    """The names of all files in a folder, at any depth."""
    fs, at = file_system(spark, path)
    found, names = fs.listFiles(at, True), []
    while found.hasNext():
        names.append(found.next().getPath().getName())
    return names


def finished_or_new(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> tuple[str, bool]:
    """The folder ``path`` if an earlier run finished writing it, else a new one beside
    what that run left unfinished; and whether it is finished."""
    attempt, tries = path, 1
    while exists(spark, attempt):
        if exists(spark, f"{attempt}/{marker}"):
            return attempt, True
        tries += 1
        attempt = f"{path}~{tries}"
    return attempt, False
