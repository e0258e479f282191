"""Landing-zone conventions of the parts catalogue and session helpers."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Landing:
    """Where deliveries land. The batch root holds one entry per supplier
    (a folder or a ``.7z`` archive); the delimited root holds ';'-separated
    files; every other root holds fixed-width files. ``root_order`` is the
    order in which roots load when the same file name occurs in several."""

    batch_root: str = "/landing/dtaf"
    delimited_root: str = "/landing/delimited"
    root_order: tuple[str, ...] = ("/landing/dtaf", "/landing/extra", "/landing/delimited")


LANDING = Landing()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for staged and published tables: the
    session's ``spark.checkpoint.dir``, else its SQL warehouse folder.

    Loads stage and publish their tables below it, so that every executor
    sees them and a lost executor never loses published data."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/lineforge-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder, so the
    branches of a plan that read it several times do not recompute it and a
    lost executor does not force a recomputation either."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
