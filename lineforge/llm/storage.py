"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lineforge.config import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh shared folder and read it back.

    Later plans read only the columns they need, know the table's real size
    when they choose joins, and recompute nothing when an executor is lost."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
