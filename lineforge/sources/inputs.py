"""One folder of catalogue inputs, opened lazily.

``Inputs(spark, folder)`` reads ``<folder>/<table>.parquet`` on demand and
derives the shared views every job starts from: the data-file inventory,
lines with their lineage, the column catalogue and the table parsers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.config import LANDING, Landing
from lineforge.operators.layouts import Catalog
from lineforge.operators.records import ParserSet, build_parsers
from lineforge.sources.inventory import data_files
from lineforge.sources.lines import with_file_lineage
from lineforge.sources.tables import read_table


_METADATA: dict[tuple[str, str], tuple[Catalog, ParserSet]] = {}


def _metadata(spark: SparkSession, folder: str) -> tuple[Catalog, ParserSet]:
    """The column catalogue and table parsers of a folder. Both derive only
    from the small metadata tables, so they are read once per application
    and folder."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _METADATA:
        catalog = Catalog.from_table(read_table(spark, folder, "table_columns"))
        _METADATA[key] = (catalog, build_parsers(catalog, read_table(spark, folder, "layout_fields")))
    return _METADATA[key]


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core. Large inputs already
    split into many more partitions than cores and pass unchanged; only a
    small input that arrived as one or two unsplittable row groups is
    spread out, which costs a shuffle of that small input. Applied after the
    join with the listing, so filters on the table or root are pushed below
    the shuffle and only the lines a job reads move."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Inputs:
    def __init__(self, spark: SparkSession, folder: str, landing: Landing = LANDING):
        self.spark = spark
        self.folder = folder
        self.landing = landing
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @property
    def listing(self) -> DataFrame:
        return self.table("delivery_files")

    @property
    def record_lines(self) -> DataFrame:
        return self.table("record_lines")

    @cached_property
    def files(self) -> DataFrame:
        return data_files(self.listing, self.landing)

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of data files with file_id, line_no, line and the file's
        table, root, delivery, member, supplier and format."""
        return spread(with_file_lineage(self.record_lines, self.files))

    def fixed_lines(self, *tables: str) -> DataFrame:
        """Lines of fixed-width data files, optionally of some tables only."""
        df = self.lines.filter(~F.col("delimited"))
        return df.filter(F.col("table_name").isin(list(tables))) if tables else df

    def delimited_lines(self) -> DataFrame:
        return self.lines.filter(F.col("delimited"))

    @cached_property
    def catalog(self) -> Catalog:
        return _metadata(self.spark, self.folder)[0]

    @cached_property
    def parsers(self) -> ParserSet:
        return _metadata(self.spark, self.folder)[1]
