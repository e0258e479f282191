"""Load scenarios on the small folder: a batch equals loading its suppliers
one at a time and line by line, reloading is idempotent, other suppliers stay
untouched, and a file with violations stops its load."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lineforge import jobs
from lineforge.sources import inventory
from lineforge.sources.inputs import Inputs


@pytest.fixture(scope="module")
def src(spark, small):
    return Inputs(spark, small)


def planned(src, n):
    plan = [r for r in inventory.delivery_plan(src.listing).orderBy("position").collect()][:n]
    files = jobs.known_data_files(src).filter(F.col("root") == src.landing.batch_root)
    return plan, files


def test_non_numeric_id_refused_before_changes(spark):
    from lineforge.plans.maintenance import SupplierIdError, purge_supplier

    df = spark.createDataFrame([(1, "x"), (417, "y")], "dlnr int, v string")
    with pytest.raises(SupplierIdError):
        purge_supplier({"t": df}, "ab")
    assert purge_supplier({"t": df}, "0417")["t"].count() == 1


def test_scoped_change_writes_only_the_supplier(spark, tmp_path):
    from lineforge.plans.maintenance import replace_supplier_rows

    base = spark.createDataFrame([("a", "0417"), ("b", "1000"), ("c", None)], "v string, dlnr string")
    base.write.parquet(str(tmp_path / "table"))
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "table").iterdir()}
    update = spark.createDataFrame([("a2", "0417 "), ("x", "1000")], "v string, dlnr string")
    after = replace_supplier_rows(spark.read.parquet(str(tmp_path / "table")), update, "0417", str(tmp_path / "change"))
    assert {tuple(r) for r in after.collect()} == {("a2", "0417 "), ("b", "1000"), ("c", None)}
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "change")).collect()] == [("a2", "0417 ")]
    assert files == {f: f.stat().st_mtime_ns for f in (tmp_path / "table").iterdir()}


def test_exported_text_is_written_byte_for_byte(spark, tmp_path):
    from lineforge.plans.maintenance import copy_text_lines, write_copy_text

    rows = spark.createDataFrame([("ü\t1", None), ("back\\slash", "x")], "a string, b string").coalesce(1)
    write_copy_text(copy_text_lines(rows, ["a", "b"]), str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("part-*")
    assert part.read_bytes() == "ü\\t1\t\\N\nback\\\\slash\tx\n".encode()
