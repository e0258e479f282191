"""Plan shape: filters and columns reach the scan, the parse stays on the
JVM, and nothing the parse needs is collected per line."""

from lineforge import jobs
from lineforge.operators import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_has_no_python(spark, small):
    p = plan(jobs.parse_records(spark, small))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(jobs.supplier_reference_report(spark, small))
    assert "ReadSchema: struct<file_id:bigint,line:string>" in p


def test_stored_table_scan_prunes_columns(spark, small):
    p = plan(jobs.normalize_part_number(spark, small))
    assert "ReadSchema: struct<artnr:string,dlnr:string>" in p


def test_listing_join_is_broadcast(spark, small):
    p = plan(jobs.parse_records(spark, small))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_numbering_never_windows_a_whole_file(spark, small):
    p = plan(jobs.number_records(spark, small))
    windows = [ln for ln in p.split("\n") if "Window [" in ln]
    assert windows and all("_block" in ln for ln in windows)


def test_texts_are_brought_together_before_they_are_counted(spark):
    lines = spark.createDataFrame([("s", "t200", "a", 1), ("s", "t200", "a", 1), ("s", "t200", "a", 2), ("s", "t200", "b", 2)], "supplier string, table_name string, line string, file_id long")
    report = reports.duplicate_records(lines)
    assert [tuple(r) for r in report.collect()] == [("s", "t200", 4, 2, 1, 1)]
    p = plan(report)
    assert p.rindex("Exchange") > p.rindex("Aggregate")
