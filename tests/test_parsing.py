"""Parsing hand-made lines: layouts, keys, rejects and the edge cases. All
records here are made up for the tests."""

import csv
import random
from lineforge.operators import layouts as L
from lineforge.operators.layouts import Catalog
from lineforge.operators.records import ParserSet, TableParser, Variant, build_parsers, builtin_parser

T203 = "{:<22}{:4}203{:06d}{:<22}{:3}00{:05d}{:3}0"


def lines_df(spark, table, lines):
    return spark.createDataFrame(
        [(1, i + 1, table, False, ln) for i, ln in enumerate(lines)],
        "file_id long, line_no long, table_name string, delimited boolean, line string",
    )


def catalog(spark, small):
    return Catalog.from_table(spark.read.parquet(f"{small}/table_columns.parquet"))


def test_builtin_t203_and_key(spark):
    line = T203.format("0012-AB", "0417", 501, "REF 1", "", 7, "")
    assert len(line) == 71
    got = builtin_parser("t203", L.BUILTIN_LAYOUTS["t203"]).parse(lines_df(spark, "t203", [line, line[:40], line + "X"])).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.artnr, r.dlnr, r.khernr, r.refnr_raw, r.sort, r.lkz) == ("0012-AB", "0417", "000501", "REF 1", "00007", "   ")
    assert r.refnr == r.refnr_raw
    assert r.artnr_dlnr_khernr_refnr_sort == "0012-AB0417000501REF 100007"


def test_position_layout_accepts_longer_width_layout_does_not(spark, small):
    cat = catalog(spark, small)
    widths = L.widths_layout(cat, "t211")
    line = "{:<22}0417211{:05d}0".format("A1", 12)
    df = lines_df(spark, "t211", [line, line + " "])
    assert builtin_parser("t211", widths).parse(df).count() == 1
    pos = L.FixedLayout("map", widths.slices, widths.min_len, exact=False)
    assert builtin_parser("t211", pos).parse(df).count() == 2


def test_description_supplier_layout(spark):
    p = TableParser("t030", (Variant(L.DESCRIPTION_SUPPLIER),))
    twenty = "000000001" + "001" + "0417" + "030" + "0"
    df = lines_df(spark, "t030", ["   " + twenty, twenty[:-1], "  " + twenty[:-1] + "Long text  " + "1"])
    got = {r.line_no: r for r in p.parse(df).collect()}
    assert set(got) == {1, 3}
    assert got[1].bez is None and got[1].lflag == "0"
    assert got[3].bez == "Long text" and got[3].lflag == "1"


def test_criteria_key_uses_first_three_of_kritnr(spark):
    base = "{:<22}0417210{:4}{:<30}{:03d}0"
    a, b = base.format("X1", "0100", "v", 1), base.format("X1", "0101", "w", 2)
    got = builtin_parser("t210", L.CRITERIA_LAYOUT).parse(lines_df(spark, "t210", [a, b])).select("artnr_dlnr_sortnr").collect()
    assert len({r[0] for r in got}) == 1 and len(got[0][0]) == 29


def test_image_key_padded(spark, small):
    layout = L.widths_layout(catalog(spark, small), "t232")
    line = "{:<22}041723201{:<15}0".format("A", "img")
    got = builtin_parser("t232", layout).parse(lines_df(spark, "t232", [line])).first()
    assert got.artnr_dlnr_sortnr == "{:<22}041701 ".format("A")


def test_country_code_forced_empty(spark, small):
    parsers = build_parsers(catalog(spark, small), None)
    line = "0417042   0000001230"
    r = parsers.classify(lines_df(spark, "t042", [line, "   \t  "])).collect()
    assert len(r) == 1 and r[0].fields["lkz"] == "" and r[0].fields["dlnr"] == "0417"


def test_classify_rejects_with_reason(spark, small):
    lf = spark.read.parquet(f"{small}/layout_fields.parquet")
    parsers = build_parsers(catalog(spark, small), lf)
    ok203 = T203.format("A", "0417", 1, "R", "", 1, "")
    df = spark.createDataFrame(
        [(1, 1, "t203", False, ok203), (1, 2, "t203", False, ok203[:40]), (2, 1, "t200", False, "x" * 40),
         (3, 1, "t030", False, " " * 5 + "short")],
        "file_id long, line_no long, table_name string, delimited boolean, line string",
    )
    got = {(r.file_id, r.line_no): (r.accepted, r.reject_reason, r.layout) for r in parsers.classify(df).collect()}
    assert got[(1, 1)] == (True, None, "map")
    assert got[(1, 2)] == (False, "too_short", "map")
    assert got[(2, 1)] == (False, "wrong_length", "widths")
    assert got[(3, 1)] == (False, "too_short", "supplier")


def test_position_map_resolution(spark):
    rows = [
        (1, "T203", "artnr", "1", "x", "71", "0", "22"),
        (2, " t203 ", "dlnr", "2", "x", " 72", "22 ", "4"),
        (3, "t203", "dlnr", "2", "x", "71", "bad", "4"),
        (4, "t203", "sort", "3", "x", "", "62", "0"),
        (5, "t999", "foo", "1", "text", "10", "", ""),
    ]
    lf = spark.createDataFrame(rows, "row_no long, table_name string, db_column_name string, db_column_ordinal string, "
                               "pg_type string, pdf_record_length string, pos_0based_start string, field_length string")
    got = sorted(tuple(r) for r in L.scan_position_map(lf).collect())
    assert got == [("t203", "artnr", 0, 22, 72), ("t203", "dlnr", 22, 4, 72)]


def test_fitted_layout_absorbs_gap():
    slices = L.fit_slices([(1, "ktypnr", "integer"), (2, "dlnr", "varchar(4)"), (3, "sa", "varchar(3)"), (4, "bez", "varchar(20)")], 32)
    assert [(s.name, s.start, s.length) for s in slices] == [("ktypnr", 0, 5), ("dlnr", 5, 4), ("sa", 9, 3), ("bez", 12, 20)]
    assert L.fit_slices([(1, "a", "text")], 10) is None
    assert L.fit_slices([(1, "a", "varchar(4)"), (2, "b", "varchar(4)")], 10) is None


def test_wide_layouts_long_keys_and_several_aliases(spark, monkeypatch):
    """Nothing in the parse is bound to the layouts known today."""
    names = [f"c{i}" for i in range(20)]
    layout = L.FixedLayout("wide", tuple(L.Slice(n, i, 1) for i, n in enumerate(names)), 20, True)
    monkeypatch.setitem(L.COMPOSITE_KEYS, "t900", L.CompositeKey("whole", tuple(names[:9])))
    monkeypatch.setitem(L.ALIASES, "t900", {"first": "c0", "last": "c19"})
    parsers = ParserSet({"t900": builtin_parser("t900", layout)})
    line = "abcdefghijklmnopqrst"
    df = spark.createDataFrame([(1, 1, "t900", line)], "file_id long, line_no long, table_name string, line string")
    fields = parsers.classify(df).first().fields
    assert fields == {**dict(zip(names, line)), "whole": line[:9], "first": "a", "last": "t"}
