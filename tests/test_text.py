"""Column functions on literal values, including the awkward ones."""

from pyspark.sql import functions as F

from lineforge.functions import text
from lineforge.sources.lines import decode_cp1252


def one(spark, value, fn, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("v")).alias("r")).first().r


def test_whitespace_set_matches_python_strip():
    assert len(text.WHITESPACE) == 29
    assert all(ch.strip() == "" for ch in text.WHITESPACE)


def test_trim_keep_padding(spark):
    assert one(spark, "   ", text.trim_keep_padding) == "   "
    assert one(spark, "\tAB\xa0", text.trim_keep_padding) == "AB"
    assert one(spark, " A B ", text.trim_keep_padding) == "A B"
    assert one(spark, "　x ", text.trim_keep_padding) == "x"


def test_strip_or_null_and_force_empty(spark):
    assert one(spark, " " * 60, text.strip_or_null) is None
    assert one(spark, "   ", text.strip_ws) == ""
    assert one(spark, "DE ", text.strip_ws) == "DE"


def test_is_blank(spark):
    assert one(spark, " \t\x0b\x0c\x1c\x85 ", text.is_blank) is True
    assert one(spark, "", text.is_blank) is True
    assert one(spark, " x ", text.is_blank) is False


def test_normalize_part_number(spark):
    cases = {"00 12-AB.3": "12AB3", "0-012": "012", "-0012": "0012", "000": "", "aBc-ä1": "aBc1", None: None}
    for raw, want in cases.items():
        assert one(spark, raw, text.normalize_part_number) == want, raw


def test_search_vector(spark):
    v = one(spark, "AB 12 ab", text.search_vector)
    assert [(e.lexeme, e.positions) for e in v] == [("12", [2]), ("ab", [1, 3])]
    assert one(spark, "", text.search_vector) == []
    assert one(spark, None, text.search_vector) is None


def test_supplier_id(spark):
    df = spark.createDataFrame([("1",), ("12345",), ("ab",), (" 0417\t",)], "v string")
    got = {r.v: (r.t, r.i) for r in df.select("v", text.supplier_id_text("v").alias("t"), text.supplier_id_int("v").alias("i")).collect()}
    assert got == {"1": ("0001", 1), "12345": ("12345", 12345), "ab": ("ab", None), " 0417\t": ("0417", 417)}


def test_matches_supplier(spark):
    df = spark.createDataFrame([("0417",), (" 0417 ",), ("417",), (None,), ("\t0417",)], "dlnr string")
    assert df.filter(text.matches_supplier("dlnr", "0417")).count() == 2


def test_fold_name(spark):
    assert text.fold_text("Lösch-Flag") == "loschflag"
    assert text.fold_text(None) == ""
    assert one(spark, "Delete  Flag/Lösch", text.fold_name) == "deleteflaglosch"
    assert text.fold_text(text.fold_text("Ré-served ①")) == text.fold_text("Ré-served ①")


def test_copy_text_value(spark):
    df = spark.createDataFrame([("a\\b\tc\nd\re",), ("",), (None,)], "v string")
    got = sorted((r.r for r in df.select(text.copy_text_value("v").alias("r")).collect()), key=str)
    assert got == ["\\N", "\\N", "a\\\\b\\tc\\nd\\re"]


def test_cp1252_decode(spark):
    df = spark.createDataFrame([(bytes([0xE4, 0x80, 0x81, 0x41]),)], "b binary")
    assert df.select(decode_cp1252(F.col("b")).alias("s")).first().s == "ä€�A"
