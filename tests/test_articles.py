"""Article records, the part number index and stored delivery files against plain
Python over the same rows."""

import re

from pyspark.sql import functions as F

from lineforge import jobs
from lineforge.operators.articles import ARTICLE_PARTS, article_catalogue
from lineforge.sources.lines import read_stored_files


def test_article_record_gathers_every_table(spark):
    # Made-up parsed rows: a repeated article, one with two term numbers, a row of
    # an unlisted article, a NULL value and a NULL term.
    rows = [
        ("t200", {"dlnr": "1", "artnr": "A", "beznr": "7"}),
        ("t200", {"dlnr": "1", "artnr": "A", "beznr": "7"}),
        ("t200", {"dlnr": "1", "artnr": "A", "beznr": "8"}),
        ("t200", {"dlnr": "2", "artnr": "A", "beznr": "7"}),
        ("t030", {"dlnr": "1", "beznr": "7", "sprachnr": "4", "bez": "pump"}),
        ("t030", {"dlnr": "1", "beznr": "8", "sprachnr": "1", "bez": "Pumpe"}),
        ("t030", {"dlnr": "1", "beznr": "8", "sprachnr": "2", "bez": None}),
        ("t209", {"dlnr": "1", "artnr": "A", "eannr": "40"}),
        ("t209", {"dlnr": "1", "artnr": "A", "eannr": None}),
        ("t209", {"dlnr": "1", "artnr": "B", "eannr": "41"}),
        ("t210", {"dlnr": "1", "artnr": "A", "kritnr": "5", "kritwert": "b"}),
        ("t210", {"dlnr": "1", "artnr": "A", "kritnr": "5", "kritwert": "a"}),
        ("t400", {"dlnr": "1", "artnr": "A", "vknzielart": "2", "vknzielnr": "9"}),
        ("t400", {"dlnr": "1", "artnr": "A", "vknzielart": "2", "vknzielnr": "9"}),
    ]
    df = spark.createDataFrame(rows, "table_name string, fields map<string,string>")
    got = {(r.dlnr, r.artnr): r for r in article_catalogue(df).collect()}
    assert set(got) == {("1", "A"), ("2", "A")}
    a = got["1", "A"]
    assert [tuple(t) for t in a.terms] == [("1", "Pumpe"), ("4", "pump")]
    assert a.eans == ["40"] and [tuple(c) for c in a.criteria] == [("5", "a"), ("5", "b")] and a.vehicles == 1
    assert all(got["2", "A"][name] == [] for name in ("terms", *ARTICLE_PARTS)) and got["2", "A"].vehicles == 0


def test_search_index_leads_to_every_article(spark, odd):
    def lexeme(number):
        return re.sub("[^A-Za-z0-9]", "", re.sub("^0+", "", number or "")).lower()

    want = {}
    for r in spark.read.parquet(f"{odd}/stored_articles.parquet").collect():
        if lexeme(r.artnr) and r.dlnr is not None:
            want.setdefault((lexeme(r.artnr), r.dlnr, r.artnr), [False, set()])[0] = True
    for r in spark.read.parquet(f"{odd}/stored_refs.parquet").collect():
        if lexeme(r.refnr) and r.dlnr is not None and r.artnr is not None:
            want.setdefault((lexeme(r.refnr), r.dlnr, r.artnr), [False, set()])[1].update({r.khernr} - {None})
    got = {(r.lexeme, r.dlnr, r.artnr): [r.own_number, set(r.manufacturers)] for r in jobs.part_search_index(spark, odd).collect()}
    assert got == want


def test_stored_files_keep_every_line(spark, tmp_path):
    # Made-up bytes: every kind of line end, no last line end, only line ends, a
    # byte-order mark, a vertical tab, bytes without a character, an empty file.
    contents = [b"a\r\nb\rc\nd", b"a\n", b"a\r\n", b"a\r", b"\n\n", b"\r\r\n", b"\xef\xbb\xbfx\n\xef\xbb\xbfy", b"a\x0bb\x85c\x1cd\x81", b"", b"x\n" * 500]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(contents)], "file_id long, content binary")
    want = []
    for i, c in enumerate(contents):
        lines = re.split("\r\n|\r|\n", c.decode("cp1252", "replace"))
        want += [(i, n, line) for n, line in enumerate(lines[:-1] if lines[-1] == "" else lines, start=1)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("64", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = read_stored_files(df, str(tmp_path / size)).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        assert sorted(tuple(r) for r in got) == want


def test_terms_of_given_articles(spark, small):
    catalogue = jobs.article_catalogue(spark, small)
    assert catalogue.count() == catalogue.select("dlnr", "artnr").distinct().count()
    assert catalogue.filter(F.size("refs") > 0).count() > 0


def test_changed_entries_turn_the_old_index_into_the_new_one(spark):
    from lineforge.operators.articles import changed_index, index_changes

    schema = "lexeme string, dlnr string, artnr string, own_number boolean, manufacturers array<int>"
    old = [("a", "1", "A", True, []), ("b", "1", "B", True, [3]), ("c", "2", "C", False, [1, 2]), ("c", "2 ", "C", False, [1])]
    new = [("a", "1", "A", True, []), ("b", "1", "B", False, [3]), ("c", "2 ", "C", False, [1, 4]), ("d", "3", "D", True, [])]
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    changes = index_changes(before, after)
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("b", "1", "B", "changed", False, [3]), ("c", "2", "C", "removed", None, None), ("c", "2 ", "C", "changed", False, [1, 4]), ("d", "3", "D", "added", True, []),
    ]
    assert sorted(tuple(r) for r in changed_index(before, changes).collect()) == sorted(new)
    assert index_changes(after, after).collect() == []
