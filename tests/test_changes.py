"""Replacement chains, the effect of a new position map, and what new deliveries
change, against plain Python."""

import random

from lineforge import jobs
from lineforge.operators import matching
from lineforge.operators.layouts import FixedLayout, Slice, scan_position_map
from lineforge.operators.records import ParserSet, builtin_parser, compare_parsers
from lineforge.operators.replacements import current_numbers
from lineforge.plans import maintenance
from lineforge.sources.inputs import Inputs


def nearest(edges):
    """Breadth-first search from every replaced number."""
    after = {}
    for d, a, b in edges:
        after.setdefault((d, a), set()).add(b)
    out = set()
    for d, a in after:
        level, seen, steps = {a}, {a}, 0
        while level:
            ends = sorted(n for n in level if (d, n) not in after)
            if ends:
                break
            level = {n for x in level for n in after[d, x]} - seen
            seen |= level
            steps += 1
        out.add((d, a, ends[0], steps) if level else (d, a, None, None))
    return out


def test_replacements_lead_to_the_nearest_current_number(spark):
    rng = random.Random(5)
    # Made-up numbers: a long chain, a circle, one with a way out, a number replaced
    # by itself, two equally near ends, and random ones at two suppliers.
    edges = [("1", f"c{i:03}", f"c{i + 1:03}") for i in range(300)]
    edges += [("1", "r1", "r2"), ("1", "r2", "r3"), ("1", "r3", "r1"), ("1", "into", "r1")]
    edges += [("1", "s1", "s2"), ("1", "s2", "s1"), ("1", "s2", "c290"), ("1", "self", "self"), ("1", "toself", "self")]
    edges += [("1", "t", "ü"), ("1", "t", "z"), ("1", "t", "Z")]
    edges += [(rng.choice("23"), f"n{rng.randrange(60)}", f"n{rng.randrange(80)}") for _ in range(90)]
    rows = edges + edges[:20] + [("1", None, "x"), (None, "x", "y"), ("1", "x", None)]
    df = spark.createDataFrame(rows, "dlnr string, artnr string, ersatznr string")
    assert {tuple(r) for r in current_numbers(df).collect()} == nearest(edges)
    assert current_numbers(df.limit(0)).count() == 0


def test_two_readings_of_the_same_lines(spark):
    def parser(table, length, *slices):
        return builtin_parser(table, FixedLayout("map", tuple(Slice(*s) for s in slices), length, exact=False))

    now = ParserSet({"t001": parser("t001", 4, ("a", 0, 2), ("b", 2, 2)), "t002": parser("t002", 1, ("a", 0, 1))})
    new = ParserSet({"t001": parser("t001", 3, ("a", 0, 1), ("c", 3, 1)), "t003": parser("t003", 1, ("a", 0, 1))})
    # Made-up lines: same a, other a, too short for one, for both, blank; a table
    # that is not read today.
    lines = [("t001", "1 x "), ("t001", "12  "), ("t001", "123"), ("t001", "1"), ("t001", "   "), ("t002", "1"), ("t003", "7")]
    df = spark.createDataFrame([(1, i, *x) for i, x in enumerate(lines)], "file_id long, line_no long, table_name string, line string")
    got = {r.table_name: tuple(r)[1:] for r in compare_parsers(df, now, new).collect()}
    assert got == {"t001": (4, 2, 3, 2, ["a", "b", "c"]), "t003": (1, 0, 1, 0, [])}


def test_position_map_survives_its_file(spark, small, tmp_path):
    built = jobs.build_position_map(spark, small)
    matching.write_position_map(built, str(tmp_path / "map"))
    read = scan_position_map(matching.read_position_map(spark, str(tmp_path / "map")))
    want = {(r.table_name, r.column_name, r.pos_0based_start, r.field_length) for r in built.filter("status = 'matched'").collect()}
    assert {tuple(r)[:4] for r in read.collect()} == want


def test_repair_writes_the_whole_table(spark, tmp_path):
    rows = [("1", "042", " DE ", 1, "0"), ("1", "042", "   ", 2, "0"), ("1", "042", "\t", 3, "0"), ("2", "042", None, 4, "1")]
    df = spark.createDataFrame(rows, "dlnr string, sa string, lkz string, docno int, lflag string")
    written = maintenance.write_repaired_countries(df, str(tmp_path / "countries"))
    assert {r.docno: r.lkz for r in written.collect()} == {1: "DE", 2: "", 3: "\t", 4: None} and written.columns == df.columns


def test_purge_is_recorded_children_first(spark, small, tmp_path):
    src = Inputs(spark, small)
    before = jobs.stored_targets(src)
    after = maintenance.publish_purge(before, src.catalog, "0417", str(tmp_path / "purge"))
    order = [r.table_name for r in spark.read.parquet(str(tmp_path / "purge" / "_purged")).orderBy("position").collect()]
    assert sorted(order) == ["t042", "t200", "t203"] and order.index("t203") < order.index("t200")
    for t, df in before.items():
        assert sorted(map(repr, after[t].collect())) == sorted(repr(r) for r in df.collect() if (r.dlnr or "").strip(" ") != "0417")


def test_changes_of_new_deliveries(spark, small):
    table = {n: spark.read.parquet(f"{small}/{n}.parquet").collect() for n in ("delivery_files", "stored_articles", "stored_refs", "stored_countries")}
    planned = {r.delivery: r.id for r in jobs.delivery_plan(spark, small).collect()}
    known = {r.file_id for r in jobs.route_known_tables(spark, small).filter("route = 'load'").collect()}
    files = {f.file_id: f for f in table["delivery_files"] if f.root == "/landing/dtaf" and f.delivery in planned and f.file_id in known}
    keys = {"t200": ["artnr", "dlnr"], "t203": ["artnr_dlnr_khernr_refnr_sort"], "t042": ["dlnr", "lkz", "docno"]}
    compared = {"t200": ["sa", "beznr", "lflag"], "t042": ["sa", "lflag"],
                "t203": ["artnr", "dlnr", "sa", "khernr", "refnr", "exclude", "sort", "lkz", "lflag"]}

    def plain(column, value):
        value = "" if value is None else str(value).strip()
        return str(int(value)) if column in ("beznr", "khernr", "sort", "docno") and value.isdigit() else value

    def first(rows):
        out = {}
        for ident, t, order, r in sorted(rows, key=lambda x: x[2]):
            out.setdefault((ident, t, *[plain(c, r[c]) for c in keys[t]]), {c: plain(c, r[c]) for c in compared[t]})
        return out

    new = []
    for r in jobs.parse_records(spark, small).filter("table_name IN ('t200', 't203', 't042')").collect():
        f = files.get(r.file_id)
        if f and (r.fields["dlnr"] or "").strip() == planned[f.delivery]:
            new.append((planned[f.delivery], r.table_name, (f.member.rsplit("/", 1)[-1], f.member, r.file_id, r.line_no), r.fields))
    ids = {planned[f.delivery] for f in files.values()}
    old = [((r.dlnr or "").strip(" "), t, [str(r[c]) for c in keys[t]], r.asDict())
           for t, n in (("t200", "stored_articles"), ("t203", "stored_refs"), ("t042", "stored_countries")) for r in table[n]]
    new, old = first(new), first([r for r in old if r[0] in ids])
    want = {}
    for k in new.keys() | old.keys():
        differing = sorted(c for c in compared[k[1]] if k in new and k in old and new[k][c] != old[k][c])
        if k not in new or k not in old or differing:
            want[k] = ("removed" if k not in new else "added" if k not in old else "changed", differing)
    got = {(r.id, r.table_name, *[v or "" for v in r.key_values]): (r.change, r.changed_columns) for r in jobs.supplier_change_report(spark, small).collect()}
    assert got == want
