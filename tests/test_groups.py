"""Interchange groups and the parts of vehicles, on made-up rows."""

import random

from lineforge.operators.articles import vehicle_parts
from lineforge.operators.groups import interchange_groups


def test_groups_reach_over_any_number_of_steps(spark):
    rng = random.Random(5)
    chain = [("A", f"{i:03}", f"r-{n}") for i in range(70) for n in (i, i + 1)]
    hub = [(f"S{i % 7}", f"h{i}", "00hub") for i in range(300)]
    rows = [*chain, *hub, ("A", "alone", "x1"), (" A ", " alone ", "X-1"), ("B", "none", None), (None, "x", "x1"), ("C", "", "x1"), ("D", "d", "--")]
    rng.shuffle(rows)
    got = {(r.dlnr, r.artnr): tuple(r)[2:] for r in interchange_groups(spark.createDataFrame(rows, "dlnr string, artnr string, refnr string")).collect()}
    expected = {("A", f"{i:03}"): ("A", "000", 70, 1) for i in range(70)}
    expected |= {(f"S{i % 7}", f"h{i}"): ("S0", "h0", 300, 7) for i in range(300)}
    expected[("A", "alone")] = ("A", "alone", 1, 1)
    assert got == expected


def test_parts_of_a_vehicle(spark):
    fits = {"vknzielart": "002", "vknzielnr": "0012", "genartnr": "7", "dlnr": "9", "artnr": "b"}
    rows = [
        ("t400", fits), ("t400", fits), ("t400", fits | {"vknzielart": "2", "dlnr": "10", "artnr": "a"}), ("t400", fits | {"vknzielart": "16"}), ("t400", fits | {"genartnr": " x "}),
        ("t120", {"ktypnr": "12", "bez": " Coupé "}), ("t120", {"ktypnr": "012", "bez": "Cabrio"}), ("t120", {"ktypnr": "12", "bez": "  "}),
    ]
    got = sorted(vehicle_parts(spark.createDataFrame(rows, "table_name string, fields map<string, string>")).collect())
    assert [tuple(r)[:4] for r in got] == [(2, 12, 7, ["Cabrio", "Coupé"]), (16, 12, 7, [])]
    assert [tuple(p) for p in got[0].parts] == [("10", "a"), ("9", "b")]
