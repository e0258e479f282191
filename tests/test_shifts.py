"""Layout shifts found in made-up records with more characters before one column."""

import random

import pytest

from lineforge.operators.layouts import FixedLayout, Slice
from lineforge.operators.shifts import find_layout_shifts

LAYOUT = FixedLayout("widths", (Slice("artnr", 0, 8), Slice("dlnr", 8, 4), Slice("menge", 12, 5), Slice("name", 17, 10), Slice("lflag", 27, 1)), 28, exact=True)


def records(supplier, n, seed):
    rnd = random.Random(seed)
    for _ in range(n):
        artnr = f"{rnd.choice('ABC')}{rnd.randrange(10**rnd.randrange(2, 7))}"
        name = rnd.choice(["BOLT", "SCREW M8", "WASHER", "NUT"])
        yield f"{artnr:8}{supplier}{rnd.randrange(3000):05}{name:10}{rnd.choice('0001')}"


@pytest.fixture(scope="module")
def known(spark):
    lines = [("t900", line) for s in ("1001", "1002", "0417") for line in records(s, 200, int(s))]
    return spark.createDataFrame([*lines, ("t900", "cut short"), ("t900", None), ("t901", "another table")], "table_name string, line string")


def shifts(spark, known, lines):
    df = spark.createDataFrame(lines, "id string, table_name string, line string")
    return {r.id: (r.lines, r["shift"], r.position, r.column_name) for r in find_layout_shifts(df, known, {"t900": LAYOUT}).collect()}


@pytest.mark.parametrize("filler", [" ", "0", "X"])
def test_new_characters_are_found_before_every_column(spark, known, filler):
    lines, expected = [], {}
    for i, (start, name) in enumerate([*[(s.start, s.name) for s in LAYOUT.slices], (28, None)]):
        for width in (1, 3):
            supplier = f"{20 + i}{width:02}"
            lines += [(supplier, "t900", line[:start] + filler * width + line[start:]) for line in records(supplier, 150, i)]
            expected[supplier] = (150, width, start, name)
    found = shifts(spark, known, lines)
    assert found.keys() == expected.keys()
    for supplier, (n, width, start, name) in expected.items():
        assert found[supplier][:2] == (n, width)
        # Another place is as good where taking the characters out there mends the lines.
        at, own = found[supplier][2], [line for s, _, line in lines if s == supplier]
        mended = sum(line[:at] + line[at + width :] == line[:start] + line[start + width :] for line in own)
        assert mended >= 0.95 * n, (supplier, found[supplier], (start, name))


def test_records_of_todays_length_shorter_ones_and_odd_lines(spark, known):
    same = [("3001", "t900", line) for line in records("3001", 20, 1)]
    shorter = [("3002", "t900", line[:-2]) for line in records("3002", 20, 2)]
    wider = [("3003", "t900", line[:12] + " " + line[12:]) for line in records("3003", 60, 3)]
    odd = [("3003", "t900", "x" * 5000), ("3003", "t900", ""), ("3003", "t900", None), (None, "t900", "x"), ("3003", "t901", "x"), ("3004", "t900", None)]
    assert shifts(spark, known, same + shorter + wider + wider[:1] + odd) == {
        "3001": (20, 0, None, None), "3002": (20, -2, None, None), "3003": (62, 1, 12, "menge"),
    }


def test_no_lines(spark, known):
    assert shifts(spark, known, []) == {}
