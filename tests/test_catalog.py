"""Purge order on small made-up catalogues, including a reference cycle."""

from lineforge.operators.layouts import Catalog, ColumnDef
from lineforge.plans.maintenance import purge_depths


def col(table, name, ref=None):
    return ColumnDef(table, name, 1, "varchar", 4, None, None, True, None, ref, "dlnr" if ref else None)


def test_depths_children_before_parents():
    cat = Catalog({
        "head": (col("head", "dlnr"),),
        "art": (col("art", "dlnr", ref="head"),),
        "ref": (col("ref", "dlnr", ref="art"),),
        "alone": (col("alone", "x"),),
    })
    assert purge_depths(cat) == {"alone": 0, "art": 1, "head": 2, "ref": 0}


def test_cycle_has_no_depth():
    cat = Catalog({
        "a": (col("a", "dlnr", ref="b"),),
        "b": (col("b", "dlnr", ref="a"),),
        "c": (col("c", "dlnr", ref="a"),),
        "d": (col("d", "x"),),
    })
    depths = purge_depths(cat)
    assert depths["a"] is None and depths["b"] is None
    assert depths["c"] == 0 and depths["d"] == 0
