"""Rendering records into fixed-width lines and parsing them back gives the
same values. The records are generated and made up for the test."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lineforge.operators import layouts as L
from lineforge.operators.records import builtin_parser

LAYOUT = L.BUILTIN_LAYOUTS["t203"]
# Letters, digits, inner blanks and a few non-ASCII letters; no value starts
# or ends with whitespace, so trimming gives the value back.
ALPHABET = st.sampled_from(list("ABCXYZabc0123456789-/.äöüß€"))


def value(width):
    return st.lists(ALPHABET, min_size=1, max_size=width).map("".join).flatmap(
        lambda v: st.just(v) if len(v) < 3 else st.sampled_from([v, v[0] + " " + v[2:]])
    )


record = st.fixed_dictionaries({s.name: value(s.length) for s in LAYOUT.slices})


def render(rec):
    return "".join(rec[s.name].ljust(s.length)[: s.length] for s in LAYOUT.slices)


@settings(max_examples=10, deadline=None)
@given(st.lists(record, min_size=1, max_size=20))
def test_render_then_parse_is_identity(spark, recs):
    lines = [render(r) for r in recs]
    df = spark.createDataFrame(
        [(1, i + 1, "t203", False, ln) for i, ln in enumerate(lines)],
        "file_id long, line_no long, table_name string, delimited boolean, line string",
    )
    got = sorted(builtin_parser("t203", LAYOUT).parse(df).collect(), key=lambda r: r.line_no)
    assert len(got) == len(recs)
    for r, rec in zip(got, recs):
        for s in LAYOUT.slices:
            assert r[s.name] == rec[s.name].strip()
        key = "".join(rec[p].strip() for p in ("artnr", "dlnr", "khernr", "refnr_raw", "sort"))
        assert r.artnr_dlnr_khernr_refnr_sort == key
        assert r.refnr == r.refnr_raw
