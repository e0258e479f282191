"""Jobs without a SQL statement, checked against plain-Python versions of
the same rules over whole folders, including the one with odd rows."""

import csv
import json

import pandas as pd
import pytest

from lineforge import jobs
from lineforge.functions.text import WHITESPACE


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def frame(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


def data_files(spark, folder):
    f = frame(spark, folder, "delivery_files").drop_duplicates("file_id")
    seg = f["member"].fillna("").str.split("/").str[-1]
    f = f[seg.str.fullmatch(r"[0-9]{3}\.[0-9]{4}")].copy()
    f["table_name"] = "t" + seg[f.index].str[:3]
    return f


def lines_of(spark, folder):
    lines = frame(spark, folder, "record_lines")
    return lines.merge(data_files(spark, folder), on="file_id")


def test_delimited_against_csv_module(spark, folder):
    lines = lines_of(spark, folder)
    lines = lines[(lines.root == "/landing/delimited") & lines.table_name.isin(["t040", "t042"])]
    want_ok, want_bad = set(), {}
    for r in lines.itertuples():
        if r.line.strip(WHITESPACE) == "":
            continue
        fields = next(csv.reader([r.line], delimiter=";", quotechar='"', doublequote=True))
        if len(fields) == 5:
            want_ok.add((r.file_id, r.line_no, *fields))
        else:
            want_bad[(r.file_id, r.line_no)] = len(fields)
    got_ok = {tuple(x)[:2] + tuple(x)[3:] for x in jobs.scan_delimited(spark, folder).collect()}
    got_bad = {(x.file_id, x.line_no): x.field_count for x in jobs.reject_field_count(spark, folder).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_variable_descriptions_against_python(spark, folder):
    lines = lines_of(spark, folder)
    lines = lines[(lines.root != "/landing/delimited") & (lines.table_name == "t030")]
    want = set()
    for r in lines.itertuples():
        if r.line.strip(WHITESPACE) == "":
            continue
        rec = r.line.lstrip(WHITESPACE)
        if len(rec) < 20:
            continue
        cut = [rec[0:9], rec[9:12], rec[12:16], rec[16:19], rec[19:-1]]
        want.add((r.file_id, r.line_no, *[(c.strip(WHITESPACE) or None) for c in cut], rec[-1]))
    got = {tuple(x) for x in jobs.scan_t030_variable(spark, folder).collect()}
    assert got == want


def test_job_status_against_python_fold(spark, folder):
    ev = frame(spark, folder, "job_events").drop_duplicates()
    got = {r.job_id: r for r in jobs.job_status(spark, folder).collect()}
    assert set(got) == set(ev.job_id)
    for job_id, g in ev.groupby("job_id"):
        g = g.sort_values("seq")
        first = g[g.seq == 1].iloc[0]
        r = got[job_id]
        assert r.kind == json.loads(first.detail).get("kind")
        non_null = g[g.status.notna()]
        assert r.status == (non_null.iloc[-1].status if len(non_null) else None)
        assert r.phase == g.iloc[-1].phase
        assert r.events == g.seq.nunique()
        errors = g[g.phase == "error"]
        assert r.errors == list(errors.detail)
        done = g[g.phase == "done"]
        total = json.loads(done.iloc[-1].detail).get("total_rows") if len(done) else None
        assert r.total_rows == total


def test_reject_summary_against_rejects(spark, folder):
    summary = {r.file_id: r for r in jobs.reject_summary(spark, folder).collect()}
    fixed = [(*tuple(r), 120) for r in jobs.reject_bad_length(spark, folder).select("file_id", "line_no", "line").collect()]
    delim = [(*tuple(r), 200) for r in jobs.reject_field_count(spark, folder).select("file_id", "line_no", "line").collect()]
    rejects = pd.DataFrame(fixed + delim, columns=["file_id", "line_no", "line", "cut"])
    for file_id, g in rejects.groupby("file_id"):
        r = summary[file_id]
        assert r.rejected == len(g)
        first = g.sort_values("line_no").head(5)
        assert r.reject_samples == [line[:cut] for line, cut in zip(first.line, first.cut)]
    assert sum(r.rejected for r in summary.values()) == len(rejects)


def test_reject_reasons_add_up(spark, folder):
    got = {(r.supplier, r.table_name, r.reject_reason): r.lines for r in jobs.reject_reasons_by_supplier(spark, folder).collect()}
    fixed = jobs.reject_bad_length(spark, folder).count()
    delim = jobs.reject_field_count(spark, folder).count()
    assert sum(got.values()) == fixed + delim
    assert sum(v for k, v in got.items() if k[2] == "field_count") == delim


def test_key_collisions_against_python(spark, folder):
    parsed = jobs.parse_records(spark, folder).collect()
    cols = frame(spark, folder, "table_columns")
    pks = {t: list(g.dropna(subset=["pk_position"]).sort_values("pk_position").column_name) for t, g in cols.groupby("table_name")}
    from collections import Counter

    counts = Counter()
    for r in parsed:
        pk = pks.get(r.table_name) or []
        if pk and all(r.fields.get(c) is not None for c in pk):
            counts[(r.table_name, tuple(r.fields[c] for c in pk))] += 1
    want = {}
    for (t, _), n in counts.items():
        if n > 1:
            k, lines = want.get(t, (0, 0))
            want[t] = (k + 1, lines + n)
    got = {r.table_name: (r.repeated_keys, r.lines) for r in jobs.key_collisions(spark, folder).collect()}
    assert got == want
