"""Jobs against their DuckDB reference statements, on the small folder and
on the folder with nulls, repeated rows and repeated keys."""

import duckdb
import pytest

from lineforge import jobs


def duck(folder):
    con = duckdb.connect()
    import os

    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def canon(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    want = canon(duck(folder).execute(jobs.REFERENCE_SQL[name]).fetchall())
    got = canon(tuple(r) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == want
