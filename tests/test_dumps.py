"""Dumps made up for the test, with rows that look like statements or escapes."""

import gzip

import pytest
from pyspark.sql.types import StructType

from lineforge.sources.dumps import read_dump, restore_dump

DUMP = r"""SET transaction_timeout = 0;
COPY old.notes (body) FROM stdin;
COPY old.parts (id, name) FROM stdin;
SET search_path = old;

\N
\\N
a\\tb\tc\\\\\nd\re
\.

COPY "old"."parts" (id, "name") FROM stdin;
1	old.parts
2	
3	\N
3	\N
4	 Größe 
\.
COPY old.empty (id) FROM stdin;
\.
SELECT 1;
"""
NOTES = ["COPY old.parts (id, name) FROM stdin;", "SET search_path = old;", "", None, "\\N", "a\\tb\tc\\\\\nd\re"]


@pytest.fixture(params=["dump.sql", "dump.sql.gz"])
def dump(request, tmp_path):
    content = DUMP.encode()
    (tmp_path / request.param).write_bytes(gzip.compress(content) if request.param.endswith("gz") else content)
    return str(tmp_path / request.param)


def test_every_value_comes_back(spark, dump):
    rows = read_dump(spark, dump).collect()
    assert sorted((r.fields["body"] for r in rows if r.table_name == "notes"), key=str) == sorted(NOTES, key=str)
    assert {(r.schema_name, r.table_name) for r in rows} == {("old", "notes"), ("old", "parts")}


def test_tables_are_restored_with_their_types(spark, dump, tmp_path):
    types = {"parts": StructType.fromDDL("id int, name string"), "empty": StructType.fromDDL("id bigint")}
    tables = restore_dump(spark, dump, types, str(tmp_path / "new"))
    assert tables["parts"].schema == types["parts"] and tables["empty"].schema == types["empty"]
    assert sorted(map(tuple, tables["parts"].collect()), key=str) == sorted([(1, "old.parts"), (2, ""), (3, None), (3, None), (4, " Größe ")], key=str)
    assert tables["empty"].count() == 0


def test_a_dump_that_is_cut_off_is_refused(spark, tmp_path):
    (tmp_path / "cut.sql").write_text("COPY old.parts (id) FROM stdin;\n1\n2\n")
    with pytest.raises(ValueError, match="ends within the rows"):
        read_dump(spark, str(tmp_path / "cut.sql"))
