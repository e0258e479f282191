"""Specification labels and the columns they belong to. Labels, columns and aliases are
made up; each line says which column is expected, and by which rule."""

import pytest

from lineforge.operators.matching import match_by_folded_name

COLUMNS = {"parts": ["art_nr", "Größe", "weight", "bez", "lflag", "exclude"], "plain": ["note"]}
ALIASES = [(1, "gewicht", "weight"), (2, "mass", "art_nr"), (3, "mass", "weight"), (4, "colour", "paint")]
EXPECTED = [
    ("parts", "Article number  Art-Nr.", "art_nr", "match_old_name"),
    ("parts", "ART NR", "art_nr", "match_english_name"),
    ("parts", "Weight  Art Nr", "art_nr", "match_old_name"),
    ("parts", "Art Nr  weight", "art_nr", "match_english_name"),
    ("parts", "Size   GRÖSSE", None, "unmatched"),
    ("parts", "Size   GRÖße", "Größe", "match_old_name"),
    ("parts", "Load  Ge  wicht", "weight", "match_alias"),
    ("parts", "Mass", "art_nr", "match_alias"),
    ("parts", "Colour", None, "unmatched"),
    ("parts", "Term", "bez", "heuristic_term_bez"),
    ("parts", "Terminology (Bez.)  x", "bez", "heuristic_term_bez"),
    ("parts", "Terms", None, "unmatched"),
    ("parts", "Flag  Lösch-Kennzeichen", "lflag", "heuristic_delete_flag"),
    ("parts", "Flag  Delete flag 2", "lflag", "heuristic_delete_flag"),
    ("parts", "Delete flag", None, "unmatched"),
    ("parts", "Exclude", "exclude", "match_english_name"),
    ("parts", "--  !!", None, "unmatched"),
    ("plain", "Term", None, "unmatched"),
    ("plain", "Weight", None, "unmatched"),
    ("absent", "Note", None, "unmatched"),
]


@pytest.fixture(scope="module")
def matched(spark):
    fields = spark.createDataFrame([(i, t, label) for i, (t, label, _, _) in enumerate(EXPECTED)], "field_id long, table_name string, label string")
    columns = spark.createDataFrame([(t, c, i) for t, names in COLUMNS.items() for i, c in enumerate(names)], "table_name string, column_name string, ordinal int")
    aliases = spark.createDataFrame(ALIASES, "alias_id long, alias string, column_name string")
    return {r.field_id: (r.column_name, r.rule) for r in match_by_folded_name(fields, columns, aliases).collect()}


@pytest.mark.parametrize("number", range(len(EXPECTED)), ids=[e[1] for e in EXPECTED])
def test_label(matched, number):
    assert matched[number] == EXPECTED[number][2:]
