"""Record layouts as data.

A layout says where each column sits in a fixed-width line. Layouts come
from four places, and every one of them ends up as the same frozen spec that
yields Spark ``Column`` expressions over the line:

* the position map, a multi-table CSV of absolute slices
  (:func:`scan_position_map`);
* types and a record length only, fitted into contiguous slices
  (:func:`fitted_layout`);
* the built-in layouts of a few record types (:data:`BUILTIN_LAYOUTS`);
* widths derived from the target table's column types
  (:func:`widths_layout`).

Offsets are plain literals in the generated expressions, so Catalyst folds
them and whole-stage codegen slices every line in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.text import lstrip_ws, strip_or_null, strip_ws, trim_keep_padding


@dataclass(frozen=True)
class Slice:
    name: str
    start: int  # 0-based, in characters
    length: int

    def of(self, line: Column) -> Column:
        return F.substring(line, self.start + 1, self.length)


@dataclass(frozen=True)
class FixedLayout:
    """Absolute slices plus a length rule: ``exact`` lines must have exactly
    ``min_len`` characters, otherwise at least ``min_len``. With
    ``blank_to_null`` a slice that trims to '' becomes NULL; otherwise an
    all-whitespace slice keeps its padding."""

    kind: str
    slices: tuple[Slice, ...]
    min_len: int
    exact: bool
    blank_to_null: bool = False

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(s.name for s in self.slices)

    def accepts(self, line: Column) -> Column:
        n = F.length(line)
        return n == self.min_len if self.exact else n >= self.min_len

    def reject_reason(self) -> str:
        return "wrong_length" if self.exact else "too_short"

    def raw(self, line: Column) -> dict[str, Column]:
        return {s.name: s.of(line) for s in self.slices}

    def values(self, line: Column) -> dict[str, Column]:
        trim = strip_or_null if self.blank_to_null else trim_keep_padding
        return {name: trim(c) for name, c in self.raw(line).items()}


@dataclass(frozen=True)
class SupplierDescriptionLayout:
    """The variable description record: after removing leading whitespace, a
    19-character prefix (beznr 9, sprachnr 3, dlnr 4, sa 3), free text up to
    the last character, and the last character as the delete flag."""

    kind: str = "supplier"
    names: tuple[str, ...] = ("beznr", "sprachnr", "dlnr", "sa", "bez", "lflag")
    min_len: int = 20

    def accepts(self, line: Column) -> Column:
        return F.length(lstrip_ws(line)) >= self.min_len

    def reject_reason(self) -> str:
        return "too_short"

    def raw(self, line: Column) -> dict[str, Column]:
        rec = lstrip_ws(line)
        n = F.length(rec)
        return {
            "beznr": F.substring(rec, 1, 9),
            "sprachnr": F.substring(rec, 10, 3),
            "dlnr": F.substring(rec, 13, 4),
            "sa": F.substring(rec, 17, 3),
            "bez": F.substring(rec, F.lit(20), n - F.lit(20)),
            "lflag": F.substring(rec, n, 1),
        }

    def values(self, line: Column) -> dict[str, Column]:
        raw = self.raw(line)
        out = {k: strip_or_null(v) for k, v in raw.items() if k != "lflag"}
        out["lflag"] = raw["lflag"]
        return out


def _slices(spec: str) -> tuple[Slice, ...]:
    """Parse 'name start+length, ...' into slices."""
    out = []
    for part in spec.split(","):
        name, pos = part.split()
        start, length = pos.split("+")
        out.append(Slice(name, int(start), int(length)))
    return tuple(out)


# Built-in layouts of the record types whose positions are fixed by the
# format (0-based start+length, in characters).
DESCRIPTION_STANDARD = FixedLayout(
    "standard",
    _slices("reserviert 0+22, dlnr 22+4, sa 26+3, beznr 29+9, sprachnr 38+3, bez 41+60, lflag 101+1"),
    102,
    exact=True,
    blank_to_null=True,
)
DESCRIPTION_SUPPLIER = SupplierDescriptionLayout()
BUILTIN_LAYOUTS: dict[str, FixedLayout] = {
    "t203": FixedLayout(
        "builtin",
        _slices(
            "artnr 0+22, dlnr 22+4, sa 26+3, khernr 29+6, refnr_raw 35+22, referenzinfo 57+3, "
            "exclude 60+1, additiv 61+1, sort 62+5, lkz 67+3, lflag 70+1"
        ),
        71,
        exact=True,
    ),
    "t204": FixedLayout(
        "builtin",
        _slices("artnr 0+22, dlnr 22+4, sa 26+3, ersatznr_raw 29+22, sort 51+5, lflag 56+5"),
        61,
        exact=True,
    ),
    "t209": FixedLayout(
        "builtin",
        _slices("artnr 0+22, dlnr 22+4, sa 26+3, lkz 29+3, exclude 32+1, eannr 33+13, lflag 46+1"),
        48,
        exact=True,
    ),
}
# The delivery header record.
HEADER_LAYOUT = FixedLayout(
    "widths",
    _slices(
        "dlnr 0+4, sa 4+3, release 7+4, datum 11+8, kzvoll 19+1, khernr 20+6, marke 26+20, "
        "referenzdat 46+4, reserviert 50+4, format 54+3, lflag 57+1"
    ),
    58,
    exact=True,
)
# The criteria record (t210) and the linkage record (t400) by absolute
# position, with their minimum lengths.
CRITERIA_LAYOUT = FixedLayout(
    "map",
    _slices("artnr 0+22, dlnr 22+4, sa 26+3, kritnr 29+4, kritwert 33+30, sortnr 63+3, lflag 66+1"),
    67,
    exact=False,
)
LINKAGE_LAYOUT = FixedLayout(
    "map",
    _slices(
        "artnr 0+22, dlnr 22+4, sa 26+3, genartnr 29+5, vknzielart 34+3, vknzielnr 37+9, lfdnr 46+9, lflag 55+1"
    ),
    56,
    exact=False,
)
# Expected record length of each record type, in characters.
RECORD_LENGTHS = {
    "t001": 58, "t030": 102, "t040": 41, "t042": 20, "t120": 32, "t200": 39, "t203": 71,
    "t204": 61, "t209": 48, "t210": 67, "t211": 35, "t232": 47, "t400": 56,
}
# The address record's first-per-key layout.
ADDRESS_LAYOUT = FixedLayout("map", _slices("dlnr 0+4, sa 4+3, adressart 7+3, name 10+30, lflag 40+1"), 41, exact=False)


# --- composite keys -------------------------------------------------------


@dataclass(frozen=True)
class CompositeKey:
    """A stored key built from slices that the line does not carry itself.
    ``trimmed`` keys use the trimmed values, the others the raw slices;
    ``pad_to`` right-pads the key and rejects a longer one."""

    column: str
    parts: tuple[str, ...]
    trimmed: bool = False
    prefix: Mapping[str, int] = field(default_factory=dict)
    pad_to: int | None = None

    def build(self, raw: Mapping[str, Column], values: Mapping[str, Column]) -> Column | None:
        src = values if self.trimmed else raw
        if any(p not in src for p in self.parts):
            return None
        cols = [F.substring(src[p], 1, self.prefix[p]) if p in self.prefix else src[p] for p in self.parts]
        key = F.concat(*cols)
        if self.pad_to is not None:
            key = F.when(F.length(key) <= self.pad_to, F.rpad(key, self.pad_to, " "))
        return key

    def buildable(self, layout) -> bool:
        if any(p not in layout.names for p in self.parts):
            return False
        if isinstance(layout, FixedLayout):
            widths = {s.name: s.length for s in layout.slices}
            return all(widths[p] >= n for p, n in self.prefix.items())
        return True


COMPOSITE_KEYS: dict[str, CompositeKey] = {
    "t203": CompositeKey("artnr_dlnr_khernr_refnr_sort", ("artnr", "dlnr", "khernr", "refnr_raw", "sort"), trimmed=True),
    "t204": CompositeKey("ersatznr_artnr_dlnr", ("ersatznr_raw", "artnr", "dlnr")),
    "t209": CompositeKey("artnr_dlnr_lkz_eannr", ("artnr", "dlnr", "lkz", "eannr")),
    "t210": CompositeKey("artnr_dlnr_sortnr", ("artnr", "dlnr", "kritnr"), prefix={"kritnr": 3}),
    "t211": CompositeKey("artnr_dlnr_genartnr", ("artnr", "dlnr", "genartnr")),
    "t232": CompositeKey("artnr_dlnr_sortnr", ("artnr", "dlnr", "sortnr"), pad_to=29),
    "t400": CompositeKey(
        "artnr_dlnr_genartnr_vknzielart_vknzielnr_lfdnr",
        ("artnr", "dlnr", "genartnr", "vknzielart", "vknzielnr", "lfdnr"),
    ),
}
# Columns that copy a delivered value before normalisation rewrites it.
ALIASES: dict[str, dict[str, str]] = {"t203": {"refnr": "refnr_raw"}, "t204": {"ersatznr": "ersatznr_raw"}}
# Columns the line never carries: filled after loading.
DERIVED_COLUMNS: dict[str, tuple[str, ...]] = {"t200": ("artnr_raw",), "t203": ("refnr",), "t204": ("ersatznr",)}
# Columns whose blank value is stored as '' rather than padding or NULL.
FORCE_EMPTY: dict[str, tuple[str, ...]] = {"t042": ("lkz",)}
# Tables that keep only the first record per key within a file.
FIRST_PER_KEY: dict[str, tuple[str, ...]] = {"t040": ("adressart", "dlnr")}


# --- the catalogue of target tables ---------------------------------------


@dataclass(frozen=True)
class ColumnDef:
    table: str
    name: str
    ordinal: int
    data_type: str
    char_max_len: int | None
    precision: int | None
    scale: int | None
    nullable: bool
    pk_position: int | None
    ref_table: str | None
    ref_column: str | None

    @property
    def is_vector(self) -> bool:
        return self.data_type == "tsvector"


@dataclass(frozen=True)
class Catalog:
    """Target-table metadata, read once from the column catalogue."""

    columns: Mapping[str, tuple[ColumnDef, ...]]

    @classmethod
    def from_table(cls, table_columns: DataFrame) -> Catalog:
        by_table: dict[str, list[ColumnDef]] = {}
        for r in table_columns.collect():
            by_table.setdefault(r.table_name, []).append(
                ColumnDef(
                    r.table_name,
                    r.column_name,
                    r.ordinal,
                    r.data_type,
                    r.char_max_len,
                    r.numeric_precision,
                    r.numeric_scale,
                    bool(r.is_nullable),
                    r.pk_position,
                    r.ref_table,
                    r.ref_column,
                )
            )
        return cls({t: tuple(sorted(cs, key=lambda c: c.ordinal)) for t, cs in by_table.items()})

    @property
    def tables(self) -> list[str]:
        return sorted(self.columns)

    def column_names(self, table: str) -> list[str]:
        return [c.name for c in self.columns[table] if not c.is_vector]

    def primary_key(self, table: str) -> list[str]:
        pk = [c for c in self.columns.get(table, ()) if c.pk_position is not None]
        return [c.name for c in sorted(pk, key=lambda c: c.pk_position)]

    def has_column(self, table: str, name: str) -> bool:
        return any(c.name == name for c in self.columns.get(table, ()))

    def line_columns(self, table: str) -> list[ColumnDef]:
        """Columns a fixed-width or delimited line carries: all but search
        vectors, composite keys and derived columns."""
        key = COMPOSITE_KEYS.get(table)
        skip = set(DERIVED_COLUMNS.get(table, ()))
        if key:
            skip.add(key.column)
        return [c for c in self.columns[table] if not c.is_vector and c.name not in skip]


# Characters a column of each integer type takes in a fixed-width line.
INTEGER_WIDTHS = {"smallint": 5, "integer": 9, "bigint": 18}
# Characters of a numeric column without a declared precision.
DEFAULT_NUMERIC_WIDTH = 10


def type_width(c: ColumnDef) -> int:
    if c.data_type in ("varchar", "char", "character varying", "character"):
        if c.char_max_len is None:
            raise ValueError(f"{c.table}.{c.name}: character column without a length")
        return c.char_max_len
    if c.data_type in INTEGER_WIDTHS:
        return INTEGER_WIDTHS[c.data_type]
    if c.data_type == "numeric":
        return c.precision or DEFAULT_NUMERIC_WIDTH
    raise ValueError(f"{c.table}.{c.name}: type {c.data_type} has no fixed width")


def widths_layout(catalog: Catalog, table: str) -> FixedLayout | None:
    """Contiguous slices in column order, widths from the column types; the
    line must be exactly as long as their sum. None when a type has no width."""
    try:
        widths = [(c.name, type_width(c)) for c in catalog.line_columns(table)]
    except ValueError:
        return None
    slices, pos = [], 0
    for name, w in widths:
        slices.append(Slice(name, pos, w))
        pos += w
    return FixedLayout("widths", tuple(slices), pos, exact=True)


# --- the position map -----------------------------------------------------

_INT = r"^[+-]?[0-9]+$"


def scan_position_map(layout_fields: DataFrame) -> DataFrame:
    """Usable slices and the minimum line length per table.

    A row is usable when column, start and length are present, start and
    length are integers and length > 0; for a repeated (table, column) the
    usable row with the highest row number wins. The minimum length is the
    larger of the table's record length and its furthest slice end."""
    lf = layout_fields.select(
        "row_no",
        F.lower(strip_ws("table_name")).alias("table_name"),
        strip_ws("db_column_name").alias("column_name"),
        strip_ws("pos_0based_start").alias("start_s"),
        strip_ws("field_length").alias("length_s"),
        strip_ws("pdf_record_length").alias("reclen_s"),
    )
    record_length = (
        lf.filter(F.col("reclen_s").rlike("^[0-9]+$"))
        .groupBy("table_name")
        .agg(F.max(F.col("reclen_s").cast("int")).alias("record_length"))
    )
    usable = (
        lf.filter(
            (F.col("column_name") != "")
            & F.col("start_s").rlike(_INT)
            & F.col("length_s").rlike(_INT)
        )
        .withColumn("start", F.col("start_s").cast("int"))
        .withColumn("length", F.col("length_s").cast("int"))
        .filter(F.col("length") > 0)
    )
    winners = usable.groupBy("table_name", "column_name").agg(
        F.max_by(F.struct("start", "length"), "row_no").alias("w")
    ).select("table_name", "column_name", "w.start", "w.length")
    ends = winners.groupBy("table_name").agg(F.max(F.col("start") + F.col("length")).alias("max_end"))
    return (
        winners.join(ends, "table_name")
        .join(record_length, "table_name", "left")
        .select(
            "table_name",
            "column_name",
            "start",
            "length",
            F.greatest(F.coalesce("record_length", F.lit(0)), "max_end").cast("int").alias("min_len"),
        )
    )


def map_layouts(position_map: DataFrame) -> dict[str, FixedLayout]:
    """Map-driven layouts, one per table with usable rows."""
    by_table: dict[str, list] = {}
    for r in position_map.collect():
        by_table.setdefault(r.table_name, []).append(r)
    out = {}
    for t, rows in by_table.items():
        rows.sort(key=lambda r: (r.start, r.column_name))
        out[t] = FixedLayout("map", tuple(Slice(r.column_name, r.start, r.length) for r in rows), rows[0].min_len, exact=False)
    return out


_CHAR_TYPE = re.compile(r"^(?:varchar|char)\((\d+)\)$")
_NUMERIC_TYPE = re.compile(r"^numeric\((\d+)(?:,\s*\d+)?\)$")
_FIT_INTEGER_WIDTHS = {"integer": 9, "bigint": 18, "smallint": 5}


def _fit_width(pg_type: str) -> int | None:
    t = pg_type.strip().lower()
    if t in _FIT_INTEGER_WIDTHS:
        return _FIT_INTEGER_WIDTHS[t]
    m = _CHAR_TYPE.match(t) or _NUMERIC_TYPE.match(t)
    return int(m.group(1)) if m else None


def fit_slices(rows: list[tuple[int, str, str]], record_length: int | None) -> tuple[Slice, ...] | None:
    """Contiguous slices from ``(ordinal, column, pg_type)`` rows. When the
    widths' sum differs from the record length, the single integer column
    absorbs the difference and must stay at least one character wide."""
    widths = []
    for ordinal, name, pg_type in sorted(rows):
        w = _fit_width(pg_type or "")
        if w is None:
            return None
        widths.append([name, w, (pg_type or "").strip().lower() in _FIT_INTEGER_WIDTHS])
    if record_length is not None:
        gap = record_length - sum(w for _, w, _ in widths)
        if gap:
            ints = [w for w in widths if w[2]]
            if len(ints) != 1 or ints[0][1] + gap < 1:
                return None
            ints[0][1] += gap
    slices, pos = [], 0
    for name, w, _ in widths:
        slices.append(Slice(name, pos, w))
        pos += w
    return tuple(slices)


def fitted_layouts(layout_fields: DataFrame) -> dict[str, FixedLayout]:
    """Layouts of tables the map describes by types and record length only."""
    rows = layout_fields.select(
        F.lower(strip_ws("table_name")).alias("t"),
        strip_ws("db_column_name").alias("c"),
        strip_ws("db_column_ordinal").alias("o"),
        "pg_type",
        strip_ws("pdf_record_length").alias("rl"),
        strip_ws("pos_0based_start").alias("s"),
        strip_ws("field_length").alias("l"),
    ).collect()
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r.t, []).append(r)
    out = {}
    for t, rs in by_table.items():
        if any((r.s or "") != "" and (r.l or "") != "" for r in rs):
            continue
        if not all(re.match(_INT, r.o or "") for r in rs):
            continue
        lengths = [int(r.rl) for r in rs if (r.rl or "").isdigit()]
        record_length = max(lengths) if lengths else None
        slices = fit_slices([(int(r.o), r.c, r.pg_type) for r in rs], record_length)
        if slices:
            min_len = record_length if record_length is not None else sum(s.length for s in slices)
            out[t] = FixedLayout("fitted", slices, min_len, exact=False)
    return out


def fitted_layout(layout_fields: DataFrame, table: str) -> FixedLayout | None:
    return fitted_layouts(layout_fields).get(table)


KeyBuilder = Callable[[Mapping[str, Column], Mapping[str, Column]], Column | None]
