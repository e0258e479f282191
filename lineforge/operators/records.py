"""Parsing fixed-width lines into column values.

Each table gets a :class:`TableParser`: an ordered list of layout variants,
the first whose selector matches a line deciding how that line is read.
Because a parser only produces ``Column`` expressions, all tables of a scan
are parsed by one projection (a CASE over the table name), so the lines are
read once however many tables they feed, and nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.text import empty_as_null, is_blank, is_printable_ascii, lstrip_ws, strip_ws
from lineforge.operators.layouts import (
    ALIASES,
    BUILTIN_LAYOUTS,
    COMPOSITE_KEYS,
    DESCRIPTION_STANDARD,
    DESCRIPTION_SUPPLIER,
    FORCE_EMPTY,
    Catalog,
    FixedLayout,
    SupplierDescriptionLayout,
    fitted_layouts,
    map_layouts,
    scan_position_map,
    widths_layout,
)

Layout = FixedLayout | SupplierDescriptionLayout


@dataclass(frozen=True)
class Variant:
    layout: Layout
    selects: Callable[[Column], Column] | None = None  # None: every remaining line


def length_is(n: int) -> Callable[[Column], Column]:
    return lambda line: F.length(line) == n


@dataclass(frozen=True)
class TableParser:
    table: str
    variants: tuple[Variant, ...]
    empty_as_null: bool = True
    derive: bool = True  # also make composite keys and aliases

    def _chosen(self, line: Column) -> list[Column]:
        chosen, taken = [], F.lit(False)
        for v in self.variants:
            sel = v.selects(line) if v.selects else F.lit(True)
            chosen.append(~taken & sel)
            taken = taken | sel
        return chosen

    def variant_values(self, v: Variant, line: Column) -> dict[str, Column]:
        """Column values of one variant: trimmed slices, force-empty columns,
        empty-as-NULL, the composite key and aliases."""
        raw = v.layout.raw(line)
        vals = v.layout.values(line)
        force = set(FORCE_EMPTY.get(self.table, ()))
        for c in force & set(raw):
            vals[c] = strip_ws(raw[c])
        key_def = COMPOSITE_KEYS.get(self.table)
        key = key_def.build(raw, vals) if key_def and key_def.buildable(v.layout) else None
        out = {k: (c if (k in force or not self.empty_as_null) else empty_as_null(c)) for k, c in vals.items()}
        if key is not None:
            out[key_def.column] = key
        for alias, src in ALIASES.get(self.table, {}).items():
            if src in out:
                out[alias] = out[src]
        return out

    def _static_ok(self, v: Variant) -> bool:
        """Whether the variant can build the table's composite key at all;
        slices are fixed, so a padded key's length is known in advance."""
        key_def = COMPOSITE_KEYS.get(self.table)
        if key_def is None:
            return True
        if not key_def.buildable(v.layout):
            return False
        if key_def.pad_to is not None and isinstance(v.layout, FixedLayout):
            widths = {s.name: s.length for s in v.layout.slices}
            return sum(min(widths[p], key_def.prefix.get(p, widths[p])) for p in key_def.parts) <= key_def.pad_to
        return True

    def variant_index(self, line: Column) -> Column:
        """Index of the variant that reads the line."""
        expr = None
        for i, v in enumerate(self.variants[:-1]):
            sel = v.selects(line) if v.selects else F.lit(True)
            expr = F.when(sel, F.lit(i)) if expr is None else expr.when(sel, F.lit(i))
        last = F.lit(len(self.variants) - 1)
        return last if expr is None else expr.otherwise(last)

    def _by_variant(self, idx: Column, build: Callable[[int, Variant], Column]) -> Column:
        if len(self.variants) == 1:
            return build(0, self.variants[0])
        expr = None
        for i, v in enumerate(self.variants):
            expr = F.when(idx == i, build(i, v)) if expr is None else expr.when(idx == i, build(i, v))
        return expr

    def accepts_at(self, idx: Column, line: Column) -> Column:
        return self._by_variant(idx, lambda i, v: v.layout.accepts(line) if self._static_ok(v) else F.lit(False))

    def reason_at(self, idx: Column, line: Column) -> Column:
        return self._by_variant(
            idx, lambda i, v: F.lit(v.layout.reject_reason()) if self._static_ok(v) else F.lit("bad_key")
        )

    def layout_at(self, idx: Column) -> Column:
        return self._by_variant(idx, lambda i, v: F.lit(v.layout.kind))

    def fields_at(self, idx: Column, line: Column) -> Column:
        def build(i: int, v: Variant) -> Column:
            vals = self.variant_values(v, line)
            return F.create_map(*[x for k, c in vals.items() for x in (F.lit(k), c.cast("string"))])

        return self._by_variant(idx, build)

    def accepts(self, line: Column) -> Column:
        return self.accepts_at(self.variant_index(line), line)

    def reject_reason(self, line: Column) -> Column:
        return self.reason_at(self.variant_index(line), line)

    def layout_name(self, line: Column) -> Column:
        return self.layout_at(self.variant_index(line))

    def names(self) -> list[str]:
        seen: dict[str, None] = {}
        probe = F.lit("")
        for v in self.variants:
            for k in self.variant_values(v, probe):
                seen.setdefault(k, None)
        return list(seen)

    def values(self, line: Column) -> dict[str, Column]:
        """Values per column name across variants (NULL where a variant
        lacks the column)."""
        per_variant = [self.variant_values(v, line) for v in self.variants]
        chosen = self._chosen(line)
        out = {}
        for name in self.names():
            expr = None
            for ch, vals in zip(chosen, per_variant):
                if name in vals:
                    expr = F.when(ch, vals[name]) if expr is None else expr.when(ch, vals[name])
            out[name] = expr
        return out

    def parse(self, lines: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
        """Accepted lines of this table as typed-as-text columns."""
        line = F.col("line")
        vals = self.values(line)
        return lines.filter(self.accepts(line)).select(*keep, *[c.alias(k) for k, c in vals.items()])


def builtin_parser(table: str, layout: Layout) -> TableParser:
    return TableParser(table, (Variant(layout),))


# Trimming modes of a slice in a layout spec.
KEEP_PADDING, BLANK_TO_NULL, STRIP, UNTRIMMED = 0, 1, 2, 3


def _variant_spec(parser: TableParser, v: Variant) -> dict:
    """A layout variant as plain data: slice names, 1-based starts, lengths
    and trimming modes, aliases included, the length rule and the composite
    key's parts. Start 0 means the last character; length -1 means up to, but
    excluding, the last character."""
    lay = v.layout
    force = set(FORCE_EMPTY.get(parser.table, ()))
    if isinstance(lay, SupplierDescriptionLayout):
        names = list(lay.names)
        starts, lens = [1, 10, 13, 17, 20, 0], [9, 3, 4, 3, -1, 1]
        modes = [BLANK_TO_NULL] * 5 + [UNTRIMMED]
        ltrim = True
        exact = False
    else:
        names = [sl.name for sl in lay.slices]
        starts = [sl.start + 1 for sl in lay.slices]
        lens = [sl.length for sl in lay.slices]
        base = BLANK_TO_NULL if lay.blank_to_null else KEEP_PADDING
        modes = [STRIP if n in force else base for n in names]
        ltrim = False
        exact = lay.exact
    key_def = COMPOSITE_KEYS.get(parser.table)
    key = None
    if parser.derive and key_def is not None and key_def.buildable(lay):
        key = {
            "name": key_def.column,
            "starts": [starts[names.index(p)] for p in key_def.parts],
            "lens": [min(lens[names.index(p)], key_def.prefix.get(p, 1 << 20)) for p in key_def.parts],
            "trimmed": key_def.trimmed,
            "pad": key_def.pad_to,
        }
    # An alias is one more slice at the place of its source.
    for alias, source in ALIASES.get(parser.table, {}).items():
        if parser.derive and source in names and alias not in names:
            i = names.index(source)
            names, starts, lens, modes = names + [alias], starts + [starts[i]], lens + [lens[i]], modes + [modes[i]]
    return {
        "kind": lay.kind,
        "names": names,
        "starts": starts,
        "lens": lens,
        "modes": modes,
        "ltrim": ltrim,
        "exact": exact,
        "min_len": lay.min_len,
        "ok": not parser.derive or parser._static_ok(v),
        "null_empty": parser.empty_as_null,
        "key": key,
    }


def _str_array(xs: list[str]) -> Column:
    return F.array(*[F.lit(x) for x in xs]).cast("array<string>") if xs else F.array().cast("array<string>")


SPEC_SCHEMA = (
    "table_name string, variant int, _spec struct<kind: string, names: array<string>, "
    "slices: array<struct<start: int, length: int, mode: int>>, ltrim: boolean, exact: boolean, min_len: int, "
    "ok: boolean, null_empty: boolean, keyed: boolean, key_slices: array<struct<start: int, length: int>>, "
    "key_trimmed: boolean, key_pad: int>"
)


def _spec_row(table: str, variant: int, spec: dict) -> tuple:
    """A spec as a row of SPEC_SCHEMA; the composite key's name comes last."""
    key = spec["key"]
    return (table, variant, (
        spec["kind"],
        [*spec["names"], *([key["name"]] if key else [])],
        list(zip(spec["starts"], spec["lens"], spec["modes"], strict=True)),
        spec["ltrim"],
        spec["exact"],
        spec["min_len"],
        spec["ok"],
        spec["null_empty"],
        key is not None,
        list(zip(key["starts"], key["lens"], strict=True)) if key else [],
        bool(key and key["trimmed"]),
        key["pad"] if key else None,
    ))


def _parse_variant(lines: DataFrame, spec: dict, keep: tuple[str, ...]) -> DataFrame:
    """Lines of one layout variant with ``accepted``, ``reject_reason`` and ``fields``."""
    line, rec, n = F.col("line"), F.col("_rec"), F.length("_rec")
    slices = list(zip(spec["starts"], spec["lens"], spec["modes"], strict=True))

    def strip(value: Column) -> Column:
        return F.when(F.col("_plain"), F.trim(value)).otherwise(strip_ws(value))

    def cut(start: int, length: int) -> Column:
        return F.substring(rec, F.lit(start) if start else n, F.lit(length) if length >= 0 else n - start)

    def blank(start: int, length: int, mode: int) -> Column:
        """What a slice without any text becomes."""
        if mode == STRIP or mode == UNTRIMMED and not spec["null_empty"]:
            return F.lit("")
        if mode == KEEP_PADDING:
            return F.when(F.lit(not spec["null_empty"]) | (cut(start, length) != ""), cut(start, length))
        return F.lit(None).cast("string")

    def key_part(i: int) -> Column:
        return F.when(F.col(f"_trimmed{i}") != "", F.col(f"_trimmed{i}")).otherwise(F.col(f"_part{i}"))

    key = spec["key"]
    parts = {f"_part{i}": F.substring(line, *at) for i, at in enumerate(zip(key["starts"], key["lens"], strict=True))} if key else {}
    trimmed = {f"_trimmed{i}": strip(F.col(f"_part{i}")) for i in range(len(parts))} if key and key["trimmed"] else {}
    cuts = {f"_cut{i}": cut(*at[:2]) if at[2] == UNTRIMMED else strip(cut(*at[:2])) for i, at in enumerate(slices)}
    # Values that are used more than once are columns, so that they are made once.
    step = lines.select(*keep, "line", (lstrip_ws(line) if spec["ltrim"] else line).alias("_rec"), is_printable_ascii("line").alias("_plain"))
    step = step.withColumns(cuts | parts).withColumns(trimmed)
    values = [F.when(F.col(f"_cut{i}") != "", F.col(f"_cut{i}")).otherwise(blank(*at)) for i, at in enumerate(slices)]
    if key:
        whole = F.concat(*[key_part(i) if trimmed else F.col(f"_part{i}") for i in range(len(parts))])
        step = step.withColumn("_key", whole)
        padded = F.when(F.length("_key") <= key["pad"], F.rpad("_key", key["pad"], " ")) if key["pad"] is not None else F.col("_key")
        values.append(padded)
    names = [*spec["names"], *([key["name"]] if key else [])]
    ok = F.lit(spec["ok"]) & (n == spec["min_len"] if spec["exact"] else n >= spec["min_len"])
    reason = "bad_key" if not spec["ok"] else "wrong_length" if spec["exact"] else "too_short"
    fields = F.create_map(*[x for name, value in zip(names, values, strict=True) for x in (F.lit(name), value)])
    return step.select(*keep, ok.alias("accepted"), F.when(~ok, F.lit(reason)).alias("reject_reason"), F.when(ok, fields).alias("fields"))


@dataclass(frozen=True)
class ParserSet:
    """The parsers of all known tables and the one-pass projection over them.

    Layouts are turned into a literal lookup from (table, variant) to a
    spec; one fixed set of expressions then slices, trims and keys every
    line by its spec. The generated code therefore has the same small size for
    two tables or two hundred, and a line costs no more than its own columns."""

    parsers: Mapping[str, TableParser]

    def _case(self, table: Column, build: Callable[[TableParser], Column]) -> Column:
        expr = None
        for t, p in sorted(self.parsers.items()):
            c = build(p)
            expr = F.when(table == t, c) if expr is None else expr.when(table == t, c)
        return expr

    def as_cut(self) -> ParserSet:
        """The same parsers without composite keys and aliases: only what is cut
        from the line."""
        return ParserSet({t: replace(p, derive=False) for t, p in self.parsers.items()})

    def specs(self) -> dict[tuple[str, int], dict]:
        """The layout specs by (table_name, variant)."""
        return {(t, i): _variant_spec(p, v) for t, p in sorted(self.parsers.items()) for i, v in enumerate(p.variants)}

    def classify(self, lines: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no", "table_name", "line")) -> DataFrame:
        """Every non-blank line of a known table with ``accepted``,
        ``reject_reason``, ``layout`` and ``fields`` (NULL for rejects),
        plus the ``keep`` columns of the input.

        Each line picks its layout variant by a small expression and is
        joined to that variant's spec (a broadcast of a few dozen rows), whose
        list of slices then says what to cut from the line."""
        keep = tuple(dict.fromkeys(("table_name", "line", *keep)))
        lines = lines.select(*keep)
        line = F.col("line")
        known = F.col("table_name").isin(list(self.parsers))
        variant = self._case(F.col("table_name"), lambda p: p.variant_index(line))
        spec_rows = [_spec_row(*at, s) for at, s in self.specs().items()]
        specs = lines.sparkSession.createDataFrame(spec_rows, SPEC_SCHEMA)
        picked = (
            lines.filter(known & ~is_blank("line"))
            .withColumn("variant", variant)
            .join(F.broadcast(specs), ["table_name", "variant"])
            .drop("variant")
        )
        spec = F.col("_spec")
        step = picked.withColumn("_rec", F.when(spec["ltrim"], lstrip_ws(line)).otherwise(line))
        step = step.withColumns({"_n": F.length("_rec"), "_plain": is_printable_ascii("line")})
        n = F.col("_n")

        def strip(value: Column) -> Column:
            # Most lines hold no whitespace but spaces, which are trimmed much faster.
            return F.when(F.col("_plain"), F.trim(value)).otherwise(strip_ws(value))

        def cut(s: Column) -> Column:
            start = F.when(s["start"] == 0, n).otherwise(s["start"])
            return F.substring("_rec", start, F.when(s["length"] < 0, n - s["start"]).otherwise(s["length"]))

        def blank(s: Column) -> Column:
            """What a slice without any text becomes."""
            kept = F.when(s["mode"] == KEEP_PADDING, cut(s)).when(s["mode"] == UNTRIMMED, F.lit(""))
            return F.when(s["mode"] == STRIP, F.lit("")).when(~spec["null_empty"] | (kept != ""), kept)

        def key_part(s: Column) -> Column:
            part = F.substring(line, s["start"], s["length"])
            return F.when(spec["key_trimmed"], F.coalesce(F.nullif(strip(part), F.lit("")), part)).otherwise(part)

        trimmed = F.transform(spec["slices"], lambda s: F.when(s["mode"] == UNTRIMMED, cut(s)).otherwise(strip(cut(s))))
        key = F.array_join(F.transform(spec["key_slices"], key_part), "")
        accepted = spec["ok"] & F.when(spec["exact"], n == spec["min_len"]).otherwise(n >= spec["min_len"])
        step = step.withColumn("_ok", F.coalesce(accepted, F.lit(False)))
        ok = F.col("_ok")
        step = step.withColumns({"_trimmed": F.when(ok, trimmed), "_key": F.when(ok & spec["keyed"], key)})
        key = F.col("_key")
        key = F.when(spec["key_pad"].isNull(), key).when(F.length(key) <= spec["key_pad"], F.rpad(key, spec["key_pad"], " "))
        values = F.transform("_trimmed", lambda v, i: F.when(v != "", v).otherwise(blank(F.get(spec["slices"], i))))
        values = F.concat(values, F.when(spec["keyed"], F.array(key)).otherwise(_str_array([])))
        reason = F.when(~spec["ok"], F.lit("bad_key")).when(spec["exact"], F.lit("wrong_length")).otherwise(F.lit("too_short"))
        keep = [c for c in step.columns if not c.startswith("_")]
        step = step.select(
            *keep, "_ok", F.when(~ok, reason).alias("_reason"), spec["kind"].alias("_kind"),
            F.when(ok, F.map_from_arrays(spec["names"], values)).alias("_fields"),
        )
        out = F.struct(ok.alias("accepted"), F.col("_reason").alias("reject_reason"), F.col("_kind").alias("layout"), F.col("_fields").alias("fields"))
        # A one-row inline ends the parse in a Generate node: later filters
        # on parsed values stay above it instead of being pushed down and
        # re-expanding the whole parse into their own expressions.
        return step.select(*keep, F.inline(F.array(out)))

    def parse_by_table(
        self, lines: DataFrame, keep: tuple[str, ...] = ("file_id", "line_no"), more: Callable[[str], Mapping[str, Column]] = lambda t: {}
    ) -> DataFrame:
        """The same rows as :meth:`classify`, without ``layout``, and with the columns
        that ``more`` makes of a table's accepted rows. Every layout variant has a
        projection of its own, in which all positions are constants: several times
        faster per line, but ``lines`` are read once per variant, so they should be
        stored by ``table_name``."""
        parts = []
        for (t, i), spec in self.specs().items():
            chosen = self.parsers[t].variant_index(F.col("line")) == i
            own = lines.filter((F.col("table_name") == t) & ~is_blank("line") & chosen)
            parsed = _parse_variant(own, spec, keep).select(*keep, F.lit(t).alias("table_name"), "accepted", "reject_reason", "fields")
            parts.append(parsed.select("*", *[F.when(F.col("accepted"), value).alias(name) for name, value in more(t).items()]))
        return reduce(DataFrame.unionByName, parts)


def build_parsers(
    catalog: Catalog,
    layout_fields: DataFrame | None,
    use_position_map: bool = True,
    description_mode: str = "mixed",
    empty_as_null: bool = True,
) -> ParserSet:
    """Choose every known table's layout, first rule that applies:

    1. the position map, when enabled and it covers the table, or the map's
       fitted layout when it gives only types and a record length;
    2. description records (t030): the 102-character standard layout for
       lines of that length and the supplier layout for all others
       (``description_mode='mixed'``), or the supplier layout only;
    3. the built-in layout for lines of its exact length (t203, t204, t209);
    4. widths derived from the column types, exact length.
    """
    mapped = map_layouts(scan_position_map(layout_fields)) if (use_position_map and layout_fields is not None) else {}
    fitted = fitted_layouts(layout_fields) if (use_position_map and layout_fields is not None) else {}
    parsers = {}
    for t in catalog.tables:
        variants: list[Variant] = []
        if t in mapped:
            variants = [Variant(mapped[t])]
        elif t in fitted:
            variants = [Variant(fitted[t])]
        elif t == "t030":
            if description_mode == "mixed":
                variants = [Variant(DESCRIPTION_STANDARD, length_is(102)), Variant(DESCRIPTION_SUPPLIER)]
            else:
                variants = [Variant(DESCRIPTION_SUPPLIER)]
        else:
            if t in BUILTIN_LAYOUTS:
                b = BUILTIN_LAYOUTS[t]
                variants.append(Variant(b, length_is(b.min_len)))
            w = widths_layout(catalog, t)
            if w is not None:
                variants.append(Variant(w))
        if variants:
            parsers[t] = TableParser(t, tuple(variants), empty_as_null)
    return ParserSet(parsers)


def mapped_parsers(layout_fields: DataFrame) -> ParserSet:
    """Parsers of the tables that a position map covers."""
    layouts = map_layouts(scan_position_map(layout_fields))
    return ParserSet({t: builtin_parser(t, layout) for t, layout in layouts.items()})


def compare_parsers(lines: DataFrame, now: ParserSet, new: ParserSet) -> DataFrame:
    """How differently two sets of parsers read the same lines, per table of
    ``new``: lines, those that each accepts, those accepted by both with a
    different value in some column, and the names of these columns. Lines are read
    by both in one pass; the outcomes are counted before they are shuffled."""
    spark = lines.sparkSession
    first = new.as_cut().classify(lines).select("table_name", "line", F.struct("accepted", "fields").alias("new"))
    second = now.as_cut().classify(first, keep=("table_name", "new")).select("new", "table_name", "accepted", "fields")
    unread = first.filter(~F.col("table_name").isin(list(now.parsers)))
    both = second.unionByName(unread.select("new", "table_name", F.lit(False).alias("accepted"), F.lit(None).cast("map<string,string>").alias("fields")))
    columns = F.array_union(F.map_keys("fields"), F.map_keys("new.fields"))
    differing = F.array_sort(F.filter(columns, lambda c: ~F.element_at("fields", c).eqNullSafe(F.element_at("new.fields", c))))
    outcomes = both.groupBy(
        "table_name", "accepted", F.col("new.accepted").alias("accepted_new"), F.coalesce(differing, _str_array([])).alias("columns")
    ).agg(F.count("*").alias("n"))

    def total(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0)).cast("bigint")

    tables = spark.createDataFrame([(t,) for t in sorted(new.parsers)], "table_name string")
    return tables.join(outcomes, "table_name", "left").groupBy("table_name").agg(
        total(F.lit(True)).alias("lines"),
        total(F.col("accepted")).alias("accepted_now"),
        total(F.col("accepted_new")).alias("accepted_new"),
        total(F.size("columns") > 0).alias("changed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("columns")))).alias("changed_columns"),
    )
