"""What deliveries say about an article, and finding articles by number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.text import strip_ws

# Arrays of an article's record: the table each comes from and its columns.
ARTICLE_PARTS = {
    "generic_articles": ("t211", ("genartnr",)),
    "criteria": ("t210", ("kritnr", "kritwert")),
    "eans": ("t209", ("eannr",)),
    "replacements": ("t204", ("ersatznr",)),
    "images": ("t232", ("payload",)),
    "refs": ("t203", ("khernr", "refnr")),
}


def _value(columns: tuple[str, ...]) -> Column:
    """One column as it is, several as a struct; NULL if all of them are."""
    fields = [F.col("fields")[c].alias(c) for c in columns]
    return fields[0] if len(fields) == 1 else F.when(F.coalesce(*fields).isNotNull(), F.struct(*fields))


def article_catalogue(parsed: DataFrame) -> DataFrame:
    """One record per (dlnr, artnr) of the article table with the distinct values
    the other tables hold for it, ascending. ``parsed`` has accepted rows as
    ``table_name, fields``. Repeated rows are combined before they are shuffled."""
    table = F.col("table_name")
    rows = parsed.select(table, "fields", F.col("fields")["dlnr"].alias("dlnr"), F.col("fields")["artnr"].alias("artnr"))
    parts = [
        F.array_sort(F.collect_set(F.when(table == source, _value(columns)))).alias(name)
        for name, (source, columns) in ARTICLE_PARTS.items()
    ]
    vehicle = F.when(table == "t400", _value(("vknzielart", "vknzielnr")))
    sources = ["t200", "t400", *[source for source, _ in ARTICLE_PARTS.values()]]
    records = (
        rows.filter(table.isin(sources))
        .groupBy("dlnr", "artnr")
        .agg(F.max(table == "t200").alias("listed"), *parts, F.size(F.collect_set(vehicle)).cast("bigint").alias("vehicles"))
        .filter("listed")
    )
    terms = rows.filter(table == "t030").select(
        "dlnr", F.col("fields")["beznr"].alias("beznr"), F.struct(F.col("fields")["sprachnr"].alias("sprachnr"), F.col("fields")["bez"].alias("bez")).alias("term")
    ).filter(F.col("term.bez").isNotNull()).distinct()
    named = rows.filter(table == "t200").select("dlnr", "artnr", F.col("fields")["beznr"].alias("beznr")).distinct()
    named = named.join(terms, ["dlnr", "beznr"]).groupBy("dlnr", "artnr").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    return records.join(named, ["dlnr", "artnr"], "left").select(
        "dlnr", "artnr", F.coalesce("terms", F.array().cast(named.schema["terms"].dataType)).alias("terms"), *ARTICLE_PARTS, "vehicles"
    )


def part_search_index(articles: DataFrame, refs: DataFrame) -> DataFrame:
    """Each lexeme with the articles that have it as their number or cite it, and
    the manufacturers of the citing references. Both inputs carry their search
    vectors (``artnr_raw_vectors``, ``short_name_vectors``)."""
    own = articles.select(F.explode("artnr_raw_vectors.lexeme").alias("lexeme"), "dlnr", "artnr", F.lit(None).cast("int").alias("khernr"), F.lit(True).alias("own"))
    cited = refs.select(F.explode("short_name_vectors.lexeme").alias("lexeme"), "dlnr", "artnr", F.col("khernr").cast("int"), F.lit(False).alias("own"))
    return (
        own.unionByName(cited)
        .filter(F.col("dlnr").isNotNull() & F.col("artnr").isNotNull())
        .groupBy("lexeme", "dlnr", "artnr")
        .agg(F.max("own").alias("own_number"), F.array_sort(F.collect_set("khernr")).alias("manufacturers"))
    )


ENTRY = ["lexeme", "dlnr", "artnr"]


def index_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entries that only one of two indexes has, or that lead to an article in another
    way: added, removed or changed, with the values of ``after``."""
    found = [F.struct("own_number", "manufacturers").alias(name) for name in ("old", "new")]
    both = before.select(*ENTRY, found[0]).join(after.select(*ENTRY, found[1]), ENTRY, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return both.withColumn("change", change).filter("change is not null").select(*ENTRY, "change", "new.own_number", "new.manufacturers")


def changed_index(index: DataFrame, changes: DataFrame) -> DataFrame:
    """The index after :func:`index_changes`; other entries stay as they are."""
    kept = index.join(changes.select(*ENTRY), ENTRY, "left_anti")
    return kept.unionByName(changes.filter("change <> 'removed'").drop("change"))


# Vehicle types whose numbers are those of the vehicle table.
CARS = 2


def _number(column: str) -> Column:
    """A field as a number; NULL unless it is digits."""
    digits = strip_ws(F.col("fields")[column])
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def vehicle_parts(parsed: DataFrame) -> DataFrame:
    """Per vehicle and generic article, the names of the vehicle and the parts of all
    suppliers that fit it, both ascending. ``parsed`` has accepted rows as
    ``table_name, fields``; rows whose numbers are not numbers are left out."""
    table = F.col("table_name")
    fits = parsed.filter(table == "t400").select(
        _number("vknzielart").cast("int").alias("vknzielart"), _number("vknzielnr").alias("vknzielnr"), _number("genartnr").cast("int").alias("genartnr"),
        F.struct(F.col("fields")["dlnr"].alias("dlnr"), F.col("fields")["artnr"].alias("artnr")).alias("part"),
    ).dropna(subset=["vknzielart", "vknzielnr", "genartnr"])
    vehicles = fits.groupBy("vknzielart", "vknzielnr", "genartnr").agg(F.array_sort(F.collect_set("part")).alias("parts"))
    name = strip_ws(F.col("fields")["bez"])
    names = parsed.filter((table == "t120") & (name != "")).groupBy(_number("ktypnr").alias("ktypnr")).agg(F.array_sort(F.collect_set(name)).alias("names"))
    return vehicles.join(names, (F.col("vknzielnr") == F.col("ktypnr")) & (F.col("vknzielart") == CARS), "left").select(
        "vknzielart", "vknzielnr", "genartnr", F.coalesce("names", F.array().cast("array<string>")).alias("vehicle_names"), "parts"
    )
