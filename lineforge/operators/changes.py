"""What a new delivery changes in a loaded table, key by key.

Both sides are brought to one shape, ``(id, table_name, key_values, first, values)``:
keys and values as comparable text, and ``first`` deciding which of several rows with
one key counts. All tables are then compared by a single join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.text import strip_ws
from lineforge.operators.layouts import Catalog

KEY = ["id", "table_name", "key_values"]


def comparable(value: Column, data_type: str) -> Column:
    """Trimmed text; a number in plain decimal form, so that '007' equals 7."""
    trimmed = strip_ws(value.cast("string"))
    return trimmed if data_type == "varchar" else F.coalesce(trimmed.try_cast("decimal(38,0)").cast("string"), trimmed)


def comparable_rows(rows: DataFrame, catalog: Catalog, table: str, columns: list[str], value, first: Column) -> DataFrame:
    """Rows of one table in the common shape; ``value(name)`` gives a column of it."""
    types = {c.name: c.data_type for c in catalog.columns[table]}
    values = [F.struct(F.lit(c).alias("name"), F.nullif(comparable(value(c), types[c]), F.lit("")).alias("value")) for c in sorted(columns)]
    return rows.select(
        "id", F.lit(table).alias("table_name"),
        F.array(*[comparable(value(c), types[c]) for c in catalog.primary_key(table)]).alias("key_values"),
        first.alias("first"), F.array(*values).alias("values"),
    )


def changed_keys(delivered: list[DataFrame], stored: list[DataFrame]) -> DataFrame:
    """Keys that are only delivered ('added'), only stored ('removed'), or whose
    rows differ in some value ('changed', with the names of the columns)."""

    def side(parts: list[DataFrame], name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, parts).groupBy(*KEY).agg(F.min_by("values", "first").alias(name))

    both = side(delivered, "new").join(side(stored, "old"), KEY, "full")
    differing = F.array_except("new", "old")["name"]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    none = F.array().cast("array<string>")
    return both.select(*KEY, change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns")).filter("change IS NOT NULL")
