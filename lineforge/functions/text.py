"""Column functions for supplier flat-file values.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage codegen. The one exception is :func:`fold_name`,
which needs Unicode compatibility decomposition that Spark does not offer and
therefore runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.strip() removes: Unicode White_Space plus the
# four information separators U+001C-U+001F (29 characters, ascending).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Leading zeros, or any run of characters that are not ASCII letters or digits.
PART_NUMBER_NOISE = r"^0+|[^a-zA-Z0-9]+"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove whitespace (the full set above) at both ends. Plain spaces, which are
    most of it, go first, as they are trimmed much faster than a set."""
    return F.btrim(F.trim(col_(c)), F.lit(WHITESPACE))


def lstrip_ws(c: Column | str) -> Column:
    return F.ltrim(col_(c), F.lit(WHITESPACE))


def is_printable_ascii(c: Column | str) -> Column:
    """True if the text holds nothing but U+0020 to U+007E, so that plain spaces are
    its only whitespace."""
    return ~col_(c).rlike("[^ -~]")


def is_blank(c: Column | str) -> Column:
    """True for an empty or whitespace-only value."""
    return strip_ws(c) == F.lit("")


def trim_keep_padding(c: Column | str) -> Column:
    """Trim a slice, but keep an all-whitespace slice exactly as it was."""
    c = col_(c)
    return F.coalesce(F.nullif(strip_ws(c), F.lit("")), c)


def strip_or_null(c: Column | str) -> Column:
    """Trim a slice; a value that trims to '' becomes NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def empty_as_null(c: Column | str) -> Column:
    return F.nullif(col_(c), F.lit(""))


def trim_blanks(c: Column | str) -> Column:
    """Remove plain spaces (U+0020) at both ends, nothing else."""
    return F.btrim(col_(c), F.lit(" "))


def supplier_of(delivery: Column | str) -> Column:
    """A delivery name without its trailing '.7z'."""
    return F.regexp_replace(col_(delivery), r"\.7z$", "")


def normalize_part_number(c: Column | str) -> Column:
    """Drop leading zeros and every character other than ASCII letters and
    digits in one left-to-right pass; case is kept, NULL stays NULL."""
    return F.regexp_replace(col_(c), PART_NUMBER_NOISE, "")


def search_vector(c: Column | str) -> Column:
    """Lexeme vector of a text: the runs of ASCII letters and digits, lower-
    cased, one entry per distinct lexeme in lexeme order with its 1-based
    token positions. '' gives an empty array and NULL gives NULL."""
    tokens = F.transform(
        F.regexp_extract_all(col_(c), F.lit("[A-Za-z0-9]+"), 0),
        lambda t, i: F.struct(F.lower(t).alias("lexeme"), (i + 1).alias("pos")),
    )
    lexemes = F.array_sort(F.array_distinct(F.transform(tokens, lambda t: t["lexeme"])))
    return F.transform(
        lexemes,
        lambda lx: F.struct(
            lx.alias("lexeme"),
            F.transform(F.filter(tokens, lambda t: t["lexeme"] == lx), lambda t: t["pos"]).alias(
                "positions"
            ),
        ),
    )


SEARCH_VECTOR_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("lexeme", T.StringType()),
            T.StructField("positions", T.ArrayType(T.IntegerType())),
        ]
    )
)


def fold_text(value: str | None) -> str:
    """NFKD, keep Unicode letters and numbers, lower-case; None gives ''."""
    if value is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if unicodedata.category(ch)[0] in "LN").lower()


# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _fold_name_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: fold_text(None if v is None or v is pd.NA else v))


def fold_name(c: Column | str) -> Column:
    """Folded form of a name for matching (see :func:`fold_text`)."""
    return _fold_name_udf(col_(c))


def supplier_id_text(c: Column | str) -> Column:
    """Whitespace-trimmed id, zero-padded to at least four characters when it
    is all ASCII digits, otherwise unchanged."""
    s = strip_ws(c)
    return F.when(s.rlike("^[0-9]+$"), F.lpad(s, F.greatest(F.lit(4), F.length(s)), "0")).otherwise(s)


def supplier_id_int(c: Column | str) -> Column:
    """Integer value of an all-digit id, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def matches_supplier(dlnr: Column | str, supplier_id: str) -> Column:
    """Text comparison of a supplier column with an id, both with plain
    blanks removed at both ends; NULL never matches."""
    return F.coalesce(trim_blanks(dlnr) == F.lit(supplier_id.strip(" ")), F.lit(False))


def copy_text_value(c: Column | str) -> Column:
    """One field of tab-separated bulk-load text: NULL and '' become \\N,
    otherwise backslash, tab, LF and CR are escaped, backslash first."""
    s = col_(c).cast("string")
    escaped = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("\t"), F.lit("\\t"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    return F.when(s.isNull() | (s == F.lit("")), F.lit("\\N")).otherwise(escaped)
