"""Matching specification fields to catalogue columns, and building the
position map from the matches.

A specification label reads 'English name  Old name' (two or more blanks
apart). Both names are folded (:func:`lineforge.functions.text.fold_name`)
and matched to the table's columns by five rules, first hit wins:

1. a column whose folded name equals the folded old name
   ('match_old_name') or English name ('match_english_name'), the first
   column in ordinal order, old name checked first;
2. an alias, in alias order, equal to either folded name and naming an
   existing column ('match_alias');
3. an English name 'term', 'termbez', or starting 'term' and containing
   'bez', to column 'bez' ('heuristic_term_bez');
4. an old name containing 'losch' or starting 'deleteflag', to column
   'lflag' ('heuristic_delete_flag');
5. either name 'exclude', to column 'exclude' ('match_exclude').

Each rule is an equi-join of small metadata tables; the winner per field is
the candidate with the lowest (rule, order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.text import fold_name

RULES = ("match_old_name", "match_english_name", "match_alias", "heuristic_term_bez", "heuristic_delete_flag", "match_exclude")


def split_label(label) -> tuple[F.Column, F.Column]:
    """(English name, old name) of a label; runs of blanks inside the old
    name become one space."""
    s = F.regexp_replace(F.regexp_replace(label, r"^\s+", ""), r"\s+$", "")
    has_run = s.rlike(r"\s{2,}")
    eng = F.when(has_run, F.regexp_extract(s, r"^(.*?)\s{2,}", 1)).otherwise(s)
    old = F.when(has_run, F.regexp_replace(F.regexp_extract(s, r"^.*?\s{2,}(.*)$", 1), r"\s{2,}", " ")).otherwise(F.lit(""))
    return eng, old


def match_by_folded_name(spec_fields: DataFrame, table_columns: DataFrame, aliases: DataFrame) -> DataFrame:
    eng, old = split_label(F.col("label"))
    fields = spec_fields.select("field_id", "table_name", fold_name(eng).alias("k_eng"), fold_name(old).alias("k_old"))
    cols = table_columns.select("table_name", "column_name", "ordinal", fold_name("column_name").alias("k_col"))

    def cand(df: DataFrame, rule: int, order) -> DataFrame:
        return df.select("field_id", "column_name", F.lit(rule).alias("rule"), order.cast("bigint").alias("order"))

    f, c = fields.alias("f"), F.broadcast(cols).alias("c")
    by_old = f.join(c, (F.col("f.table_name") == F.col("c.table_name")) & (F.col("k_col") == F.col("k_old")) & (F.col("k_old") != ""))
    by_eng = f.join(c, (F.col("f.table_name") == F.col("c.table_name")) & (F.col("k_col") == F.col("k_eng")) & (F.col("k_eng") != ""))
    rule1 = cand(by_old, 0, F.col("ordinal") * 2).unionByName(cand(by_eng, 1, F.col("ordinal") * 2 + 1))
    # Rule 1 is one rule ordered by (ordinal, old before English).
    rule1 = rule1.withColumn("rule", F.lit(0)).withColumn("_sub", F.col("order") % 2)

    a = F.broadcast(aliases.select("alias_id", "alias", F.col("column_name").alias("a_col"))).alias("a")
    by_alias = f.join(a, (F.col("alias") == F.col("k_old")) | (F.col("alias") == F.col("k_eng"))).join(
        c, (F.col("f.table_name") == F.col("c.table_name")) & (F.col("c.column_name") == F.col("a_col"))
    )
    rule2 = cand(by_alias, 2, F.col("alias_id"))

    term = (F.col("k_eng").isin("term", "termbez")) | (F.col("k_eng").startswith("term") & F.col("k_eng").contains("bez"))
    rule3 = cand(f.filter(term).join(c, (F.col("f.table_name") == F.col("c.table_name")) & (F.col("k_col") == "bez")), 3, F.col("ordinal"))
    losch = F.col("k_old").contains("losch") | F.col("k_old").startswith("deleteflag")
    rule4 = cand(
        f.filter(losch).join(c, (F.col("f.table_name") == F.col("c.table_name")) & (F.col("c.column_name") == "lflag")),
        4,
        F.col("ordinal"),
    )
    excl = (F.col("k_old") == "exclude") | (F.col("k_eng") == "exclude")
    rule5 = cand(f.filter(excl).join(c, (F.col("f.table_name") == F.col("c.table_name")) & (F.col("c.column_name") == "exclude")), 5, F.col("ordinal"))

    cands = rule1.drop("_sub").unionByName(rule2).unionByName(rule3).unionByName(rule4).unionByName(rule5)
    first = cands.groupBy("field_id").agg(F.min(F.struct("rule", "order", "column_name")).alias("w"))
    names = F.array(*[F.lit(r) for r in RULES])
    rule_name = F.when(F.col("w").isNull(), F.lit("unmatched")).when(
        F.col("w.rule") == 0, F.when(F.col("w.order") % 2 == 0, F.lit(RULES[0])).otherwise(F.lit(RULES[1]))
    ).otherwise(F.element_at(names, F.col("w.rule") + 1))
    return spec_fields.select("field_id", "table_name").join(first, "field_id", "left").select(
        "field_id", "table_name", F.col("w.column_name").alias("column_name"), rule_name.alias("rule")
    )


def pg_type(data_type, char_max_len, numeric_precision) -> F.Column:
    n = F.coalesce(char_max_len, numeric_precision)
    return F.when(n.isNotNull(), F.concat(data_type, F.lit("("), n.cast("string"), F.lit(")"))).otherwise(data_type)


def build_position_map(spec_fields: DataFrame, table_columns: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per non-vector catalogue column with the position of its
    first matched specification field (lowest pos, then field id)."""
    matches = match_by_folded_name(spec_fields, table_columns, aliases).filter(F.col("column_name").isNotNull())
    placed = matches.join(spec_fields.select("field_id", "pos", "length"), "field_id")
    best = placed.groupBy("table_name", "column_name").agg(
        F.min(F.struct("pos", "field_id", "length", "rule")).alias("b")
    )
    record_len = spec_fields.groupBy("table_name").agg(F.max("record_length").alias("record_length"))
    cols = table_columns.filter(F.col("data_type") != "tsvector")
    j = cols.join(best, ["table_name", "column_name"], "left").join(record_len, "table_name", "left")
    matched = F.col("b").isNotNull()
    return j.select(
        "table_name",
        "column_name",
        "ordinal",
        pg_type(F.col("data_type"), F.col("char_max_len"), F.col("numeric_precision")).alias("pg_type"),
        F.col("record_length").cast("int").alias("record_length"),
        (F.col("b.pos") - 1).cast("int").alias("pos_0based_start"),
        F.col("b.length").cast("int").alias("field_length"),
        F.col("b.pos").cast("int").alias("pos_1based_start"),
        (F.col("b.pos") + F.col("b.length") - 1).cast("int").alias("pos_1based_end"),
        F.col("b.rule").alias("match_rule"),
        F.when(matched, F.lit("matched")).when(F.col("record_length").isNotNull(), F.lit("unmatched")).otherwise(F.lit("no_spec")).alias("status"),
    )


def write_position_map(position_map: DataFrame, path: str) -> None:
    """A UTF-8 CSV with a header row, in the column names the position-map
    reader expects."""
    position_map.select(
        "table_name",
        F.col("column_name").alias("db_column_name"),
        F.col("ordinal").cast("string").alias("db_column_ordinal"),
        "pg_type",
        F.col("record_length").cast("string").alias("pdf_record_length"),
        F.col("pos_0based_start").cast("string").alias("pos_0based_start"),
        F.col("field_length").cast("string").alias("field_length"),
        "pos_1based_start",
        "pos_1based_end",
        "match_rule",
        "status",
    ).coalesce(1).write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def read_position_map(spark: SparkSession, path: str) -> DataFrame:
    """A position map from its CSV, all values as text, with ``row_no`` in file
    order: where a column is repeated, the later row counts."""
    rows = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    return rows.coalesce(1).withColumn("row_no", F.monotonically_increasing_id() + 1)
