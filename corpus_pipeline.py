"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, folder), works on all documents that the stage
before kept, and returns a DataFrame with the columns of documents; the last one
returns where each document's token ids stand. ``folder`` holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm import benchmark_overlap, language, mixing, near_duplicates, token_files
from lineforge.llm.jobs import TOKENIZER, is_held_out, table
from lineforge.llm.storage import stored

# A language stands out if its score is so many times an even share among all languages.
LEAST_LEAD = 1.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a known language; fill in missing labels. Rows
    without an id and repeated rows are judged like all others."""
    known = language.train_filter(docs.filter(~is_held_out()))
    least = min(0.9, LEAST_LEAD / max(1, len(known.languages)))
    named = language.identify(docs, known).filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least))
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Of rows
    that repeat an id one stays; rows without an id all do, as no group can name them."""
    copies = near_duplicates.near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().filter("doc_id is not null and count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one. Texts are named by
    their hash, so rows without an id and repeated rows are found, too."""
    named = docs.withColumn("_text", F.xxhash64("text"))
    leaks = benchmark_overlap.benchmark_overlap(named.select(F.col("_text").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return named.join(leaks.select(F.col("doc_id").alias("_text")).distinct(), "_text", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources reach their weights: some not at all, some
    several times, as repeated rows. Rows without an id are drawn together."""
    _, plan = mixing.mixture(docs)
    drawn = mixing.taken_times(docs.withColumn("draw", mixing.draw("doc_id")), plan)
    return drawn.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("taken_times")))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files of all documents and return their index."""
    return token_files.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark items", drop_benchmark_items),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
