"""Ready-made jobs over a folder of Parquet tables: each takes a session and the
folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm import (
    benchmark_overlap,
    language,
    mixing,
    near_duplicates,
    page_text,
    personal_data,
    secrets,
    token_files,
    url_filter,
    whitening,
)

TOKENIZER = "word_bpe_49k.json"
HELD_OUT_PARTS = 5
# What is decided about whole domains and their language sections; the model judges the rest.
URL_RULES = (
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _written(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(_of_kinds(spans, (kind,))).cast("long").alias(f"n_{kind}") for kind in kinds]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind that counts on its own, a digest
    of these, and all spans with the linked parts of credentials."""
    found = secrets.secret_spans(table(spark, folder, "documents"))
    base = _written(_of_kinds("secrets", secrets.BASE_KINDS))
    return found.select(
        "doc_id", *_counts("secrets", secrets.BASE_KINDS), F.sha2(base, 256).alias("base_sha256"), _written("secrets").alias("spans")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of well-formed values per kind, a
    digest of these, and all spans with those found by word shapes."""
    found = personal_data.personal_data_spans(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *_counts("base", personal_data.BASE_KINDS), F.sha2(_written("base"), 256).alias("base_sha256"), _written("found").alias("spans")
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept away from training: a fifth, by its checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_PARTS == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from labelled ones not held out."""
    docs = table(spark, folder, "documents")
    known = language.train_filter(docs.filter(~is_held_out()))
    return language.identify(docs.select("doc_id", "text"), known).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    sized, plan = mixing.mixture(table(spark, folder, "documents"))
    taken = mixing.taken_times(sized, plan)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_times")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return where each one's ids stand."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.tokenize(table(spark, folder, "documents"), path)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also an edited one."""
    return benchmark_overlap.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may stay in the corpus, and the rule that says so."""
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    judged = url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), model, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading uncorrelated components of every embedding."""
    return whitening.whiten(table(spark, folder, "embeddings"))
