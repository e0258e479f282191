"""Language identification with one Bloom filter over all languages.

Each position of the filter holds a bitmask with one bit per language. The
masks at an n-gram's positions, combined by AND, give all languages that know
the n-gram at once. Per text and language the hits are counted, corrected for
the false positives that the language's fill makes likely, and the language with
the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lineforge.llm.texts import mix, text_blocks

GRAM = 3
HASHES = 3
POSITIONS = 1 << 17
UNDETERMINED = "und"
# Bytes of text at a time: each character takes about a hundred bytes of arrays.
BLOCK = 1 << 17

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Which code points are letters."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def gram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case letter n-grams of all texts, words padded by one
    blank, and the number of the text that each belongs to. Every letter is the
    second character of one n-gram, so a text without n-grams has no letter."""
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    letter = _is_letter()[codes]
    plain = np.where(letter, codes, np.uint32(32)).astype(np.uint64)
    n = len(plain) - GRAM + 1
    if n <= 0:
        return plain[:0], owner[:0]
    grams = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x110003) + plain[k : k + n]
    use = letter[1 : 1 + n] & (owner[:n] == owner[GRAM - 1 :])
    return mix(grams[use]), owner[:n][use]


def _positions(grams: np.ndarray, size: int) -> list[np.ndarray]:
    step = (grams >> np.uint64(32)) | np.uint64(1)
    return [((grams + np.uint64(i) * step) % np.uint64(size)).astype(np.int64) for i in range(HASHES)]


@dataclass
class LanguageFilter:
    """``masks``: positions x words of 64 languages; ``languages`` by bit."""

    languages: list[str]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        filled = [((self.masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(filled) ** HASHES

    def predict(self, texts: list[str], rates: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language and its share of the corrected hits (0 to 1) per text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        grams, owner = gram_hashes(texts)
        at = _positions(grams, len(self.masks))
        total = np.bincount(owner, minlength=len(texts)).astype(np.float64)
        hits = np.zeros((len(texts), len(self.languages)))
        for word in range(self.masks.shape[1]):
            known = self.masks[at[0], word]
            for positions in at[1:]:
                known = known & self.masks[positions, word]
            for i in range(word * 64, min(len(self.languages), word * 64 + 64)):
                bit = ((known >> np.uint64(i % 64)) & np.uint64(1)).astype(np.float64)
                hits[:, i] = np.bincount(owner, weights=bit, minlength=len(texts))
        hits = np.maximum(0.0, (hits - total[:, None] * rates) / (1 - np.minimum(rates, 0.999)))
        best, sums = hits.argmax(axis=1), hits.sum(axis=1)
        score = np.divide(hits.max(axis=1), sums, out=np.zeros(len(texts)), where=sums > 0)
        written = total > 0
        names = [self.languages[b] if w else UNDETERMINED for b, w in zip(best.tolist(), written.tolist(), strict=True)]
        return names, np.where(written, score, 0.0)


def train_filter(labelled: DataFrame, rows_per_language: int = 2000, positions: int = POSITIONS) -> LanguageFilter:
    """``labelled`` holds doc_id, text and lang; rows without any of them are
    left out. Learns from about ``rows_per_language`` texts a language, chosen by
    the hash of doc_id, or from all where there are fewer.

    A language's filter gets the n-grams that make up at least 1/50,000 of its
    text and are not much more usual in another language."""
    clean = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in clean.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilter([], np.zeros((positions, 1), dtype=np.uint64))
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(k, min(1.0, rows_per_language / n), i) for i, (k, n) in enumerate(sorted(counts.items()))], "lang string, share double, bit int")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = clean.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("bit", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for lo, hi, texts in text_blocks(batch.column(1), BLOCK):
                grams, owner = gram_hashes(texts)
                for bit in np.unique(bits[lo:hi]):
                    found, n = np.unique(grams[bits[lo:hi][owner] == bit], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), bit, dtype=np.int32)), pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], names=["bit", "gram", "n"])

    grams = sample.mapInArrow(count, "bit int, gram long, n long").groupBy("gram", "bit").agg(F.sum("n").alias("n"))
    per_gram = grams.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("bit", "n"))).alias("by_bit"))
    totals = {r["bit"]: r["n"] for r in grams.groupBy("bit").agg(F.sum("n").alias("n")).collect()}
    rates = [F.coalesce(F.element_at("by_bit", F.lit(i)), F.lit(0)) / max(1, totals.get(i, 0)) for i in range(len(languages))]
    usual = F.filter(
        F.transform(F.array(*rates), lambda r, i: F.struct(i.alias("bit"), r.alias("rate"))),
        lambda x: (x["rate"] >= 2e-5) & (x["rate"] >= 0.3 * F.col("most")),
    )
    chosen = per_gram.withColumn("most", F.array_max(F.array(*rates))).select("gram", F.explode(usual).alias("x")).select("gram", "x.bit")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(_positions(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), positions))
            bits = np.tile(batch.column(1).to_numpy(zero_copy_only=False), HASHES)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits // 64), pa.array(np.left_shift(np.int64(1), bits.astype(np.int64) % 64))], names=["at", "word", "mask"])

    # At most one row per position and 64 languages comes back.
    filled = chosen.mapInArrow(place, "at long, word int, mask long").groupBy("at", "word").agg(F.bit_or("mask").alias("mask")).toPandas()
    masks = np.zeros((positions, (len(languages) + 63) // 64), dtype=np.uint64)
    masks[filled["at"].to_numpy(np.int64), filled["word"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``docs`` with columns lang_pred and score in place of any of that name;
    the prediction sees ``text`` alone.

    A text that is missing or has no letter is ``und`` with score 0. Every row
    gives one row, repeated ones too."""
    rates = known.false_positive_rates() if known.languages else np.zeros(0)
    shared = docs.sparkSession.sparkContext.broadcast((known, rates))
    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rates = shared.value
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for lo, hi, texts in text_blocks(batch.column(at), BLOCK):
                names, scores = known.predict(texts, rates)
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*part.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)
