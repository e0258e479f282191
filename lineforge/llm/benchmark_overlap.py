"""Benchmark items that occur in training documents, also edited.

The word n-grams of an item are its seeds. Documents are read in overlapping
windows; those that hold any item n-gram are kept and joined to the items by rare
seeds. A seed that many items share, like "which of the following", only counts
together with one of the item's rarest words, of which every copy keeps at least one.
Pairs whose window lacks too many of the item's words to reach the least
score are left out, and all others are aligned word by word (Smith-Waterman).
The score is what the best alignment reaches of what the item itself would. Long
items are aligned in parts whose scores add up, so windows stay short. A
copy that keeps no ``GRAM`` consecutive words of its item is not found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.storage import stored
from lineforge.llm.texts import mix, text_blocks, word_hashes

GRAM = 3
# Positions of the filter that picks windows; more items only let more through.
FILTER_POSITIONS = 1 << 21
# Longer items are cut into parts of at most so many words.
PART_WORDS = 128
# Seeds in more parts than this are common.
MOST_SHARED = 50
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.5

_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without ASCII punctuation, and where each
    text's words begin."""
    return word_hashes([t.lower().encode("utf-8", "replace").translate(_PLAIN) for t in texts])


def word_grams(words: np.ndarray) -> np.ndarray:
    """A hash for every ``GRAM`` consecutive words."""
    n = max(0, len(words) - GRAM + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM):
        out = out * np.uint64(0x2545F4914F6CDD1D) + words[k : k + n]
    return mix(out)


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """The best local alignment score of each item with its window, as a share
    of the item's full score. A gap costs the same per word, so the best gap
    before each place is a running maximum along the row."""
    rows, width = max(map(len, items)), max(map(len, windows))
    a = np.zeros((len(items), rows), dtype=np.int64)
    b = np.ones((len(items), width), dtype=np.int64)
    for i, (item, window) in enumerate(zip(items, windows, strict=True)):
        a[i, : len(item)] = item | 2
        b[i, : len(window)] = window | 2
    slope = np.arange(width + 1) * -GAP
    last = np.zeros((len(items), width + 1), dtype=np.int32)
    best = np.zeros(len(items), dtype=np.int32)
    for r in range(rows):
        step = np.where(a[:, r, None] == b, MATCH, MISMATCH)
        row = np.zeros_like(last)
        row[:, 1:] = np.maximum(np.maximum(last[:, :-1] + step, last[:, 1:] + GAP), 0)
        last = (np.maximum.accumulate(row + slope, axis=1) - slope).astype(np.int32)
        last[a[:, r] == 0] = 0
        best = np.maximum(best, last.max(axis=1))
    return best / (MATCH * np.array([len(x) for x in items]))


PART_SCHEMA = "item_id long, version long, part int, weight double, item_words array<long>, grams array<long>"
PART_KEY = ["item_id", "version", "part"]


def _item_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of all items: ``version`` tells texts of one item_id apart, and
    ``weight`` is the part's share of its item."""
    for batch in batches:
        words, bounds = plain_words([t or "" for t in batch.column(1).to_pylist()])
        rows = []
        for item_id, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a < GRAM:
                continue
            version = int(mix(np.cumsum(mix(words[a:b]), dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))
            for number, part in enumerate(np.array_split(words[a:b], -(-(b - a) // PART_WORDS))):
                rows.append((item_id, version, number, len(part) / (b - a), part.view(np.int64), word_grams(part).view(np.int64)))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=[*PART_KEY, "weight", "item_words", "grams"]
            )


def _rarest_words(parts: DataFrame, least_score: float) -> DataFrame:
    """``(*PART_KEY, word)``: so many of each part's rarest words that a window without
    any of them cannot reach the least score."""
    words = parts.select(*PART_KEY, F.size("item_words").alias("n"), F.explode(F.array_distinct("item_words")).alias("word"))
    usual = words.groupBy("word").agg(F.count("*").alias("parts"))
    ranked = words.join(usual, "word").groupBy(*PART_KEY, "n").agg(F.array_sort(F.collect_list(F.struct("parts", "word"))).alias("by_rarity"))
    missing = F.floor(F.col("n") * (1 - least_score) + 1e-9).cast("int")
    return ranked.select(*PART_KEY, F.explode(F.slice("by_rarity", F.lit(1), missing + 1)).alias("w")).select(*PART_KEY, "w.word")


def _pairs(parts: DataFrame, near: DataFrame, least_score: float, most_shared: int) -> DataFrame:
    """Windows and item parts that may match: doc_id, place and PART_KEY."""
    hits = near.select("doc_id", "place", F.explode("grams").alias("gram"))
    seeds = parts.select(*PART_KEY, F.explode(F.array_distinct("grams")).alias("gram"))
    common = stored(seeds.groupBy("gram").agg(F.count("*").alias("n")).filter(F.col("n") > most_shared).select("gram"), "common")
    wanted = ["doc_id", "place", *PART_KEY]
    if common.limit(1).count() == 0:
        return hits.join(seeds, "gram").select(wanted).distinct()
    rare = hits.join(seeds.join(common, "gram", "left_anti"), "gram").select(wanted)
    told_apart = seeds.join(common, "gram").join(_rarest_words(parts, least_score), PART_KEY)
    with_common = near.select("doc_id", "place", "words", F.explode("grams").alias("gram")).join(common, "gram")
    words = with_common.select("doc_id", "place", "gram", F.explode(F.array_distinct("words")).alias("word"))
    return rare.union(words.join(told_apart, ["gram", "word"]).select(wanted)).distinct()


def benchmark_overlap(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, most_shared: int = MOST_SHARED) -> DataFrame:
    """``docs`` holds doc_id and text, ``items`` item_id and text; other columns
    are ignored. Returns doc_id, item_id and score for every document that holds
    an item with a score of ``least_score`` or more, one row a pair.

    Missing and empty texts match nothing, nor do items of fewer than three words,
    which occur by chance. Rows without an id are left out, as no result could name
    them; rows that repeat one count as one document or item."""
    spark = docs.sparkSession
    known = stored(
        items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
        .filter("item_id is not null")
        .mapInArrow(_item_parts, PART_SCHEMA),
        "items",
    )
    longest = known.agg(F.max(F.size("item_words"))).first()[0] or 0
    step = max(32, 2 * longest)
    at = F.pmod(F.col("gram"), F.lit(FILTER_POSITIONS)).alias("at")
    marked = known.select(F.explode("grams").alias("gram")).select(at).distinct().toPandas()["at"]
    picks = np.zeros(FILTER_POSITIONS, dtype=bool)
    picks[marked.to_numpy(np.int64)] = True
    shared = spark.sparkContext.broadcast(np.packbits(picks))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows of two steps, one step apart, that may hold an item n-gram."""
        picks = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for lo, _, texts in text_blocks(batch.column(1)):
                words, bounds = plain_words(texts)
                grams = word_grams(words)
                hits = np.flatnonzero(picks[grams.view(np.int64) % FILTER_POSITIONS])
                owner = np.searchsorted(bounds, hits, side="right") - 1
                inside = hits + GRAM <= bounds[owner + 1]
                hits, owner = hits[inside], owner[inside]
                number = (hits - bounds[owner]) // step
                both = {(o, n - d) for o, n in set(zip(owner.tolist(), number.tolist(), strict=True)) for d in (0, 1) if n >= d}
                rows = []
                for o, n in sorted(both):
                    a = bounds[o] + n * step
                    b = min(a + 2 * step, bounds[o + 1])
                    found = hits[np.searchsorted(hits, a) : np.searchsorted(hits, b - GRAM + 1)]
                    if len(found):
                        rows.append((ids[lo + o], n, words[a:b].view(np.int64), np.unique(grams[found]).view(np.int64)))
                if rows:
                    doc, place, inner, seeds = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc, pa.int64()), pa.array(place, pa.int64()), pa.array(inner, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64()))],
                        names=["doc_id", "place", "words", "grams"],
                    )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    near = stored(source.mapInArrow(windows, "doc_id long, place long, words array<long>, grams array<long>"), "windows")
    pairs = _pairs(known, near, least_score, most_shared)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                sides = [[np.asarray(x.values) for x in part.column(i)] for i in (5, 6)]
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(align(*sides))], names=["doc_id", *PART_KEY, "weight", "score"])

    # Each word of the item that the window lacks is at least one match less.
    n_words = F.size("item_words")
    best_possible = (n_words - F.size(F.array_except("item_words", "words"))) / n_words
    texts = pairs.join(near.select("doc_id", "place", "words"), ["doc_id", "place"]).join(known.drop("grams"), PART_KEY)
    columns = ["doc_id", *PART_KEY, "weight", "item_words", "words"]

    def aligned(chosen: DataFrame) -> DataFrame:
        return chosen.select(columns).mapInArrow(score, "doc_id long, item_id long, version long, part int, weight double, score double")

    found = aligned(texts.filter(best_possible >= least_score))
    if known.filter("weight < 1").limit(1).count():
        # An item reaches the least score only if one of its parts does; only then do
        # its other parts matter.
        found = stored(found, "aligned")
        begun = found.filter((F.col("weight") < 1) & (F.col("score") >= least_score)).select("doc_id", "item_id", "version").distinct()
        others = aligned(texts.filter(best_possible < least_score).join(begun, ["doc_id", "item_id", "version"], "left_semi"))
        parts = found.union(others).groupBy("doc_id", *PART_KEY).agg(F.max(F.col("score") * F.col("weight")).alias("score"))
        found = parts.groupBy("doc_id", "item_id", "version").agg(F.sum("score").alias("score"))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score")).filter(F.col("score") >= least_score - 1e-9)
