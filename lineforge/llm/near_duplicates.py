"""Near-duplicate documents by SuperMinHash signatures.

Each shingle ranks all signature components by a permutation of its own, so
the first ranks spread over different components and the signature has a lower
variance than independent minima. Ranks are taken in rounds over all shingles
of a block of texts; a text drops out as soon as every component has a value,
since later ranks are larger.

Documents with equal shingle sets collapse to their smallest id. Signatures of
the rest are cut into bands; documents that share a band form a bucket. All
members of a bucket are first compared with its hub, the document that shares most
bands with others, which joins large groups of copies with one comparison a
document. What a member shares with the hub and what it has beside it bound how
similar it can be to any other member. Only pairs of different groups for which
that bound and their signatures allow a link are compared next, so no link is left
out for the size of a bucket. Links are confirmed on the full shingle sets and
grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.config import cut_lineage
from lineforge.llm.components import components
from lineforge.llm.storage import stored
from lineforge.llm.texts import mix, shingle_sets, text_blocks
from lineforge.plans.sizing import broadcast_if_small

SIGNATURE = 128
BAND_ROWS = 4
# Bits in which the 128-bit digests of two signatures may differ. A pair at the
# similarity of 0.75 differs in 16 on average, with a deviation of 3.7.
MAX_BITS_APART = 38
# Members of one hub that meet in one task; the members of a larger one are dealt to
# chunks of about this size, and chunks meet two by two.
CHUNK = 500


def signatures(sets: np.ndarray, bounds: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signatures, one row per set; ``size`` is a power of two.

    A component holds rank and random value of the shingle that ranks it first
    (rank in the top byte). Rows of empty sets hold the largest value."""
    n = len(bounds) - 1
    out = np.full(n * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    seeds = sets
    offset = (mix(seeds ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
    stride = (mix(seeds ^ np.uint64(0x14057B7EF767814F)) % np.uint64(size // 2)).astype(np.int64) * 2 + 1
    for rank in range(size):
        if not len(seeds):
            break
        component = (offset + rank * stride) & (size - 1)
        value = (mix(seeds + np.uint64(rank + 1)) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(out, owner * size + component, value)
        open_rows = out.reshape(n, size).max(axis=1) == np.iinfo(np.uint64).max
        keep = open_rows[owner]
        if not keep.all():
            owner, seeds, offset, stride = owner[keep], seeds[keep], offset[keep], stride[keep]
    return out.reshape(n, size)


def band_keys(rows: np.ndarray, band_rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of ``band_rows`` components."""
    n, size = rows.shape
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    sums = (rows * factors).reshape(n, size // band_rows, band_rows).sum(axis=2, dtype=np.uint64)
    return mix(sums + factors[: size // band_rows])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, texts in text_blocks(batch.column(1)):
            sets, bounds = shingle_sets([t.encode().lower() for t in texts])
            rows = signatures(sets, bounds)
            keys = band_keys(rows).view(np.int64)
            bits = np.packbits((mix(rows) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets), dtype=np.uint64)))
            again = np.concatenate(([np.uint64(0)], np.cumsum(mix(~sets), dtype=np.uint64)))
            counts = np.diff(bounds)
            lists = pa.ListArray.from_arrays(
                np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(lo, hi - lo).cast(pa.int64()),
                    pa.array(counts.astype(np.int64)),
                    pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                    pa.array((again[bounds[1:]] - again[bounds[:-1]]).view(np.int64)),
                    pa.array(np.ascontiguousarray(bits[:, 0])),
                    pa.array(np.ascontiguousarray(bits[:, 1])),
                    lists,
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "bands"],
            )


_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, bands array<long>"


def _compare(percent: int):
    """Compare the texts of hub (a) and member (b). Where others are in the bucket,
    ``shared`` counts the shingles of both and ``beside`` holds the member's others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, shared, beside = [], [], []
            last, hub = None, None
            for a, crowded, hub_text, text in zip(*(batch.column(i) for i in (0, 2, 3, 4)), strict=True):
                if a != last:
                    last, hub = a, shingle_sets([hub_text.as_py().encode().lower()])[0]
                own = shingle_sets([text.as_py().encode().lower()])[0]
                rest = np.setdiff1d(own, hub, assume_unique=True)
                both = len(own) - len(rest)
                linked.append(both > 0 and 100 * both >= percent * (len(hub) + len(own) - both))
                shared.append(both)
                beside.append(rest.view(np.int64) if crowded.as_py() else None)
            columns = [pa.array(linked, pa.bool_()), pa.array(shared, pa.int64()), pa.array(beside, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns], names=["a", "b", "linked", "shared", "beside"]
            )

    return run


def _in_chunks(rows: DataFrame, hub: str, member: str) -> DataFrame:
    """``rows`` with ``chunks``, the number of chunks of the hub, and ``chunk``, that of
    the member."""
    sizes = rows.groupBy(hub).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("_chunks")).filter("_chunks > 1")
    # Large hubs are few: one in CHUNK rows at most.
    dealt = rows.join(broadcast_if_small(sizes), hub, "left").withColumn("chunks", F.coalesce("_chunks", F.lit(1))).drop("_chunks")
    return dealt.withColumn("chunk", F.pmod(F.xxhash64(member), F.col("chunks")).cast("int"))


def _compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, crowded) with linked, shared and beside. The text of ``a`` goes
    to every chunk of its pairs once."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    involved = stored(texts.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared-texts")
    dealt = stored(_in_chunks(pairs, "a", "b"), "dealt-pairs")
    hubs = dealt.select("a", "chunk").distinct().join(involved.toDF("a", "text_a"), "a")
    both = dealt.join(involved.toDF("b", "text_b"), "b").join(hubs, ["a", "chunk"])
    compared = both.select("a", "b", "crowded", "text_a", "text_b").mapInArrow(
        _compare(percent), "a long, b long, linked boolean, shared long, beside array<long>"
    )
    return stored(compared, "compared")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` holds doc_id and text; other columns are ignored.

    Returns per row doc_id, n_shingles, component_id (smallest doc_id reachable
    over links, itself included) and kept (true for that smallest document).
    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more (sound for 75 and above).

    A missing or blank text has no shingles and no links. Rows without a doc_id
    are kept and never linked. Rows that repeat a doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = cut_lineage(texts.mapInArrow(_sketch, _SKETCH))
    linkable = sketch.filter("n_shingles > 0 and doc_id is not null")

    classes = cut_lineage(linkable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    copies = (
        linkable.select("set_a", "set_b", "n_shingles", "doc_id")
        .join(classes, ["set_a", "set_b", "n_shingles"])
        .filter("doc_id <> first_id")
        .select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    )

    distinct_sets = linkable.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id")
    member = F.struct("n_shingles", "doc_id", "bits_a", "bits_b").alias("member")
    members = distinct_sets.select("doc_id", member)
    buckets = distinct_sets.select(F.explode("bands").alias("bucket"), member)
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(buckets.join(sizes, "bucket"), "buckets")
    usual = buckets.groupBy("member.doc_id").agg(F.sum("members").alias("met"))
    placed = buckets.select("bucket", "members", "member", "member.doc_id").join(usual, "doc_id")
    hubs = placed.groupBy("bucket").agg(F.max_by("member", F.struct("met", "doc_id")).alias("hub"))
    pairs = (
        buckets.join(hubs, "bucket")
        .filter(F.col("member.doc_id") != F.col("hub.doc_id"))
        .groupBy(F.col("hub.doc_id").alias("a"), F.col("member.doc_id").alias("b"))
        .agg(F.max(F.col("members") > 2).alias("crowded"))
    )
    compared = _compared(stored(pairs, "pairs"), texts, percent)
    groups = components(copies.union(compared.filter("linked").select("a", "b")))

    near = compared.filter("beside is not null").join(groups.withColumnRenamed("node", "b"), "b", "left")
    near = near.select("a", "b", "shared", "beside", F.coalesce("component", "b").alias("component"))
    several = near.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    near = near.join(several.select("a"), "a").join(members.withColumnRenamed("doc_id", "b"), "b")
    near = _in_chunks(near.select("a", "b", F.struct("component", "shared", "beside", "member.*").alias("m")), "a", "b")
    others = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    near = near.select("a", "chunk", "m", others).select("a", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"), "chunk", "m")
    near = stored(near, "members")
    x, y = near.toDF("a", "i", "j", "x_chunk", "x"), near.toDF("a", "i", "j", "y_chunk", "y")
    # Members of one chunk meet where it is paired with itself, others in one pair of chunks.
    once = (F.col("x_chunk") != F.col("y_chunk")) | (x["i"] == x["j"])
    most = F.least("x.shared", "y.shared") + F.size(F.array_intersect("x.beside", "y.beside"))
    allowed = most * (100 + percent) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * percent
    apart = F.col("x.component") < F.col("y.component")
    together = (x["a"] == y["a"]) & (x["i"] == y["i"]) & (x["j"] == y["j"])
    rest = x.join(y, together & once & apart & F.when(_promising("x", "y", percent), allowed))
    rest = rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct().withColumn("crowded", F.lit(False))
    more = _compared(stored(rest, "pairs"), texts, percent).filter("linked").select("a", "b")
    groups = components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    return (
        sketch.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") <= F.col("component"), F.lit(True)).alias("kept"),
        )
    )


def _promising(x: str, y: str, percent: int) -> Column:
    """Whether two members may be similar by their digests and sizes."""
    apart = F.bit_count(F.col(f"{x}.bits_a").bitwiseXOR(F.col(f"{y}.bits_a"))) + F.bit_count(
        F.col(f"{x}.bits_b").bitwiseXOR(F.col(f"{y}.bits_b"))
    )
    small, large = F.least(f"{x}.n_shingles", f"{y}.n_shingles"), F.greatest(f"{x}.n_shingles", f"{y}.n_shingles")
    return (apart <= MAX_BITS_APART) & (small * 100 >= large * percent)
