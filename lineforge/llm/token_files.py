"""Token ids in Parquet: list columns with dictionary-encoded ids, small row
groups and page indexes, so that a reader can fetch single documents or only
their lengths.

Encoding long texts one by one repeats the work for every common word. Here texts
in Latin letters are cut into the tokenizer's own pre-tokens by array operations,
each distinct pre-token is encoded once by the tokenizers library, and its ids are
put in place for every occurrence. Texts with other characters go through the
library whole. Both ways give the same ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.config import new_run_dir
from lineforge.llm.storage import stored
from lineforge.llm.texts import span_hashes, text_blocks

END_ID = 1
# Pre-tokens remembered by a Python worker, about 100 bytes each.
REMEMBERED = 400_000
ROW_GROUP_BYTES = 16 << 20

# Characters whose lower case and class are the same for every library.
_LATIN = re.compile("[\t\n\r -~À-ÖØ-öø-įı-ſ]*")
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
_CLASS = np.full(256, _SIGN, dtype=np.uint8)
_CLASS[[9, 10, 13, 32]] = _SPACE
_CLASS[48:58] = _NUMBER
_CLASS[97:123] = _LETTER
_CLASS[128:] = _LETTER


def pre_tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pre-tokens in lower-case UTF-8 bytes: runs of letters,
    single digits, runs of signs, and the endings 's 't 'm 'd 're 've 'll."""
    kind = _CLASS[data]
    cut = np.concatenate(([True], (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)))
    marks = np.flatnonzero((data == 39) & cut)
    if len(marks):
        after = np.concatenate((data, np.zeros(3, dtype=np.uint8)))
        one, two = after[marks + 1], after[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        for size, at in ((2, marks[short]), (3, marks[long])):
            cut[at + 1] = False
            ends = at + size
            cut[ends[ends < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.concatenate((starts[1:], [len(data)]))
    words = kind[starts] != _SPACE
    return starts[words], ends[words]


class CachedEncoder:
    """Encodes many texts with a tokenizer file whose pre-tokens are as above
    and end with a token marked as a word end."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.closes[i] = token.endswith("</w>")
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._whole([" ".join(words)])[0]
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            one_by_one = self._whole(words)
            ids, ends = np.concatenate(one_by_one), np.cumsum([len(x) for x in one_by_one])
        number = len(self.known)
        self.known.update(zip(hashes.tolist(), range(number, number + len(words)), strict=True))
        self.ids = np.concatenate((self.ids, ids))
        self.ends = np.concatenate((self.ends, ends + self.ends[-1]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        latin = [bool(_LATIN.fullmatch(t)) and "<|" not in t for t in texts]
        other = iter(self._whole([t for t, ok in zip(texts, latin, strict=True) if not ok]))
        data = [t.lower().encode() for t, ok in zip(texts, latin, strict=True) if ok]
        raw = np.frombuffer(b"\n".join(data) + b"\n", dtype=np.uint8)
        starts, ends = pre_tokens(raw)
        distinct, first, place = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        keys = distinct.tolist()
        new = np.array([i for i, k in enumerate(keys) if k not in self.known], dtype=np.int64)
        if len(new):
            whole = raw.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [whole[a:b].decode() for a, b in spans])
        numbers = np.array([self.known[k] for k in keys], dtype=np.int64)[place]
        begin, size = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        upto = np.cumsum(size)
        ids = self.ids[np.repeat(begin - (upto - size), size) + np.arange(upto[-1] if len(upto) else 0)]
        offsets = np.searchsorted(starts, np.cumsum([0] + [len(d) + 1 for d in data]))
        bounds = np.concatenate(([0], upto))[offsets]
        own = iter(np.split(ids, bounds[1:-1]) if data else [])
        return [next(own) if ok else next(other) for ok in latin]


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> CachedEncoder:
    """One encoder per Python worker, so that later tasks know what earlier ones
    have encoded."""
    return CachedEncoder(path)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Write doc_id and ids (with ``end_id`` after each document) in ascending
    doc_id order: file names, rows in a file and ids all follow it.

    A missing text gives only the end id; a missing doc_id comes first; rows that
    repeat stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for lo, hi, texts in text_blocks(batch.column(1)):
                rows = [part for ids in encoder.encode(texts) for part in (ids, end)]
                sizes = np.cumsum([0] + [len(a) + 1 for a in rows[::2]], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(rows).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], names=["doc_id", "ids"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(run, "doc_id long, ids array<int>")
        .write.option("parquet.writer.version", "PARQUET_2_0")  # ascending ids as deltas
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .parquet(path)
    )


def read_token_index(df: DataFrame) -> DataFrame:
    """``df`` is a folder of token files as Spark reads it. Returns per document
    doc_id, start (ids before it), n_tokens and ids_crc32 (of the ids as
    little-endian 32-bit integers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            bounds = lists.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64()), batch.column(2), batch.column(3)],
                names=["doc_id", "n_tokens", "ids_crc32", "file", "row"],
            )

    rows = df.select("doc_id", "ids", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    index = stored(rows.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, file string, row long"), "index")
    # Offsets come from one sum per file, so no task sees more than a file's rows.
    by_name = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", F.coalesce(F.sum("total").over(by_name), F.lit(0)).alias("before"))
    in_file = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = index.withColumn("upto", F.sum("n_tokens").over(in_file)).join(files, "file")
    return placed.select("doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def tokenize(docs: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to ``path`` (a fresh shared folder if
    not given) and return their index as read back from them."""
    spark = docs.sparkSession
    path = path or new_run_dir(spark, "tokens")
    write_token_files(docs, tokenizer_file, path)
    return read_token_index(spark.read.schema("doc_id long, ids array<int>").parquet(path))
