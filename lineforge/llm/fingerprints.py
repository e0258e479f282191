"""Document fingerprints from prefix polynomial hashes.

A text's prefix array answers for any two spans, of this text or another,
whether they are equal, and so finds by binary search how far two texts agree
from given places on. The fingerprint of a text keeps the smallest hashes of its
spans of fixed length; texts that share passages share such hashes, wherever the
passages stand.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lineforge.llm.texts import text_blocks

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 747_796_405)
SPAN = 10
KEPT = 64

_tables: dict[int, list[np.ndarray]] = {}


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo the Mersenne prime 2^31 - 1, for x below 2^62."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of ``base`` modulo the prime, kept between calls."""
    table = _tables.setdefault(base, [np.ones(1, dtype=np.uint64)])
    while len(table[0]) < n:
        table[0] = np.concatenate((table[0], _reduce(table[0] * np.uint64(pow(base, len(table[0]), PRIME)))))
    return table[0][:n]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


class PrefixHashes:
    """Prefix arrays of one text (two bases, so 62 bits decide equality)."""

    def __init__(self, text: str, bases: Sequence[int] = BASES):
        codes = code_points(text).astype(np.uint64) + np.uint64(1)
        self.length, self.bases = len(codes), tuple(bases)
        self.prefix = []
        for base in bases:
            sums = np.cumsum(_reduce(codes * _powers(base, len(codes))), dtype=np.uint64)
            self.prefix.append(np.concatenate(([np.uint64(0)], _reduce(sums))))

    def spans(self, starts: np.ndarray, length: int, base: int = 0) -> np.ndarray:
        """Hashes of the spans of ``length`` code points at ``starts``."""
        inverse = pow(self.bases[base], -1, PRIME)
        prefix = self.prefix[base]
        apart = prefix[starts + length] + np.uint64(PRIME) - prefix[starts]
        return _reduce(_reduce(apart) * _powers(inverse, self.length + 1)[starts])

    def span(self, start: int, length: int) -> tuple[int, ...]:
        at = np.array([start])
        return tuple(int(self.spans(at, length, i)[0]) for i in range(len(self.bases)))


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many code points of ``a`` from i and ``b`` from j on are the same."""
    # Spans at different places are compared after moving both to the same power.
    places = [(p, q, int(p[i]), int(q[j]), pow(base, i, PRIME), pow(base, j, PRIME)) for base, p, q in zip(a.bases, a.prefix, b.prefix, strict=True)]
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        n = (low + high + 1) // 2
        if all((int(p[i + n]) - before_p) * to_q % PRIME == (int(q[j + n]) - before_q) * to_p % PRIME for p, q, before_p, before_q, to_p, to_q in places):
            low = n
        else:
            high = n - 1
    return low


def fingerprint(text: str, span: int = SPAN, kept: int = KEPT) -> str:
    """The ``kept`` smallest span hashes, ascending, as eight hexadecimal digits
    each. A shorter text counts as one span; an empty one has no fingerprint."""
    if not text:
        return ""
    hashes = PrefixHashes(text, BASES[:1])
    length = min(span, hashes.length)
    found = hashes.spans(np.arange(hashes.length - length + 1), length)
    # Hashes are spread first, else small code points would decide which are small.
    found = (found * np.uint64(2_654_435_761) + np.uint64(length)) & np.uint64(0xFFFFFFFF)
    if len(found) > 4 * kept:
        least = np.unique(np.partition(found, 3 * kept)[: 3 * kept])
        found = least if len(least) >= kept else found
    return np.unique(found)[:kept].astype(">u4").tobytes().hex()


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint column for each text column: ``columns`` maps
    the text column to the new name. A missing text counts as empty; rows that
    repeat get equal fingerprints. New names replace columns of that name."""
    kept = df.drop(*columns.values())
    schema = StructType([*kept.schema.fields, *[StructField(name, StringType()) for name in columns.values()]])

    def remembered(known: dict[bytes, str], text: str) -> str:
        digest = blake2b(text.encode(), digest_size=16).digest()
        if digest not in known:
            known[digest] = fingerprint(text)
        return known[digest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_blocks(batch.column(batch.schema.get_field_index(c))) for c in columns]
            # Texts that repeat, in whatever column, are hashed once per batch.
            known: dict[bytes, str] = {}
            added = [pa.array([remembered(known, t) for _, _, block in column for t in block], pa.string()) for column in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *columns.values()])

    return kept.mapInArrow(run, schema)


def add_common_extension(df: DataFrame, a: str, b: str, name: str, a_start: str | None = None, b_start: str | None = None) -> DataFrame:
    """``df`` with a column that says how many code points the text columns ``a`` and
    ``b`` have in common, one after the other, from their starts on, or from the places
    (from 0) that the columns ``a_start`` and ``b_start`` hold. A missing text counts as
    empty. A missing place counts as 0, and one outside of the text has nothing in
    common. The new name replaces a column of that name."""
    kept = df.drop(name)
    schema = StructType([*kept.schema.fields, StructField(name, LongType())])

    def places(batch: pa.RecordBatch, column: str | None) -> list[int]:
        return [at or 0 for at in batch.column(batch.schema.get_field_index(column)).to_pylist()] if column else [0] * batch.num_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t for _, _, block in text_blocks(batch.column(batch.schema.get_field_index(c))) for t in block) for c in (a, b)]
            found = []
            for x, y, i, j in zip(*texts, places(batch, a_start), places(batch, b_start), strict=True):
                inside = 0 <= i < len(x) and 0 <= j < len(y)
                found.append(common_extension(PrefixHashes(x), i, PrefixHashes(y), j) if inside else 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, name])

    return kept.mapInArrow(run, schema)


def likeness(a: str, b: str, kept: int = KEPT) -> Column:
    """How alike two texts are by their fingerprint columns, 0 to 1: the share
    of the smallest hashes of both together that each text has. Two empty texts
    are alike, an empty and another one are not."""
    def parts(name: str) -> Column:
        whole = F.coalesce(F.col(name), F.lit(""))
        return F.regexp_extract_all(whole, F.lit("([0-9a-f]{8})"), F.lit(1))

    least = F.slice(F.array_sort(F.array_union(parts(a), parts(b))), 1, kept)
    shared = F.size(F.array_intersect(least, F.array_intersect(parts(a), parts(b))))
    return F.when(F.size(least) == 0, F.lit(1.0)).otherwise(shared / F.size(least))
