"""Whole texts as arrays: word hashes and word shingles of many texts at once.

Words are the runs of bytes other than ASCII white space (the space and the
five control characters from tab to carriage return). A block of texts is laid
out in one byte array, so the work per word is a few numpy operations and the
memory per block is bounded; a single longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES * 2)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def blocks(sizes: Iterable[int], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of these sizes with about ``limit`` together."""
    start, end, total = 0, 0, 0
    for size in sizes:
        if total and total + size > limit:
            yield start, end
            start, total = end, 0
        end += 1
        total += size + 1
    if start < end:
        yield start, end


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, list[str]]]:
    """A text column block by block: first row, row after the last, and the texts.
    A missing text counts as empty. Only one block at a time is in Python's memory."""
    for lo, hi in blocks(pc.fill_null(pc.binary_length(column), 0).to_pylist(), limit):
        yield lo, hi, [t or "" for t in column.slice(lo, hi - lo).to_pylist()]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they
    stand."""
    power, inverse = _power_tables(len(data) + 1)
    prefix = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * power[: len(data)], dtype=np.uint64)))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin
    (one more entry than texts)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``words``-word shingles as ascending 64-bit hashes,
    one text after the other, and where each text's set begins.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has an empty set."""
    hashes, bounds = word_hashes(texts)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate((hashes, np.zeros(words, dtype=np.uint64)))
    grams = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        grams += padded[k : k + len(hashes)] * factors[k]
    grams = mix(grams)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(grams[a : b - words + 1]))
        elif b > a:
            sets.append(mix(np.sum(hashes[a:b] * factors[: b - a], keepdims=True, dtype=np.uint64)))
        else:
            sets.append(grams[:0])
    sizes = np.cumsum([0] + [len(s) for s in sets])
    return (np.concatenate(sets) if sets else grams[:0]), sizes
