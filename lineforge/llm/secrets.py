"""Secrets in texts, with the parts of a credential linked to each other.

Some parts are telling on their own: an assignment to a password-like name, a
cloud access key, a long hexadecimal string. Others are weak: a long mixed
string may be a secret or any identifier, and account names and addresses are
everywhere. Weak parts are therefore reported only when a complementary part
(something secret beside something that says where or for whom it works) lies
within the same scope. The parts of a text are joined as sorted intervals, so
a text with very many parts costs no more than sorting them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.texts import text_blocks

# Kinds that count on their own, in the order used to break ties.
BASE_KINDS = ("assign", "access", "hex")
# Code points between two parts of one credential, at most.
SCOPE = 300

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIXED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+")
_ACCOUNT = re.compile(
    r"""(?:user(?:name)?|login|account(?:_?id)?|client_?id|access_?key_?id)["']?\x20?[:=]\x20?["']?[A-Za-z0-9._@-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
# Tried only where a run of scheme characters begins, so long runs cost no more than reading them.
_ENDPOINT = re.compile(r"""(?<![a-z0-9+.-])[0-9+.-]*+([a-z][a-z0-9+.-]++://[^\s"'<>]{4,})""")
_SECRET, _IDENTITY = 1, 2
_ROLES = {"assign": _SECRET, "hex": _SECRET, "mixed": _SECRET, "access": _IDENTITY, "account": _IDENTITY, "endpoint": _IDENTITY}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Parts that count on their own, each kind from left to right."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def weak_spans(text: str) -> list[tuple[str, int, int]]:
    """Parts that mean something only beside a complementary one."""
    found = [
        ("mixed", *m.span())
        for m in _MIXED.finditer(text)
        if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
    ]
    found += [("account", *m.span()) for m in _ACCOUNT.finditer(text)]
    if "://" in text:
        found += [("endpoint", *m.span(1)) for m in _ENDPOINT.finditer(text)]
    return found


def overlaps(spans: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each interval (start, end): does one of ``others`` share a code point with
    it? Both are arrays of two columns."""
    if not len(spans) or not len(others):
        return np.zeros(len(spans), dtype=bool)
    starts = others[np.argsort(others[:, 0], kind="stable")]
    reach = np.maximum.accumulate(starts[:, 1])  # the furthest end among intervals that begin so far
    before = np.searchsorted(starts[:, 0], spans[:, 1])
    return (before > 0) & (reach[np.maximum(before - 1, 0)] > spans[:, 0])


def beside(spans: np.ndarray, others: np.ndarray, scope: int = SCOPE) -> np.ndarray:
    """For each interval: does one of ``others`` end before it or begin after it, at
    most ``scope`` away? One that overlaps it, like a key within an address, is a part
    of the same thing and not a second one."""
    if not len(spans) or not len(others):
        return np.zeros(len(spans), dtype=bool)
    starts, ends = np.sort(others[:, 0]), np.sort(others[:, 1])
    last = np.searchsorted(ends, spans[:, 0], side="right") - 1
    following = np.searchsorted(starts, spans[:, 1])
    near_before = (last >= 0) & (ends[last] >= spans[:, 0] - scope)
    near_after = (following < len(starts)) & (starts[np.minimum(following, len(starts) - 1)] <= spans[:, 1] + scope)
    return near_before | near_after


def find_secrets(text: str, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """All reported parts by start, then kind."""
    base = base_spans(text)
    weak = weak_spans(text)
    if weak:
        taken = np.array([s[1:] for s in base], dtype=np.int64).reshape(-1, 2)
        # A weak part inside one that counts already adds nothing.
        free = ~overlaps(np.array([s[1:] for s in weak], dtype=np.int64), taken)
        weak = [s for s, ok in zip(weak, free, strict=True) if ok]
    parts = base + weak
    of_role = {
        role: np.array([p[1:] for p in parts if _ROLES[p[0]] == role], dtype=np.int64).reshape(-1, 2)
        for role in (_SECRET, _IDENTITY)
    }
    linked = []
    for role, other in ((_SECRET, _IDENTITY), (_IDENTITY, _SECRET)):
        own = [w for w in weak if _ROLES[w[0]] == role]
        near = beside(np.array([w[1:] for w in own], dtype=np.int64).reshape(-1, 2), of_role[other], scope)
        linked += [w for w, ok in zip(own, near, strict=True) if ok]
    order = [*BASE_KINDS, "mixed", "account", "endpoint"]
    return sorted(base + linked, key=lambda s: (s[1], order.index(s[0]), s[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
            for _, _, texts in text_blocks(batch.column(1))
            for t in texts
        ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, type=kind)], names=["doc_id", "secrets"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` holds doc_id and text; other columns are ignored. Returns
    doc_id and ``secrets``: structs of kind, start and end in code points (end
    exclusive), by start. A missing or empty text has none; rows that repeat
    give a row each."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(_scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")
