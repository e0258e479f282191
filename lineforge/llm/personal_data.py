"""Personal data in texts: patterns for well-formed values, and a linear-chain
conditional random field for values written in other ways.

The field sees only the shape of words (how many digits, which punctuation, a
few cue words) of a word and its neighbours. It is trained from a small table of
marked lines. Most words cannot be part of a value whatever stands beside them;
the best path is certain to pass outside there, so texts are cut at such words
and only what remains is decoded, many pieces at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.secrets import overlaps
from lineforge.llm.texts import text_blocks

BASE_KINDS = ("email", "ip", "card", "phone")
LABELS = ("", "phone", "email")

# Made-up lines to train on. Values are marked [kind value]; they are of the
# kinds that the patterns below do not cover.
MARKED_LINES = """\
Call [phone 030 555-0142] before noon.
Tel. [phone (030) 555 0199] or ask at the desk.
phone: [phone 555-0134 ]
Phone [phone 0171 5550147] and leave a message.
Fax [phone 040/555-0188] is for orders only.
Telefon [phone 089 / 555 0121] ab acht Uhr.
Telefono [phone 91 555 01 77] por la tarde.
Telephone [phone 01 55 50 01 23] le matin.
You can reach me under [phone (212) 555-0168] today.
mobile [phone 07700 900123] works best
Tel [phone 555-0111] Fax [phone 555-0112]
mail me: [email anna (at) example (dot) org] please
E-mail [email bruno (at) example.com] for details.
Write to [email carla [at] example [dot] net] soon.
mail [email dora at example dot org] works too
contact [email emil(at)example.org] with questions
The house has 12 rooms and 3 floors.
Version 4.0. of the text was released in 2019.
It costs 1,250.00 or 15 % less (see page 7).
In 1998 there were 450 (or 500) people at the fair.
Chapter 3. deals with 2.0. licences.
Order 4711 holds 12 pieces, 3-4 weeks.
The meeting is at 10:30 on 12/05/2021.
She was at home (again) and read a book.
the dot on the map is at the river
Score 3-2 after 90 minutes, 45-50 in all.
Number 5927243074273351 is a part number.
Item 12-4456-8890 is sold out.
( a ) and ( b ) hold, [ c ] does not
x = 17 and y = +1 give 18
"""

_CUES = {
    "phone": ("tel", "tel.", "phone", "phone:", "call", "fax", "telefon", "telefono", "telephone", "mobile", "under"),
    "mail": ("mail", "mail:", "e-mail", "email", "email:", "write", "contact"),
    "at": ("at", "(at)", "[at]"),
    "dot": ("dot", "(dot)", "[dot]"),
}
_CUE_OF = {word: i for i, words in enumerate(_CUES.values(), 1) for word in words}
_CUE_BYTES = sorted({len(w) for w in _CUE_OF})

_LETTER, _AT, _BRACKET, _DASH, _DOT, _OTHER = (1 << i for i in range(6))
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = _LETTER
_CLASS[128:] = _LETTER
_CLASS[[ord(c) for c in "0123456789 \t\n\r\v\f"]] = 0
for _chars, _bit in (("@", _AT), ("()[]", _BRACKET), ("-/", _DASH), (".", _DOT)):
    _CLASS[[ord(c) for c in _chars]] = _bit
_DIGIT = np.zeros(256, dtype=np.int32)
_DIGIT[48:58] = 1
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_DIGIT_STEPS = np.array([1, 2, 3, 4, 5, 7, 9, 12])
_SHAPES = (len(_DIGIT_STEPS) + 1) * 64 * (len(_CUES) + 1)


def word_shapes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and its shape as one number."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return (np.zeros(0, dtype=np.int64),) * 3
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[raw], [True]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, starts
    classes = np.bitwise_or.reduceat(_CLASS[raw], starts).astype(np.int64)
    digits = np.add.reduceat(_DIGIT[raw], starts)
    cues = np.zeros(len(starts), dtype=np.int64)
    for size in _CUE_BYTES:
        at = np.flatnonzero(ends - starts == size)
        if len(at):
            words = (raw[starts[at][:, None] + np.arange(size)] | 0x20).astype(np.uint8)
            packed = words.view(f"S{size}").ravel()
            for word, cue in _CUE_OF.items():
                if len(word) == size:
                    cues[at[packed == bytes(c | 0x20 for c in word.encode())]] = cue
    steps = np.searchsorted(_DIGIT_STEPS, digits, side="right")
    return starts, ends, (steps * 64 + classes) * (len(_CUES) + 1) + cues


def _traits() -> np.ndarray:
    """The traits (digits, each punctuation class, cue) of every shape number."""
    shape = np.arange(_SHAPES)
    cue, rest = shape % (len(_CUES) + 1), shape // (len(_CUES) + 1)
    steps, classes = rest // 64, rest % 64
    columns = [steps == i for i in range(len(_DIGIT_STEPS) + 1)] + [(classes >> i) & 1 == 1 for i in range(6)]
    columns += [classes == 0, classes == _LETTER] + [cue == i for i in range(len(_CUES) + 1)]
    return np.stack(columns, axis=1).astype(np.float64)


def _neighbours(shapes: np.ndarray) -> np.ndarray:
    """Each word's shape between the shapes before and after it (-1: none)."""
    return np.stack((np.concatenate(([-1], shapes[:-1])), shapes, np.concatenate((shapes[1:], [-1]))), axis=1)


def parse_marked(line: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The plain text of a marked line and its values: label, start, end."""
    text, spans, at = "", [], 0
    for m in re.finditer(r"\[(phone|email) ((?:[^\[\]]|\[[^\[\]]*\])*)\]", line):
        text += line[at : m.start()]
        spans.append((LABELS.index(m[1]), len(text), len(text) + len(m[2])))
        text += m[2]
        at = m.end()
    return text + line[at:], spans


class WordShapeField:
    """A linear-chain conditional random field; ``emission`` holds a weight per
    position (before, at, after), shape and label, ``transition`` one per pair
    of labels."""

    def __init__(self, emission: np.ndarray, transition: np.ndarray):
        self.emission, self.transition = emission, transition

    @classmethod
    def train(cls, lines: Sequence[str], rounds: int = 400, rate: float = 0.1, decay: float = 0.01) -> WordShapeField:
        """Maximise the likelihood of the marked lines by gradient steps."""
        traits, n = _traits(), len(LABELS)
        examples = []
        for line in lines:
            text, spans = parse_marked(line)
            data = text.encode()
            starts, _, shapes = word_shapes(data)
            gold = np.zeros(len(starts), dtype=np.int64)
            for label, a, b in spans:
                inside = (starts >= len(text[:a].encode())) & (starts < len(text[:b].encode()))
                gold[inside] = label
            if len(starts):
                near = _neighbours(shapes)
                examples.append((np.where(near[:, :, None] >= 0, traits[near], 0.0), gold))
        weights, steps = np.zeros((3, traits.shape[1], n)), np.zeros((n, n))
        sums = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]
        for _ in range(rounds):
            grads = [-decay * weights, -decay * steps]
            for x, gold in examples:
                scores = np.einsum("tpf,pfl->tl", x, weights)
                node, edge = _marginals(scores, steps)
                wanted = np.eye(n)[gold]
                grads[0] += np.einsum("tpf,tl->pfl", x, wanted - node)
                np.add.at(grads[1], (gold[:-1], gold[1:]), 1.0)
                grads[1] -= edge
            for value, grad, total in zip((weights, steps), grads, sums, strict=True):
                total += grad**2
                value += rate * grad / np.sqrt(total)
        return cls(np.einsum("sf,pfl->psl", traits, weights), steps)

    def decode(self, shapes: np.ndarray) -> np.ndarray:
        """The labels of the most likely path over the words of one text."""
        scores = self.emission[1][shapes].copy()
        scores[1:] += self.emission[0][shapes[:-1]]
        scores[:-1] += self.emission[2][shapes[1:]]
        # Two transitions touch a word; beyond their widest effect its own score decides.
        margin = 2 * (self.transition.max() - self.transition.min())
        unsure = scores[:, 0] - scores[:, 1:].max(axis=1) <= margin
        labels = np.zeros(len(shapes), dtype=np.int64)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], unsure, [False]))))
        starts, ends = edges[::2], edges[1::2]
        for length in np.unique(ends - starts):
            at = starts[ends - starts == length][:, None] + np.arange(length)
            first, last = at[:, 0] > 0, at[:, -1] + 1 < len(shapes)
            labels[at] = self._viterbi(scores[at], first, last)
        return labels

    def _viterbi(self, scores: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Best paths of pieces of one length; ``after`` and ``before`` say
        whether a word outside any value stands at either end."""
        best = scores[:, 0] + after[:, None] * self.transition[0]
        back = []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.transition
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        last = (best + before[:, None] * self.transition[:, 0]).argmax(axis=1)
        path = [last]
        for choice in reversed(back):
            path.append(choice[np.arange(len(last)), path[-1]])
        return np.stack(path[::-1], axis=1)


def _marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities per word, and expected counts of label pairs."""
    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    n = len(scores)
    forward, backward = scores.copy(), np.zeros_like(scores)
    for t in range(1, n):
        forward[t] += total(forward[t - 1][:, None] + steps, 0)
    for t in range(n - 2, -1, -1):
        backward[t] = total(steps + scores[t + 1] + backward[t + 1], 1)
    norm = total(forward[-1], 0)
    edge = np.zeros_like(steps)
    for t in range(1, n):
        edge += np.exp(forward[t - 1][:, None] + steps + scores[t] + backward[t] - norm)
    return np.exp(forward + backward - norm), edge


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> list[tuple[str, int, int]]:
    found, free = [], 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
    return found


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed values by kind, each kind from left to right."""
    found = _emails(text) if "@" in text else []
    if _ANY_DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_ANY_DIGIT.findall(m[0])) <= 15]
    return found


def field_spans(texts: Sequence[str], field: WordShapeField) -> list[list[tuple[str, int, int]]]:
    """Values that the field finds in each text, without the punctuation after
    them. The texts are decoded together."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    data = [t.encode("utf-8", "replace") for t in texts]
    gap = b" \n \n "
    joined = gap.join(data)
    starts, ends, shapes = word_shapes(joined)
    # Code points before each byte: all bytes but those that continue a character.
    before = np.concatenate(([0], np.cumsum((np.frombuffer(joined, dtype=np.uint8) & 0xC0) != 0x80)))
    begins = np.cumsum([0] + [len(d) + len(gap) for d in data])
    bounds = np.searchsorted(starts, begins)
    for i in range(len(texts)):
        a, b = bounds[i], bounds[i + 1]
        if a == b:
            continue
        labels = field.decode(shapes[a:b])
        edges = np.flatnonzero(np.diff(np.concatenate(([0], labels, [0]))))
        for x, y in zip(edges[:-1], edges[1:], strict=True):
            if labels[x]:
                lo, hi = starts[a + x] - begins[i], ends[a + y - 1] - begins[i]
                value = data[i][lo:hi].decode().rstrip(".,;:!?\"'")
                start = int(before[starts[a + x]] - before[begins[i]])
                if value:
                    found[i].append((LABELS[labels[x]], start, start + len(value)))
    return found


def _plausible(kind: str, value: str) -> bool:
    digits = len(_ANY_DIGIT.findall(value))
    return 7 <= digits <= 15 if kind == "phone" else bool(re.search(r"\bat\b.*(\bdot\b|\.)", value, re.IGNORECASE))


def find_personal_data(texts: Sequence[str], field: WordShapeField) -> list[tuple[list, list]]:
    """Per text its well-formed values, and all values, each by kind, then start.
    What the field finds is added where it looks complete and overlaps no well-formed
    value."""
    out = []
    for text, more in zip(texts, field_spans(texts, field), strict=True):
        base = base_spans(text)
        more = [s for s in more if _plausible(s[0], text[s[1] : s[2]])]
        if more and base:
            known = np.array([s[1:] for s in base], dtype=np.int64)
            taken = overlaps(np.array([s[1:] for s in more], dtype=np.int64), known)
            more = [s for s, t in zip(more, taken, strict=True) if not t]
        out.append((base, sorted(base + more, key=lambda s: (BASE_KINDS.index(s[0]), s[1])) if more else base))
    return out


def personal_data_spans(docs: DataFrame, lines: Sequence[str] | None = None) -> DataFrame:
    """``docs`` holds doc_id and text; other columns are ignored. Returns
    doc_id, ``base`` (well-formed values) and ``found`` (these and what the
    field adds): structs of kind, start and end in code points (end exclusive),
    by kind, then start. A missing or empty text has none; rows that repeat give
    a row each. ``lines`` is the marked table to train on."""
    field = WordShapeField.train(MARKED_LINES.splitlines() if lines is None else lines)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def column(rows: list) -> pa.Array:
            return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in r] for r in rows], type=kind)

        for batch in batches:
            for lo, hi, texts in text_blocks(batch.column(1)):
                base, found = zip(*find_personal_data(texts, field), strict=True)
                ids = batch.column(0).slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([ids, column(base), column(found)], names=["doc_id", "base", "found"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = "array<struct<kind:string,start:long,end:long>>"
    return source.mapInArrow(scan, f"doc_id long, base {spans}, found {spans}")
