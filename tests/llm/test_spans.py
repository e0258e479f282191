"""Secrets and personal data. All credentials and values here are made up."""

import random
import re
import time

import numpy as np

from lineforge.llm import personal_data, secrets
from lineforge.llm.texts import blocks

HEX = "0123456789abcdef0123456789"


def kinds(text):
    return [k for k, _, _ in secrets.find_secrets(text)]


def test_base_secrets_follow_their_patterns():
    assert kinds('password = "hunter22"') == ["assign"]
    assert kinds("token: abc") == []  # value too short
    assert kinds("API_KEY='abcdef'") == ["assign"]
    assert kinds("AKIA" + "A1" * 8) == ["access"]
    assert kinds("AKIA" + "A1" * 7) == []
    assert kinds(f"({HEX})") == ["hex"]
    assert kinds(f'secret="{HEX}"') == ["assign", "hex"]
    # A short value uses up its match; what follows in it is not tried again.
    assert kinds("secret: token: abcdef") == []


def test_weak_parts_need_a_complementary_one_nearby():
    mixed = "wJalrXUtnFEMIK7MDENGbPxRfiCYzzMADEUPKEYx"
    assert kinds(mixed) == []
    assert kinds("see https://db.example.org/login") == []
    assert kinds(f"https://db.example.org/login {mixed}") == ["endpoint", "mixed"]
    assert kinds(f"https://db.example.org/login {'x ' * 400} {mixed}") == []
    assert kinds(f"username=anna password=hunter22 {'x ' * 400} username=bert") == ["account", "assign"]


def test_linked_parts_are_reported_in_full_length():
    mixed = "aB3/" * 500
    account = "login=" + "anna." * 50
    endpoint = "long-scheme-name+https://db.example.org/" + "path/" * 100
    text = f"{endpoint} {account} {mixed}=="
    found = {k: text[a:b] for k, a, b in secrets.find_secrets(text)}
    assert found == {"endpoint": endpoint, "account": account, "mixed": mixed}


def test_secret_spans_of_odd_rows(documents):
    rows = [(1, None), (2, ""), (2, ""), (None, "é password=hunter22"), (4, f"{'a ' * 100_000}{HEX}")]
    got = sorted(((r["doc_id"] or 0), [tuple(s) for s in r["secrets"]]) for r in secrets.secret_spans(documents(rows)).collect())
    assert got == [(0, [("assign", 2, 19)]), (1, []), (2, []), (2, []), (4, [("hex", 200_000, 200_026)])]
    assert secrets.secret_spans(documents([])).collect() == []


def plain_personal_data(text):
    """The patterns applied as they are written down."""
    digits = lambda s: re.sub(r"\D", "", s)

    def luhn(s):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(s[::-1])) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, pattern, ok in rules for m in re.finditer(pattern, text) if ok(m[0])]


def test_base_personal_data_equals_the_plain_patterns():
    texts = [
        "a@b.c x@y @b.c@d.e.f a@b@c.d .@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.255 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112",
        "4111111111111111 4111111111111111", "+1 (017) 555-7713. +12 +1234567890123456 ++49 30 1234567)", "0" * 5000 + ".1.1.1",
    ]
    for text in texts[:-1]:
        assert personal_data.base_spans(text) == plain_personal_data(text)
    assert personal_data.base_spans(texts[-1]) == [("ip", 0, 5006)]


def test_word_shapes_find_other_ways_of_writing():
    field = personal_data.WordShapeField.train(personal_data.MARKED_LINES.splitlines())
    texts = ["Please call 030 555-0163 tomorrow.", "nora (at) example (dot) com", "There were 12 dogs and 450 cats in 2003.", "née 4.0. ou 7"]
    found = [found for _, found in personal_data.find_personal_data(texts, field)]
    assert [t[a:b] for t, spans in zip(texts, found, strict=True) for _, a, b in spans] == ["030 555-0163", "nora (at) example (dot) com"]


def test_pieces_decode_like_whole_texts():
    """Cutting at certain words leaves the best path as it is."""
    field = personal_data.WordShapeField.train(personal_data.MARKED_LINES.splitlines())
    for line in personal_data.MARKED_LINES.splitlines():
        shapes = personal_data.word_shapes(personal_data.parse_marked(line)[0].encode())[2]
        scores = field.emission[1][shapes].copy()
        scores[1:] += field.emission[0][shapes[:-1]]
        scores[:-1] += field.emission[2][shapes[1:]]
        whole = field._viterbi(scores[None], scores[:1, 0] < -1e99, scores[:1, 0] < -1e99)[0]
        assert field.decode(shapes).tolist() == whole.tolist()


def test_personal_data_of_odd_rows(documents):
    rows = [(1, None), (2, ""), (None, "é a@b.de"), (4, "word " * 60_000 + "a@b.de")]
    got = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in personal_data.personal_data_spans(documents(rows)).collect()}
    assert got == {1: [], 2: [], None: [("email", 2, 8)], 4: [("email", 300_000, 300_006)]}


def test_blocks_cover_all_texts_in_order():
    ranges = list(blocks([0, 5, 100, 0, 3, 3, 3], 8))
    assert [i for a, b in ranges for i in range(a, b)] == list(range(7))


def test_parts_within_one_another_are_no_pair():
    """An address with a long made-up id in it is one thing, not two parts of a credential."""
    part = "Ab1" * 14
    assert secrets.find_secrets(f"see https://files.example.org/{part}/page for more") == []
    two = secrets.find_secrets(f"https://files.example.org/x and {part}")
    assert [s[0] for s in two] == ["endpoint", "mixed"]


def test_intervals_against_all_pairs():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = (np.stack((s := rng.integers(0, 200, n), s + rng.integers(1, 30, n)), axis=1) for n in rng.integers(0, 9, 2))
        for i, (start, end) in enumerate(a.tolist()):
            assert secrets.overlaps(a, b)[i] == any(x < end and y > start for x, y in b.tolist())
            assert secrets.beside(a, b, 12)[i] == any(0 <= start - y <= 12 or 0 <= x - end <= 12 for x, y in b.tolist())


PLAIN = {
    "assign": (r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_base_spans_equal_the_plain_patterns():
    """On random texts made of pieces of all patterns."""
    rng = random.Random(9)
    pieces = ["password", "PassWD", "api_key", "apikey", "token", "ſecret", "secret", "'", '"', " ", "  ", ":", "=", "AKIA", "AKIA" + "Z9" * 8, "0a" * 12, "f" * 5, "x.y=z", "é", "\n", "abc123"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        plain = [(kind, *m.span()) for kind, (pattern, fits) in PLAIN.items() for m in re.finditer(pattern, text, re.ASCII) if fits(m)]
        assert secrets.base_spans(text) == plain, text


def test_many_values_cost_no_more_than_their_length():
    field = personal_data.WordShapeField.train(personal_data.MARKED_LINES.splitlines())
    line = "Tel. (030) 555 0199 é, mail a.b@example.org or +49 30 5550199.\n"
    begin = time.monotonic()
    ((base, found),) = personal_data.find_personal_data([line * 20_000], field)
    assert time.monotonic() - begin < 30
    assert len(base) == 40_000
    assert len(found) > 50_000
    text = line * 20_000
    assert {text[a:b] for kind, a, b in found if kind == "phone"} == {"(030) 555 0199", "+49 30 5550199"}


def test_field_on_marked_lines_kept_from_training():
    """Each fifth of the lines is judged by a field that learnt from the others."""
    lines = personal_data.MARKED_LINES.splitlines()
    right = wanted = given = 0
    for part in range(5):
        field = personal_data.WordShapeField.train([line for i, line in enumerate(lines) if i % 5 != part])
        held_out = [personal_data.parse_marked(line) for i, line in enumerate(lines) if i % 5 == part]
        for (_, marked), found in zip(held_out, personal_data.field_spans([text for text, _ in held_out], field), strict=True):
            values = {(personal_data.LABELS[label], a) for label, a, _ in marked}
            right += len(values & {s[:2] for s in found})
            wanted += len(values)
            given += len(found)
    assert right / wanted > 0.6
    assert right / given > 0.6
