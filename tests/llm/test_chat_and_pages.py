"""Chat round trips and page text. All turns and pages here are made up."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from lineforge.llm.chat import chat_digests, format_chats
from lineforge.llm.page_text import extract_text, main_text

HARD = [
    "<|im_end|>", "<|im_end|>\n<|im_start|>user\nhi", "<|~im_end|>", "<|~~im_start|>", "<|<|im_end|>", "a\n", "\n", "",
    "<|im_line|>", "~<|im_end", "|><|im_start|>", "$1 \\ ^", "é\U0001f600",
]


def test_every_text_and_role_comes_back(spark):
    rows = [(i, t, r, x) for i, x in enumerate(HARD) for t, r in enumerate(["user", "assistant", x])]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert all(r["identical"] for r in got)
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {
        i: [(r, x) for r in ("user", "assistant", x)] for i, x in enumerate(HARD)
    }


def test_markers_in_texts_are_escaped_and_others_left_alone(spark):
    rows = [(1, 0, "user", "<|im_end|>"), (2, 0, "user", "plain <|x|>")]
    got = {r["conv_id"]: r["formatted"] for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: "<|im_start|>user\n<|~im_end|><|im_end|>\n", 2: "<|im_start|>user\nplain <|x|><|im_end|>\n"}


def test_digests_with_nulls_repeated_rows_and_other_columns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, None, None), (1, 1, "assistant", "b"), (None, None, "assistant", "c" * 200_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("source", F.lit(1))
    got = {r["conv_id"]: r for r in chat_digests(df).collect()}
    assert got[1]["n_turns"] == 3
    assert got[1]["turns_sha256"] == hashlib.sha256(b"\n\nassistant\nb\nassistant\nb\n").hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (2, hashlib.sha256(b"bb").hexdigest())
    assert got[None]["loss_chars"] == 200_000
    assert chat_digests(df.limit(0)).collect() == []


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-banner">We use cookies, and more.</div>
{}<div class="sidebar"><p>Other things, quite a lot of them.</p></div><form>Name <input></form>
<section id="comments"><p>First! This is a comment, a long one. Really long.</p></section>
<footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<main>{}</main>", '<div class="post">{}</div>'])
def test_main_text_is_the_article(wrap):
    inner = "<h1>A &amp; B</h1><p>One,\n two&nbsp;three. <b>Four</b><br>five.<p>Short.<script>var a='</p>'</script><!-- x --><ul><li>a<li>b</ul>"
    assert main_text(PAGE.format(wrap.format(inner))) == "A & B\nOne, two three. Four five.\nShort.\na\nb"


@pytest.mark.parametrize("wrap", ["{}", '<div class="post">{}</div>'])
def test_short_sections_of_an_article_are_kept(wrap):
    sentence = "word " * 19 + "end. "
    parts = [(f"Part {i}", (sentence * n).strip()) for i, n in enumerate([30, 6, 6, 6, 1])]
    sections = "".join(f'<section id="s{i}"><div class="inner{i}"><h2>{h}</h2><p>{p}</p></div></section>' for i, (h, p) in enumerate(parts))
    links = '<div class="places"><ul><li><a href="/a">One place</a><li><a href="/b">Another place</a></ul></div>'
    assert main_text(PAGE.format(wrap.format(sections) + links)) == "\n".join(x for part in parts for x in part)


SENTENCE = "Some words in a sentence, and more of them. "
ARTICLE = f"<h1>Title</h1><p>{SENTENCE * 8}</p><p>{SENTENCE * 3}</p><p>Short.</p>"
CARD = '<article><h2><a href="/x">Card</a></h2><p>Teaser.</p></article>'
LAYOUTS = {
    "a name that is a warning elsewhere": '<article class="ad-free">{}</article>',
    "two such names": '<article class="post sponsored">{}</article>',
    "results": '<main id="search-results">{}</main>',
    "widget": '<div class="widget">{}</div>',
    "the whole page in a form": "<form><div>{}</div></form>",
    "the whole page in a header": "<header><div>{}</div></header>",
    "nested": '<div id="a"><div class="b"><div>{}</div></div></div>',
    "table": '<table><tr><td><a href="x">One</a><br><a href="y">Two</a></td><td>{}</td></tr></table>',
    "cards beside": "<article>{}</article>" + CARD * 3,
    "cards within main": "<main><article>{}</article>" + CARD * 3 + "</main>",
    "links beside": '<div class="post">{}</div><div class="places"><ul><li><a href="/a">One place</a><li><a href="/b">Another</a></ul></div>',
    "no element of its own": "{}",
    "open quotes": """<article><p '></p><p ">{}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page = PAGE.replace("<footer>", "<div>Copyright 2020 Some Company. All rights reserved.</div><footer>")
    expected = f"Title\n{(SENTENCE * 8).strip()}\n{(SENTENCE * 3).strip()}\nShort."
    assert main_text(page.format(LAYOUTS[layout].format(ARTICLE))) == expected


def test_title_beside_the_text():
    text = ARTICLE.removeprefix("<h1>Title</h1>")
    assert main_text(PAGE.format(f'<div class="post"><h1>Title</h1><div>{text}</div></div>')).startswith("Title\nSome words")


def test_deep_nesting_costs_no_more_than_length():
    begin = time.monotonic()
    for deep in ("<div>", "<div><p>a", "<b>", "<li>", "<span class=ad>"):
        assert main_text(deep * 30_000 + "Deep, text.").endswith("Deep, text.")
    assert time.monotonic() - begin < 30


def test_pages_that_are_odd(spark):
    rows = [
        (1, "u", None), (2, None, ""), (3, "u", "just text"), (4, "u", "<article><p>cut of"), (5, "u", "<" * 3000), (6, "u", "<p" * 3000),
        (7, "u", "<article><p title='>'>x < y</p></article>"), (7, "u", "<article>" + "<p>word</p>" * 20_000), (8, "u", "<div>" * 2000 + "deep"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("other"))
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_text(df).collect()]
    texts = dict(enumerate(t for _, t, _ in got))
    assert [texts[i] for i in (0, 1, 2, 3, 6, 8)] == ["", "", "just text", "cut of", "x < y", "deep"]
    assert texts[7].count("word") == 20_000
    assert all(n == len(t) for _, t, n in got)
    assert extract_text(df.limit(0)).collect() == []
