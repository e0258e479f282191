"""The main text of web pages by tag-path ratios.

Each block of text belongs to the path of tags from the root to it. Per path, the
text that is not links and the punctuation in it are summed; running text has much
of both. These ratios are smoothed over neighbouring paths in page order and fused per
element: an element is worth its text, weighed by the ratios of the paths it is on.

The article is the element that holds most of that worth. Where an article is split
into sections, those built like the largest one belong to it, however short they are.
Names like "sidebar" or "promo" only mark an element that holds little of the page; no
name can take the article away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.texts import text_blocks

# The article holds more than this share of what its parent is worth.
MOST = 0.5
# Further articles, and lists of links, count if they reach this share of the best.
LEAST_SHARE = 0.2
# An element is one of links if they have more than this share of its characters.
MOST_LINKED = 0.5

# Quotes enclose a value only after an equals sign.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|(?P<text>[^<]+|<)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
# Elements whose content is no text of the page.
_RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_OUTSIDE = frozenset("head nav footer aside button select dialog menu svg object".split())
# Marked by their tag, but some pages put everything into one of them.
_MARKED = frozenset("form header".split())
_COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
_MARKING_NAMES = frozenset(
    """ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs
    consent cookie cookies dropdown footer form gdpr header login masthead menu modal nav navbar navigation newsletter
    notice notices pagination pager popup promo promoted recommended related search share sharing sidebar
    signup social sponsor sponsored subscribe subscription tags toolbar topbar widget complementary contentinfo""".split()
)
# Beside these, as in "content-with-sidebar", such a word names a neighbour.
_CONTENT_NAMES = frozenset("article content main page wrapper with has no".split())
_ARTICLES = frozenset("article main".split())
_CONTAINERS = frozenset("html body div section td tr tbody table center form header article main".split())
_WHOLE = frozenset(("", "html", "body"))
_LISTS = frozenset("ul ol dl table select".split())
_CLOSED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
_KEEPS_PARAGRAPH = _INLINE | _VOID - {"hr"}
_SIGNS = re.compile(r"[.,;:!?…。，、؟।]")

# What an element is before its worth is known.
TEXT, MARKED, OUTSIDE = 0, 1, 2


def _standing(tag: str, attributes: str, in_article: bool) -> int:
    if tag in _OUTSIDE or attributes and _HIDDEN.search(attributes):
        return OUTSIDE
    if tag in ("html", "body", "main") or tag == "article" and not in_article:
        return TEXT
    found = MARKED if tag in _MARKED and not (tag == "header" and in_article) else TEXT
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            parts = set(re.split("[_-]+", name))
            if parts & _CONTENT_NAMES:
                continue
            if parts & _COMMENTS:
                return OUTSIDE
            if parts & _MARKING_NAMES and not (in_article and parts & {"header"}):
                found = MARKED
    return found


@dataclass
class Page:
    """Elements other than inline ones, each after its parent, and blocks of text."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    paths: list[int] = field(default_factory=lambda: [0])  # equal numbers for equal paths of tags
    marked: list[bool] = field(default_factory=lambda: [False])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters of links


def read_page(html: str) -> Page:
    """Text outside of menus, scripts and the like. The cost grows with the length of
    the page alone, however deep its elements are nested."""
    page, known_paths = Page(), {}
    stack: list[tuple[str, int, int]] = []  # tag, element, standing
    open_at: dict[str, list[int]] = {}  # where in the stack each tag is open
    blocks_at: list[int] = []  # where in the stack elements other than inline ones are
    text: list[str] = []
    linked = 0

    def last(tags) -> int:
        return max((open_at[t][-1] for t in tags if open_at.get(t)), default=-1)

    def flush() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            page.blocks.append((stack[blocks_at[-1]][1] if blocks_at else 0, joined, min(linked, len(joined))))
        text.clear()
        linked = 0

    def leave(depth: int) -> None:
        if blocks_at and blocks_at[-1] >= depth:
            flush()
        while len(stack) > depth:
            open_at[stack.pop()[0]].pop()
        while blocks_at and blocks_at[-1] >= depth:
            blocks_at.pop()

    at = 0
    while m := _TOKEN.match(html, at):
        at = m.end()
        if m["text"] is not None:
            if not (stack and stack[-1][2] == OUTSIDE):
                text.append(m["text"])
                if open_at.get("a"):
                    linked += len(m["text"])
            continue
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            depth = last((tag,))
            if depth >= 0 and not (tag in _INLINE and blocks_at and blocks_at[-1] > depth):
                leave(depth)
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in ("br", "wbr", "img"):
            text.append(" " if tag == "br" else "")
            continue
        if tag not in _INLINE:
            flush()
            if tag not in _KEEPS_PARAGRAPH and last(("p",)) >= 0:
                leave(last(("p",)))
            same = last(_CLOSED_BY.get(tag, ()))
            if same >= 0 and same > last(_LISTS):
                leave(same)
        if tag not in _VOID:
            parent = stack[blocks_at[-1]][1] if blocks_at else 0
            standing = OUTSIDE if stack and stack[-1][2] == OUTSIDE else _standing(tag, m["rest"], last(_ARTICLES) >= 0)
            element = parent
            if tag not in _INLINE or standing == MARKED:
                element = len(page.tags)
                page.tags.append(tag)
                page.parents.append(parent)
                page.paths.append(known_paths.setdefault((page.paths[parent], tag), len(known_paths) + 1))
                page.marked.append(standing == MARKED)
                if tag not in _INLINE:
                    blocks_at.append(len(stack))
            open_at.setdefault(tag, []).append(len(stack))
            stack.append((tag, element, standing))
    flush()
    return page


def path_ratios(page: Page) -> dict[int, float]:
    """How much each path of tags looks like running text, the best one as 1."""
    sums: dict[int, list[int]] = {}
    for element, text, linked in page.blocks:
        found = sums.setdefault(page.paths[element], [0, 0])
        found[0] += len(text) - linked
        found[1] += len(_SIGNS.findall(text))
    values = [0.0, *(size * (1 + signs**0.5) for size, signs in sums.values()), 0.0]
    smooth = [(values[i - 1] + 2 * values[i] + values[i + 1]) / 4 for i in range(1, len(values) - 1)]
    most = max(smooth, default=0.0) or 1.0
    return {path: value / most for path, value in zip(sums, smooth, strict=True)}


def _summed(page: Page, own: list[float]) -> list[float]:
    """Values of elements with those of all elements in them."""
    total = own.copy()
    for i in range(len(total) - 1, 0, -1):
        total[page.parents[i]] += total[i]
    return total


def _passed_on(page: Page, own: list[bool]) -> list[bool]:
    """Whether an element or one around it has the property."""
    found = own.copy()
    for i in range(1, len(found)):
        found[i] = found[i] or found[page.parents[i]]
    return found


def _chosen(page: Page, worth: list[float], linked: list[bool], gone: list[bool]) -> list[bool]:
    """The elements that the article consists of, without those inside them."""
    n = len(page.tags)
    in_article = _passed_on(page, [t in _ARTICLES for t in page.tags])
    outer = [i for i in range(1, n) if page.tags[i] in _ARTICLES and not in_article[page.parents[i]] and not gone[i]]
    if best := max((worth[i] for i in outer), default=0.0):
        large = {i for i in outer if worth[i] >= LEAST_SHARE * best}
        return [i in large for i in range(n)]
    children: dict[int, list[int]] = {}
    for i in range(1, n):
        if page.tags[i] in _CONTAINERS and not gone[i]:
            children.setdefault(page.parents[i], []).append(i)
    at, way = 0, []
    while inner := children.get(at):
        largest = max(inner, key=worth.__getitem__)
        if worth[largest] <= MOST * worth[at]:
            break
        at = largest
        way.append(at)
    chosen = [i == at for i in range(n)]
    # Sections beside the largest one, at any height, that have their text on its paths.
    inside = _passed_on(page, chosen)
    own_paths = {page.paths[e] for e, _, _ in page.blocks if inside[e]}
    sizes, alike = [0.0] * n, [0.0] * n
    for element, text, _ in page.blocks:
        sizes[element] += len(text)
        alike[element] += len(text) * (page.paths[element] in own_paths)
    sizes, alike = _summed(page, sizes), _summed(page, alike)
    for step in way:
        for i in children[page.parents[step]]:
            if i != step and page.tags[i] == page.tags[step] and not linked[i] and alike[i] > MOST * sizes[i]:
                chosen[i] = True
    # A title may stand beside the element with the text.
    around = {i for i in way[:-1] if page.tags[i] not in _WHOLE}
    return [c or tag == "h1" and parent in around for c, tag, parent in zip(chosen, page.tags, page.parents, strict=True)]


def main_text(html: str) -> str:
    """The article of one page, its blocks in page order, one a line."""
    page = read_page(html)
    ratios = path_ratios(page)
    n = len(page.tags)
    worth, sizes, links = [0.0] * n, [0.0] * n, [0.0] * n
    for element, text, linked in page.blocks:
        worth[element] += (len(text) - linked) * ratios[page.paths[element]]
        sizes[element] += len(text)
        links[element] += linked
    worth, sizes, links = (_summed(page, x) for x in (worth, sizes, links))
    gone = _passed_on(page, [m and w <= MOST * worth[0] for m, w in zip(page.marked, worth, strict=True)])
    linked = [part > MOST_LINKED * size for part, size in zip(links, sizes, strict=True)]
    chosen = _chosen(page, worth, linked, gone)
    kept = _passed_on(page, chosen)
    in_article = _passed_on(page, [t in _ARTICLES for t in page.tags])
    best = max((worth[i] for i in range(n) if page.tags[i] == "article" and not gone[i]), default=0.0)
    # Beside running text, containers of links are menus, and small articles are teasers.
    menu = [
        not in_article[i] and page.tags[i] in ("div", "section", "td", "ul", "ol") and linked[i] and worth[i] < LEAST_SHARE * worth[0] and not chosen[i]
        or page.tags[i] == "article" and page.tags[page.parents[i]] != "article" and worth[i] < LEAST_SHARE * best
        for i in range(n)
    ]
    left_out = _passed_on(page, menu)
    found = [(element, text) for element, text, _ in page.blocks if kept[element] and not gone[element] and not left_out[element]]
    if any(c and tag in _WHOLE for c, tag in zip(chosen, page.tags, strict=True)):
        # No element holds the article alone: the page's last lines may be a footer.
        while len(found) > 1 and page.tags[found[-1][0]] in ("div", "section", "td") and ratios[page.paths[found[-1][0]]] < LEAST_SHARE:
            found.pop()
    return "\n".join(text for _, text in found)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` holds page_id, url and html; other columns are ignored. Returns
    page_id, url, text and n_chars (code points).

    A missing or empty page, and one without running text, has an empty text; rows
    that repeat give a row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, pages in text_blocks(batch.column(2)):
                texts = pa.array([main_text(html) for html in pages], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), batch.column(1).slice(lo, hi - lo), texts], names=["page_id", "url", "text"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return source.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
