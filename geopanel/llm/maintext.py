"""Main text of web pages by composite text density.

Every element gets its characters per tag, lowered by the share of link text. Summing the densities of an
element's children finds the element that holds the article; the lowest density on its way up to the body is the
threshold at which text elsewhere on the page still counts as content.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold an article, and elements and class, id or role names of page furniture. Furniture that holds
# most of the page's text is a wrapper and stays, unless its name says that readers wrote it.
NEVER_TEXT = frozenset("head nav button select textarea script style noscript template iframe svg title".split())
FURNITURE_TAGS = frozenset("header footer aside form dialog menu".split())
READER_WORDS = frozenset("comment comments disqus replies reply".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CLOSED_BY = {  # an open element on the left ends where one of the elements on the right starts
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
SCOPES = frozenset("table td th ul ol dl article section div body".split())
_WORDS = re.compile("[a-z]+")


class _Page(HTMLParser):
    """The elements of a page in document order, and its text pieces with the element that holds each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["body"], [-1]
        self.never, self.maybe = [False], [False]  # surely furniture; furniture unless it wraps the page
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.feed(html)
        self.close()
        self.furniture = self._furniture()

    def _furniture(self) -> list[bool]:
        """Which elements are furniture or lie in it."""
        n = len(self.tags)
        skipped, text, furniture = [False] * n, [0] * n, [False] * n
        for i in range(1, n):
            skipped[i] = skipped[self.parents[i]] or self.never[i] or self.tags[i] == "a"
        for i, piece in self.pieces:
            if not skipped[i]:
                text[i] += len(piece) - piece.count(" ")
        for i in range(n - 1, 0, -1):
            text[self.parents[i]] += text[i]
        for i in range(1, n):
            furniture[i] = furniture[self.parents[i]] or self.never[i] or (self.maybe[i] and 2 * text[i] <= text[0])
        return furniture

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end("p", SCOPES)
        while tag in CLOSED_BY.get(self.tags[self.open[-1]], ()):
            self.open.pop()
        # a name counts as a whole: "cookie-notice" is furniture, "has-sidebar" is not
        names = [set(_WORDS.findall(name)) for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
        names = [words for words in names if words and words <= FURNITURE_WORDS] if tag not in ("main", "article") else []
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.never.append(tag in NEVER_TEXT or any(words & READER_WORDS for words in names))
        self.maybe.append(tag in FURNITURE_TAGS or bool(names))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
        elif tag == "br":
            self.pieces.append((parent, " "))

    def _end(self, tag: str, scopes: frozenset[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                return
            if self.tags[self.open[depth]] in scopes:
                return

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))


def _density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, lowered where much of the text, or many of the tags, are links."""
    if not chars:
        return 0.0
    tags, plain = max(tags, 1), max(chars - link_chars, 1)
    base = math.log(chars / plain * link_chars + link_share * chars + math.e)
    return chars / tags * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1) + 1) / max(math.log(base + 1), 0.1)


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, without markup or page furniture; empty if there is none.

    Elements that are furniture by tag or by name are left out first, except those that wrap the page. White space inside a block becomes one space.
    """
    page = _Page(html or "")
    n = len(page.tags)
    chars, tags, link_chars, link_tags = ([0] * n for _ in range(4))
    linked = [False] * n
    for i in range(1, n):
        linked[i] = linked[page.parents[i]] or page.tags[i] == "a"
    for i, text in page.pieces:
        if not page.furniture[i]:
            size = len(text) - text.count(" ")
            chars[i] += size
            link_chars[i] += size * linked[i]
    for i in range(n - 1, 0, -1):
        if not page.furniture[i]:
            parent = page.parents[i]
            chars[parent] += chars[i]
            link_chars[parent] += link_chars[i]
            tags[parent] += tags[i] + 1
            link_tags[parent] += link_tags[i] + (page.tags[i] == "a")
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    density = [_density(*x, share) for x in zip(chars, tags, link_chars, link_tags, strict=True)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[page.parents[i]] += density[i]
    best = max(range(n), key=lambda i: (sums[i], -i)) if n > 1 else 0
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    article = next((i for i in path if page.tags[i] in ("article", "main")), None)
    content = [False] * n
    content[0] = best == 0
    for i in range(1, n):
        if article is not None:  # the page says where its article is: keep all of it and nothing else
            chosen = i == article
        else:
            chosen = i == best or (page.tags[i] not in INLINE and density[i] >= threshold and i not in path)
        content[i] = content[page.parents[i]] or chosen
    return _blocks(page, content)


def _blocks(page: _Page, content: list[bool]) -> str:
    """Text of the chosen elements; a new block starts wherever the enclosing block element changes."""
    holder = list(range(len(page.tags)))
    for i in range(1, len(holder)):
        if page.tags[i] in INLINE:
            holder[i] = holder[page.parents[i]]
    blocks, last = [], None
    for i, text in page.pieces:
        if content[i] and not page.furniture[i]:
            if holder[i] != last:
                blocks.append([])
                last = holder[i]
            blocks[-1].append(text)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length in characters for every page row.

    A null page, or one without text, has an empty text. Repeated rows each give a row. Only ``page_id``, ``url``
    and ``html`` are read, so other columns cannot clash.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page of ``root``."""
    return extract_main_text(read_table(spark, root, "pages"))
