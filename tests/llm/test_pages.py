"""Main text on pages of several layouts, and archives read back record by record."""

from __future__ import annotations

import base64
import hashlib
import html
import re
from collections import Counter

import pytest

from geopanel.llm import archive, maintext
from geopanel.sources.tables import read_table

STORY = "<h1>A  title</h1><p>First &amp; longer paragraph of the\n story, with <a href=x>one link</a> in it.</p><div>Short.</div><p>Last<br>words &#233;.</p>"
STORY_TEXT = "A title\nFirst & longer paragraph of the story, with one link in it.\nShort.\nLast words é."
AROUND = (
    "<html><head><title>No</title><style>p{}</style></head><body><header>Site name</header><nav><a href=1>Home</a><a href=2>News</a></nav>"
    "<div class='cookie-notice'>We use cookies, a long and winding text about them that nobody reads to the end.</div>%s"
    "<form>Write <input></form><section id='comments'><p>I read this and have a long opinion about it too.</p></section>"
    "<aside>Also read</aside><script>var a='<p>no</p>';</script><footer>&copy; us</footer></body></html>"
)


@pytest.mark.parametrize("layout", ["<article>%s</article>", "<main><div>%s</div></main>", "<div class=story>%s</div>", "%s"])
def test_only_the_story_is_left(layout):
    assert maintext.main_text(AROUND % (layout % STORY)) == STORY_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content-sidebar-wrap'>%s</div>", "<main class='has-sidebar'>%s</main>", "<article class='no-comments'>%s</article>",
        "<article class='sponsored'>%s</article>", "<div id=search>%s</div>", "<form><input><select><option>No</select><div>%s</div><button>Send</button></form>",
    ],
)
def test_wrappers_named_like_furniture_keep_their_text(layout):
    page = "<body><nav><a href=1>Home</a></nav>%s<div class=sidebar>Also read</div><div id=comments>" + "A reader's long opinion. " * 3 + "</div></body>"
    assert maintext.main_text(page % (layout % STORY)) == STORY_TEXT


def test_odd_pages():
    assert [maintext.main_text(h) for h in (None, "", "<p></p>", "<nav>x</nav>")] == [""] * 4
    assert maintext.main_text("no markup  at all") == "no markup at all"
    assert maintext.main_text("<div>" * 5000 + "deep") == "deep"


def test_pages_of_the_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        pages = read_table(spark, f"{data_dir}/{folder}", "pages")
        found = Counter((r.page_id, r.url, r.text, r.n_chars) for r in maintext.extract_main_text(pages.selectExpr("*", "1 as text")).collect())
        expected = Counter()
        for r in pages.collect():
            inner = re.search("<article>(.*?)</article>", r.html or "", re.S)
            parts = re.split("</?(?:p|h1)>", re.sub("</?b>|<br>", "", inner[1])) if inner else [re.sub("<[^>]*>", "", r.html or "")]
            text = "\n".join(filter(None, (" ".join(html.unescape(p).split()) for p in parts)))
            expected[r.page_id, r.url, text, len(text)] += 1
        assert found == expected


def test_archive_round_trip(spark, data_dir):
    pages = read_table(spark, f"{data_dir}/odd", "pages")
    odd = spark.createDataFrame(
        [(1, "http://a b%20\r\n/é", "same"), (5, None, "same"), (5, "u", "same"), (7, "u", None), (8, "u", ""), (None, "u", "same"), (9, "u", "x" * 600_000)],
        "page_id long, url string, html string",
    )
    for table in (pages, odd, odd.limit(0)):
        bundles = archive.write_bundles(spark, table.selectExpr("*", "1 as kept"), "2024-01-01T00:00:00Z")
        rows = [(r.page_id, r.url, (r.html or "").encode()) for r in table.collect()]
        largest = {}
        for page_id, _, payload in rows:
            largest[payload] = max(largest.get(payload, -1), -1 if page_id is None else page_id)
        expected = Counter(
            (i, u, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None, p) if i == largest[p] or largest[p] < 0 else ("revisit", largest[p], None)))
            for i, u, p in rows
        )
        found = Counter((*r[:6], None if r.payload is None else bytes(r.payload)) for r in archive.read_bundles(bundles).collect())
        assert found == expected
        for bundle in bundles.collect():
            for entry in bundle.records:
                part = archive.read_frame(bytes(bundle.body), entry.frame)[entry.offset : entry.offset + entry.length]
                (head, _), = archive.parse_records(part)
                assert head["WARC-Record-ID"] == entry.record_id
