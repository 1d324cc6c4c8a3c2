"""Main text of web pages from flat text blocks.

A page is cut into blocks at block-level tags. Each block is described by its
words and link density, by how many words outside links its neighbours have (their
length and link density in one), and by whether it lies in an
article or in a part that serves the page (menus, notices, comments and the
like). A decision tree, trained on the labelled table below, keeps or drops it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.trees import DecisionTree, grow
from shelfwise.sources.tables import read_table

# Elements whose content is never text of the page. The first ones hold plain characters up to their end tag, or to the end of the page.
RAW = "script style iframe textarea title".split()
UNREAD = [*RAW, *"noscript template svg math object canvas select button".split()]
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words of class, id and role attributes, of parts that serve the page.
SERVICE_TAGS = set("nav footer aside form dialog menu".split())
SERVICE_WORDS = set("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus
    footer form header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related reply replies respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# First words of class names that tell what a layout has or lacks, not what the element is: with-sidebar, no-comments.
LAYOUT_WORDS = {"has", "no", "with", "without"}
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = {"article", "main", "post", "story", "entry", "articlebody"}

_SKIPPED = re.compile(r"<!--|<(" + "|".join(UNREAD) + r")\b[^>]*>", re.IGNORECASE)
_ENDS = {"": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in UNREAD}
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?][^>]*>|<[/a-zA-Z][^>]*\Z""")
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+")

FEATURES = ["words", "link_share", "unlinked_before", "unlinked_after", "in_article", "in_service"]

# Blocks of typical pages, made up for training: the FEATURES, then 1 for main text.
LABELLED = [
    # paragraphs, headings and links of marked articles
    (2, 0.0, 2, 0, 1, 0, 1), (4, 1.0, 5, 8, 1, 0, 1), (2, 0.0, 5, 0, 1, 0, 1), (4, 1.0, 0, 8, 1, 0, 1), (3, 0.0, 0, 2, 1, 0, 1),
    (1, 0.0, 0, 0, 1, 0, 1), (4, 0.0, 5, 0, 1, 0, 1), (2, 1.0, 5, 1, 1, 0, 1), (3, 0.0, 1, 8, 1, 0, 1), (3, 0.0, 5, 0, 1, 0, 1),
    (2, 0.0, 0, 2, 1, 0, 1), (4, 0.0, 2, 2, 1, 0, 1), (4, 1.0, 0, 8, 1, 0, 1), (2, 1.0, 5, 1, 1, 0, 1), (3, 0.0, 0, 8, 1, 0, 1),
    (1, 0.0, 5, 2, 1, 0, 1), (30, 0.5, 1, 8, 1, 0, 1), (9, 0.1, 60, 70, 1, 0, 1), (80, 0.5, 5, 70, 1, 0, 1), (9, 0.0, 60, 2, 1, 0, 1),
    (9, 0.0, 60, 70, 1, 0, 1), (9, 0.1, 60, 8, 1, 0, 1),
    # menus, notices, adverts, comments and forms, beside articles and inside them
    (110, 0.2, 2, 3, 0, 1, 0), (110, 1.0, 60, 0, 0, 1, 0), (45, 1.0, 60, 0, 0, 1, 0), (110, 1.0, 0, 3, 0, 1, 0), (1, 0.2, 2, 50, 0, 1, 0),
    (110, 0.0, 60, 3, 0, 1, 0), (45, 0.2, 2, 3, 0, 1, 0), (1, 1.0, 60, 50, 0, 1, 0), (110, 0.2, 2, 50, 0, 1, 0), (1, 0.0, 60, 0, 0, 1, 0),
    (110, 1.0, 0, 0, 0, 1, 0), (110, 0.2, 0, 50, 0, 1, 0), (1, 0.0, 0, 3, 0, 1, 0), (1, 0.2, 0, 3, 0, 1, 0), (1, 1.0, 0, 3, 1, 1, 0),
    (12, 0.0, 0, 0, 1, 1, 0), (12, 1.0, 0, 50, 1, 1, 0), (12, 1.0, 60, 3, 1, 1, 0), (45, 1.0, 2, 3, 1, 1, 0), (45, 0.0, 0, 3, 1, 1, 0),
    (45, 0.2, 2, 0, 1, 1, 0),
    # unmarked pages: running text
    (25, 0.0, 3, 0, 0, 0, 1), (90, 0.05, 0, 0, 0, 0, 1), (12, 0.05, 0, 0, 0, 0, 1), (18, 0.05, 40, 0, 0, 0, 1), (90, 0.05, 0, 0, 0, 0, 1),
    (60, 0.2, 3, 50, 0, 0, 1), (12, 0.2, 3, 0, 0, 0, 1), (18, 0.0, 3, 0, 0, 0, 1), (12, 0.05, 3, 0, 0, 0, 1), (60, 0.2, 3, 0, 0, 0, 1),
    (12, 0.2, 0, 0, 0, 0, 1), (90, 0.05, 0, 0, 0, 0, 1), (60, 0.0, 3, 0, 0, 0, 1), (18, 0.2, 40, 0, 0, 0, 1),
    # unmarked pages: headings and short lines beside running text
    (3, 0.0, 30, 60, 0, 0, 1), (3, 0.0, 50, 0, 0, 0, 1), (3, 0.0, 50, 25, 0, 0, 1), (1, 0.0, 30, 1, 0, 0, 1), (3, 0.0, 30, 25, 0, 0, 1),
    (3, 0.0, 30, 25, 0, 0, 1), (6, 0.0, 0, 40, 0, 0, 1), (6, 0.0, 0, 60, 0, 0, 1), (6, 0.0, 0, 60, 0, 0, 1), (1, 0.0, 0, 60, 0, 0, 1),
    (1, 0.0, 0, 25, 0, 0, 1), (1, 0.0, 0, 60, 0, 0, 1),
    # unmarked pages: link lists, and short lines by themselves
    (2, 0.8, 4, 5, 0, 0, 0), (4, 0.8, 4, 0, 0, 0, 0), (4, 0.6, 60, 0, 0, 0, 0), (40, 1.0, 0, 5, 0, 0, 0), (1, 0.8, 0, 60, 0, 0, 0),
    (2, 0.6, 4, 0, 0, 0, 0), (40, 1.0, 60, 0, 0, 0, 0), (40, 1.0, 0, 0, 0, 0, 0), (4, 0.8, 4, 0, 0, 0, 0), (15, 0.8, 0, 0, 0, 0, 0),
    (4, 0.6, 0, 0, 0, 0, 0), (15, 0.6, 0, 0, 0, 0, 0), (2, 0.0, 4, 2, 0, 0, 0), (2, 0.0, 0, 2, 0, 0, 0), (2, 0.0, 4, 0, 0, 0, 0),
    (2, 0.0, 4, 0, 0, 0, 0), (6, 0.0, 1, 5, 0, 0, 0), (4, 0.0, 4, 2, 0, 0, 0), (6, 0.0, 1, 0, 0, 0, 0), (2, 0.0, 4, 2, 0, 0, 0),
    (1, 0.0, 0, 0, 0, 0, 0), (4, 0.0, 4, 5, 0, 0, 0), (4, 0.0, 1, 2, 0, 0, 0), (4, 0.0, 1, 0, 0, 0, 0),
]


@cache
def block_tree() -> DecisionTree:
    table = np.array(LABELLED, dtype=float)
    return grow(table[:, :-1], table[:, -1])


def _part(tag: str, attributes: str) -> str:
    """article, service or nothing, for an element that opens."""
    words: set[str] = set()
    for found in _MARKS.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            named = _WORDS.findall(name)
            if named and named[0] not in LAYOUT_WORDS:
                words.update(named)
    if tag in SERVICE_TAGS or words & SERVICE_WORDS and tag not in ("body", "html", "article", "main"):
        return "service"
    if tag in ARTICLE_TAGS and not words & SERVICE_WORDS:
        return "own article"
    return "article" if tag in ARTICLE_TAGS or words & ARTICLE_WORDS else ""


def _readable(page: str) -> str:
    """The page without comments and unread elements; of an element that never ends, only the tag goes."""
    kept: list[str] = []
    endless: set[str] = set()
    at = 0
    while found := _SKIPPED.search(page, at):
        kept.append(page[at : found.start()])
        name, at = (found[1] or "").lower(), found.end()
        if name in endless or name in ("svg", "math") and found[0].endswith("/>"):
            continue
        end = _ENDS[name].search(page, at)
        if end:
            at = end.end()
        elif not name or name in RAW:
            at = len(page)
        else:
            endless.add(name)
    return " ".join([*kept, page[at:]])


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Blocks in page order: text, words, words in links, in an article, in a part that serves the page."""
    page = _readable(page)
    blocks: list[tuple[str, int, int, bool, bool]] = []
    pieces: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, str]] = []
    unclosed: Counter[str] = Counter()
    outside: list[int] = []  # service parts around an article of its own, which do not count inside it
    articles = services = links = 0

    def close_block() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, text.count(" ") + 1, sum(len(p.split()) for p in linked), articles > 0, services > 0))
        pieces.clear()
        linked.clear()

    def read(raw: str) -> None:
        if raw:
            pieces.append(html.unescape(raw))
            if links:
                linked.append(pieces[-1])

    def leave() -> str:
        nonlocal articles, services, links
        gone, part = stack.pop()
        unclosed[gone] -= 1
        articles, services, links = articles - part.endswith("article"), services - (part == "service"), links - (gone == "a")
        if part == "own article":
            services += outside.pop()
        return gone

    at = 0
    for tag in _TAG.finditer(page):
        read(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        if tag[1]:
            gone = ""
            while unclosed[name] and gone != name:  # elements left open inside end with it
                gone = leave()
        elif name not in VOID:
            if name in ("p", "li", "a") and stack and stack[-1][0] == name:  # a paragraph, item or link ends where the next begins
                leave()
            part = _part(name, tag[3] or "")
            if name == "header":  # a page's header serves it, an article's holds its title
                part = "" if articles else "service"
            if part == "own article":  # a wrapper's or form's mark does not reach it; one inside an article, menu or aside serves like its surroundings
                if articles or any(unclosed[tag_name] for tag_name in SERVICE_TAGS - {"form"}):
                    part = "article"
                else:
                    outside.append(services)
                    services = 0
            articles, services, links = articles + part.endswith("article"), services + (part == "service"), links + (name == "a")
            stack.append((name, part))
            unclosed[name] += 1
    read(page[at:])
    close_block()
    return blocks


def main_texts(pages: list[str | None]) -> list[str]:
    """The kept blocks of each page, joined by one space."""
    cut = [text_blocks(page or "") for page in pages]
    rows = []
    for blocks in cut:
        unlinked = [0, *(words - links for _, words, links, _, _ in blocks), 0]
        rows += [(words, links / words, unlinked[i], unlinked[i + 2], article, service) for i, (_, words, links, article, service) in enumerate(blocks)]
    kept = iter(block_tree().predict(np.array(rows, dtype=float).reshape(-1, len(FEATURES))).tolist())
    return [" ".join([block[0] for block in blocks if next(kept)]) for blocks in cut]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = main_texts(part.column("html").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of `pages` (page_id, url, html): page_id, url, text, n_chars (code points).

    `text` is the main text with character references decoded and white space
    turned into single spaces; it is empty for null or empty html and for pages
    without any. Repeated rows each give a row; other columns are ignored.
    """
    narrow = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return narrow.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole page table."""
    return extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
