"""Main text of made-up pages, and of the page table against its article elements."""

from __future__ import annotations

import html
import re
import time

from shelfwise.llm.webtext import extract_text, main_texts, text_of_pages
from shelfwise.sources.tables import read_table

LONG = "This sentence is long enough to be running text of a page and goes on for a while without any link in it."


def test_marked_and_unmarked_pages():
    marked = f"""<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class='cookie-notice'>{LONG}</div>
      <article><header><h1>Tom &amp; J&eacute;r&ocirc;me</h1></header><p>{LONG}<p>Yes.<p>a<b>b</b>c &lt;i&gt; 1&nbsp;2<br>next
      <aside>{LONG}</aside><div class="comments"><p>{LONG}</div><script>var x = "</article>";</script><p>End</article>
      <form>{LONG}<input value=">"></form><footer>{LONG}</footer></body></html>"""
    plain = f"<div><a href=/1>One</a></div><div><a href=/2>Two</a></div><h2>Heading</h2><div>{LONG}</div><p>{LONG}</p><ul><li><a href=/3>More</a><li><a href=/4>Less</a></ul>"
    assert main_texts([marked, plain, None, "", "<p", "<!-- a"]) == [
        f"Tom & Jérôme {LONG} Yes. abc <i> 1 2 next End", f"Heading {LONG} {LONG}", "", "", "", ""]


def test_neighbours_decide_on_unmarked_pages():
    line = "<div>Prices in June</div>"  # the same short line is a heading beside running text, and no text between links
    links = "<div><a href=/1>One more link</a></div>" * 3
    assert main_texts([f"{links}{line}<div>{LONG}</div>{links}", f"{links}{line}{links}<div>{LONG}</div>", links + line + links]) == [f"Prices in June {LONG}", LONG, ""]


def test_articles_after_unclosed_elements_and_in_marked_wrappers():
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{LONG}</article>", f"<head><title>T</title><p>{LONG}",
                 f"<button>&times;<article><p>{LONG}</article>", f"<svg/><article><p>{LONG}</article><svg></svg>",
                 f"<div class='layout with-sidebar'><p>{LONG}</div>", f"<div class='post no-comments'><p>{LONG}</div>",
                 f"<form id=page><div class='sidebar layout'><article><p>{LONG}</article><p>{LONG}</div></form>"):
        assert main_texts([page])[0].removeprefix("× ") == LONG, page
    assert main_texts([f"<div id=comments><article class=comment-body><p>{LONG}</article></div><aside><article><p>{LONG}</article></aside>"]) == [""]


def test_page_table(spark, sf001):
    got = {r.page_id: r for r in text_of_pages(spark, sf001).collect()}
    for page in read_table(spark, sf001, "pages").collect():
        article = re.search(r"<article>(.*?)</article>", page.html, re.DOTALL)[1]
        want = " ".join(html.unescape(re.sub(r"</?(?:p|br|h1)>", " ", article).replace("<b>", "")).split())
        assert got[page.page_id].text == want and got[page.page_id].n_chars == len(want)


def test_odd_rows_and_long_pages(spark):
    pages = spark.createDataFrame([(None, None, None, 1), (1, "u", "<p>" + LONG, 1), (1, "u", "<p>" + LONG, 1)], "page_id long, url string, html string, text int")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", LONG, LONG]
    assert extract_text(pages.limit(0)).collect() == []
    began = time.time()
    main_texts(["<div class='a" * 20_000, '<a b="' * 20_000, "<" * 200_000, "<div>" * 50_000, "<script>" * 50_000, "<button>" * 50_000])
    assert time.time() - began < 60
