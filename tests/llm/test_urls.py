"""URL rules against plain Python, and the model on two kinds of made-up host names."""

from __future__ import annotations

import random
import re

from shelfwise.llm.urls import RULES, UNWANTED, filter_urls, filtered_pages


def expected(url):
    _, found, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest)[0] if found else ""
    path = re.split(r"[?#]", rest[len(host) :])[0] if found else ""
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, None)))


def test_rules_match_plain_python(spark):
    rng = random.Random(8)
    hosts = ["NET", "a.net", "example.net", "www.Example.Net", "notnet", "x.example.com", "b.org", "org", "éÉ.org", ""]
    urls = [None, "", "no scheme/fr/", "a://b://c/fr/"] + [
        "http" + "://" + rng.choice(hosts) + rng.choice(["", "/", "/en/1", "/fr/", "/fr", "/de/?x=/fr/", "?u=/fr/", "#top", "/EN/"]) for _ in range(300)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = expected(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")


def test_model_tells_made_up_names_apart(spark):
    rng = random.Random(9)

    def name(letters):
        return "".join(rng.choices(letters, k=9))

    urls = [f"http://{name('aeioulmn')}.good.zone/{name('aeiou')}" for _ in range(400)] + [f"http://{name('xqz0189')}.bad.zone/{name('xqz')}" for _ in range(400)]
    unknown = [f"http://{name('aeioulmn')}.zone/{name('aeiou')}" for _ in range(50)] + [f"http://{name('xqz0189')}.zone/{name('xqz')}" for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls + unknown)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, [("good.zone", "/", "allow"), ("bad.zone", "/", "block")]).collect()}
    assert sum(got[800 + i] == "allow" for i in range(50)) >= 45 and all(got[850 + i] == "block" for i in range(50))


def test_unwanted_words_in_host_names_teach_the_model(spark):
    """Made-up hosts: names close to the unwanted ones are turned away too, though no word of theirs is listed."""
    rng = random.Random(10)
    good = [f"http://{''.join(rng.choices('aeilmnorst', k=8))}.info/{'ok/' if i % 2 else ''}{i}" for i in range(400)]
    bad = [f"http://{rng.choice(['free', 'top', 'win'])}-{word}.info/{i}" for i, word in enumerate(["casino", "poker", "pills"] * 40)]
    new = ["http://freecasino.info/1", "http://casinoz.info/2", "http://pokerstar.info/3", "http://melanito.info/1", "http://tomatins.info/2"]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, [("info", "/ok/", "allow")], unwanted=UNWANTED).collect()}
    assert [got[520 + i] for i in range(5)] == ["block"] * 3 + ["allow"] * 2
    assert all(got[400 + i] == "block" for i in range(120)) and sum(got[i] == "allow" for i in range(400)) >= 380


def test_page_table_ranks_unwanted_hosts_below_all_others(spark, sf001):
    rows = [r for r in filtered_pages(spark, sf001).collect() if r.rule is None]
    unwanted = [set(re.split("[.-]", r.host)) & set(UNWANTED) != set() for r in rows]
    assert max(r.score for r, u in zip(rows, unwanted) if u) < min(r.score for r, u in zip(rows, unwanted) if not u)
    assert [r.verdict for r in rows] == ["block" if u else "allow" for u in unwanted]


def test_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (1, "http://a.com/x"), (None, "http://a.net/")], "page_id long, url string")
    assert sorted(r.verdict for r in filter_urls(pages).collect()) == ["allow", "allow", "block"]
    assert filter_urls(pages.limit(0)).collect() == []
