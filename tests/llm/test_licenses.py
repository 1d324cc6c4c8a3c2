"""License phrases against a plain search, and notices with changed words."""

from __future__ import annotations

import random
import re

from shelfwise.llm.licenses import TEMPLATES, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def expected(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_plain_search(spark):
    rng = random.Random(2)
    parts = ["MIT", "License", "apache", "license.", "GENERAL", "public", "mit-license", "Keep", "É", "other", "the", "license\n"]
    texts = [None, "", "!", "mit license", "license mit"] + [" ".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    rows = license_scan(docs).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(t) for i, t in enumerate(texts)}
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels for r in rows)


def test_changed_notices(spark):
    notice = dict(TEMPLATES)["bsd"].split()
    changed = notice[:6] + ["added", "words"] + notice[6:12] + notice[13:]
    texts = [" ".join(["Intro"] * 5 + changed + ["outro"]), " ".join(notice[:6]), "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: r for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0].labels == "bsd" and 0.6 <= got[0].score < 1 and got[0].n_base == 0
    assert got[1].labels == "" and got[1].score == 0
    assert got[2].labels == "cc-by-nc" and got[2].score == 1


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "MIT License"), (1, "MIT License"), (None, "MIT License")], "doc_id long, text string")
    assert [(r.n_base, r.score) for r in license_scan(docs).collect()] == [(1, 1.0)] * 3
    assert license_scan(docs.limit(0)).collect() == []
