"""Contamination against a plain search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from shelfwise.llm.decontamination import NEAR_NEEDED, NEAR_TERMS, PASSAGE_WORDS, STRETCH_WORDS, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        other = words(item)
        size = min(len(other), 10)
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def plain_near(texts, items):
    """Items with most of a passage's rarest words close together, for each text."""
    frequency = Counter(word for text in texts for word in words(text))
    passages = []
    for item_id, item in items:
        own = words(item)
        for at in range(0, len(own), PASSAGE_WORDS):
            rarest = sorted((frequency[w], w) for w in set(own[at : at + PASSAGE_WORDS]) if frequency[w])
            passages.append((item_id, {w for _, w in rarest[:NEAR_TERMS]}))
    counts = []
    for text in texts:
        own = words(text)
        stretches = [set(own[max(at, 0) : at + 2 * STRETCH_WORDS]) for at in range(-STRETCH_WORDS, len(own), STRETCH_WORDS)]
        counts.append(len({item_id for item_id, rare in passages if any(len(rare & s) >= NEAR_NEEDED for s in stretches)}))
    return counts


def test_matches_plain_search(spark):
    rng = random.Random(11)
    vocabulary = ["the", "of", "É", "é", "A1"] + [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 11, 25])))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "--"), (103, "absent word"), (104, items[5][1])]
    texts = [None, "", "...", "the", " The "]
    for _ in range(150):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            own = words(rng.choice(items)[1])
            low = rng.randint(0, max(0, len(own) - 10))
            parts.append(rng.choice([", ", "\n", " - "]).join(own[low : low + rng.choice([8, 10, 14, 99])]).upper() if rng.random() < 0.5 else " ".join(own))
            parts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 20))))
        texts.append(rng.choice([" ", "; "]).join(parts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(docs, benchmark).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(t, items) for i, t in enumerate(texts)}
    near = plain_near(texts, items)
    assert {r.doc_id: r.n_near for r in rows} == dict(enumerate(near)) and 0 in near and max(near) > 0


def test_long_item_and_edited_passages(spark):
    item = [f"w{i * 7919 % 6007}" for i in range(20_000)]
    edited = [*item[301:310], "changed", *item[311:320]]  # no ten words in a row are left
    common = [item[300], item[310]] * 5
    texts = [" ".join(item[15_000:15_025]), " ".join(edited), " ".join(item), " ".join(item[100:6000:97] + common)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_near) for r in contamination(docs, spark.createDataFrame([("b", " ".join(item))], "item_id string, text string")).collect()}
    assert got == {0: (25, 1), 1: (0, 1), 2: (20_000, 1), 3: (0, 0)}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "A, b")], "item_id long, text string")
    assert sorted((r.n_words, r.n_hit) for r in contamination(docs, benchmark).collect()) == [(1, 0), (2, 2), (2, 2), (2, 2)]
    assert contamination(docs.limit(0), benchmark).collect() == []
    assert [r.contaminated for r in contamination(docs, benchmark.limit(0)).collect()] == [False] * 4
