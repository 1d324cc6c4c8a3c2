"""Repetition rules against a plain-Python reading of the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfwise.llm.repetition import LINE_LIMIT, MIN_REPEATED_WORDS, RUN_LIMITS, repetition_rules, without_repetitive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def covered(words, n, later_only):
    seen, cover = Counter(), set()
    total = Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for i in range(len(words) - n + 1):
        run = tuple(words[i : i + n])
        if total[run] > 1 and (seen[run] or not later_only):
            cover.update(range(i, i + n))
        seen[run] += 1
    return cover


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    dup = [x for i, x in enumerate(lines) if x in lines[:i]]
    repeat = len(covered(words, 3, False))
    failed = len(words) < 50 or 100 * repeat > 50 * len(words)
    chars = sum(map(len, words))
    excess = sum(map(len, dup)) / max(1, sum(map(len, lines))) > LINE_LIMIT
    runs = {n: covered(words, n, True) for n in RUN_LIMITS}
    excess |= any(len(runs[n]) >= MIN_REPEATED_WORDS and sum(len(words[i]) for i in runs[n]) / max(chars, 1) > limit for n, limit in RUN_LIMITS.items())
    return (len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(dup), repeat, failed, not failed and not excess)


def test_matches_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "é", "one\n\none\n one\n", "a " * 120]
    for _ in range(120):
        few = [rng.choice(["da", "né", "x%", "日本", "long-word", "#"]) + str(rng.randrange(rng.choice([3, 60, 4000]))) for _ in range(rng.randint(1, 220))]
        few += few[: rng.choice([0, 0, 4, 12, 60])]
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\t"]) for w in few))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:8] for r in repetition_rules(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert len({g[6] for g in got.values()}) == 2
    assert {r.doc_id for r in without_repetitive(docs).collect()} == {i for i, g in got.items() if g[6]}


def test_block_pasted_twice_and_closing_line(spark):
    block, rest = " ".join(f"b{i:03d}" for i in range(45)), [f"r{i:03d}" for i in range(110)]
    pasted = f"{block} {' '.join(rest[:60])}\n{block} {' '.join(rest[60:])}"  # the two blocks hold 45% of the text
    closing = f"{block[:59]}\n{' '.join(rest[:40])}\n{block[:59]}"
    docs = spark.createDataFrame([(1, pasted), (2, closing), (3, " ".join(rest))], "doc_id long, text string")
    assert {r.doc_id: (r.base_failed, r.kept) for r in repetition_rules(docs).collect()} == {1: (False, False), 2: (False, True), 3: (False, True)}


def test_clashing_columns_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 5), (1, "a b", 5), (1, "a b", None)], "doc_id long, text string, kept int")
    assert sorted(r.n_words for r in repetition_rules(docs).collect()) == [2, 2, 2]
    assert repetition_rules(docs.limit(0)).collect() == []
