"""Near-duplicate groups against every pair compared in plain Python."""

from __future__ import annotations

import random

from shelfwise.llm import neardup
from shelfwise.llm.neardup import near_duplicates

SCHEMA = "doc_id long, text string, node string, label int"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        folded = folded.replace(blank, " ")
    words = [w for w in folded.split(" ") if w]
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) >= 4 else ({tuple(words)} if words else set())


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[max(top(i), top(j))] = min(top(i), top(j))
    smallest: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[top(i)] = min(doc_id, smallest.get(top(i), doc_id))
    return {doc_id: smallest[top(i)] for i, (doc_id, _) in enumerate(rows)}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(1, 160))]
        for _ in range(rng.choice([1, 1, 2, 6, 30])):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.03, 0.08]) else w for w in base]
            rows.append((rng.randrange(10**9), rng.choice([" ", "\n"]).join(copy)))
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One  two"), (5, "one\ttwo "), (6, "É a b c d"), (7, "é a b c d")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(docs, words=4).collect()}
    want = brute_force(rows)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (i == want[i]) for i, r in got.items())
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t)) for i, t in rows}


def test_long_lists_lose_no_link(spark, monkeypatch):
    """Families whose members drift apart, so that many links lie between documents far from every leader."""
    monkeypatch.setattr(neardup, "LEADERS", 1)
    monkeypatch.setattr(neardup, "BLOCK_ROWS", 16)
    rng = random.Random(11)
    rows = []
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(60)]
        for _ in range(60):
            copy = list(base)
            for at in rng.sample(range(60), rng.choice([1, 2, 3, 4])):
                copy[at] = f"x{rng.randrange(3)}"
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, words=4).collect()} == brute_force(rows)


def test_short_texts_that_share_a_run(spark):
    """Few shingles give signature values over the whole 32-bit range, and the shared run puts them in lists."""
    rows = []
    for family in range(20):
        shared = " ".join(f"f{family}w{i}" for i in range(5))
        rows += [(len(rows) + i, f"{shared} last{i % 38}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, words=4).collect()} == brute_force(rows)


def test_shingles_have_five_words_by_default(spark):
    """One changed word of 40 leaves 33 of 41 four-word shingles in common, but only 31 of 41 five-word ones."""
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:20], "other", *words[21:]]))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 2}
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, words=4).collect()} == {1: 1, 2: 1}


def test_odd_rows_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, text, "x", 1), (1, text, "x", 1), (None, text, "x", 1), (2, text, None, None)], SCHEMA)
    got = sorted(((r.doc_id or 0), (r.component_id or 0), r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(docs.limit(0)).collect() == []
