"""Ranked documents against a plain count over all texts. All texts outside the given tables are made up for the test."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import ranking
from shelfwise.llm.ranking import documents_for_benchmark, ranked_documents
from shelfwise.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def plain_ranking(docs, items, best=20):
    """(item_id, rank, doc_id, score) with dictionaries only."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    documents, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    ranked = []
    for item, text in items:
        wanted, scores = Counter(terms(text)), []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * documents // words
            score = sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in wanted.items() if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        ranked += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], start=1)]
    return sorted(ranked, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_benchmark_over_the_document_table(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    docs, items = ([tuple(r) for r in read_table(spark, root, name, columns).collect()] for name, columns in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"])))
    assert rows(documents_for_benchmark(spark, root)) == plain_ranking(docs, items)


def test_ties_repeats_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PASS_TERMS", 4)
    monkeypatch.setattr(ranking, "TILE_DOCUMENTS", 7)
    monkeypatch.setattr(ranking, "TILE_TERMS", 2)
    docs = [(i, f"Apple pie{i % 3} ÉCLAIR tart") for i in range(40)] + [(40, None), (41, ""), (42, "?!"), (None, "apple"), (43, "apple " * 30_000), (44, "plum2b")]
    items = [("a", "APPLE pie0 pie0"), ("b", "éclair ÉCLAIR"), ("c", None), ("d", ""), ("e", "unknown"), (None, "tart plum2b"), ("f", "tart " * 400_000)]
    texts = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string")
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int")
    assert rows(ranked_documents(texts, queries)) == plain_ranking(docs, items)
    assert rows(ranked_documents(texts, queries.unionAll(queries), 3)) == plain_ranking(docs, items, 3)
    assert rows(ranked_documents(texts.limit(0), queries)) == rows(ranked_documents(texts, queries.limit(0))) == []


def test_partial_sums_stay_exact():
    weights, counts = np.array([20_000, 30_000, 5]), np.array([400_000, 900_000, 1])
    tiles = ranking.query_tiles(weights, np.arange(3), np.zeros(3, dtype=np.int64), counts, 1)
    assert all(tile.weights.sum(axis=0).max() * ranking.GREATEST_IMPACT < ranking.EXACT for tile in tiles)
    assert sum(int(tile.weights.sum()) for tile in tiles) == int(weights @ counts)
