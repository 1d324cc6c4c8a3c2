"""Vector codes against a plain search over all codebook entries. All vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shelfwise.llm.vectorcodes import Codebook, codes_of_embeddings, compressed_vectors
from shelfwise.sources.tables import read_table

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """vec_id -> (code, error, label_error), and the hash of the codebooks, with whole-number lists only."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    step = len(kept[0][1]) // parts
    cut = lambda v: [v[p * step : (p + 1) * step] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    nearest = lambda book, x: min((sum((a - b) ** 2 for a, b in zip(e, x)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(books[p], cut(v)[p])[1], []).append(cut(v)[p])
            books[p] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[p])]
    found = {i: [nearest(books[p], cut(v)[p]) for p in range(parts)] for i, v, _ in kept}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    labels = {i: label for i, _, label in kept}
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), errors[i], sum(e for j, e in errors.items() if labels[j] == labels[i])) for i, f in found.items()}, digest


def assert_plain(got, rows, parts=16, entries=64, rounds=2):
    want, digest = plain_codes(rows, parts, entries, rounds)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want and len(got) == len(want)
    assert {r.codebooks_sha256 for r in got} == {digest}


@pytest.mark.parametrize("spread", [3, 1000])
def test_search_equals_a_look_at_all_entries(spread):
    rng = np.random.default_rng(spread)
    for size in (1, 2, 64, 200):
        entries, points = rng.integers(-spread, spread, (size, 4)), rng.integers(-spread, spread, (500, 4))
        all_distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distances = Codebook(entries).nearest(points)
        assert (found == all_distances.argmin(axis=1)).all() and (distances == all_distances.min(axis=1)).all()


def test_embedding_table(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [tuple(r) for r in read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]).collect()]
    assert_plain(codes_of_embeddings(spark, root).collect(), rows)


def test_odd_rows(spark):
    rows = [(5, [0.5, -0.25, 0.001, -0.001], 1), (1, [0.5, -0.25, 0.0, 0.0], None), (2, [1.0, 2.0, 3.0, 4.0], None), (3, None, 1), (4, [1.0, None, 0.0, 0.0], 1),
            (6, [float("nan"), 0.0, 0.0, 0.0], 1), (7, [float("inf"), 0.0, 0.0, 0.0], 1), (8, [0.5, -0.25, 0.0, 0.0], 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    assert_plain(compressed_vectors(table, parts=2, entries=3).collect(), rows, 2, 3)
    repeated = compressed_vectors(table.unionAll(table), parts=2, entries=3).collect()
    assert len(repeated) == 8
    assert compressed_vectors(table.limit(0)).collect() == []
    short = spark.createDataFrame([(1, [], 1, ""), (None, [1.0], 1, ""), (2, [1.0, 0.0, 0.0], 1, "")], VECTORS)
    assert sorted((r.vec_id or 0, r.error) for r in compressed_vectors(short, parts=2).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert [r.error for r in compressed_vectors(short.where("vec_id = 1"), parts=2).collect()] == [0]
