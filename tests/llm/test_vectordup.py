"""Near-duplicate embeddings against all pairs. All vectors outside the given tables are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm import vectordup
from shelfwise.llm.vectordup import near_duplicate_embeddings, near_duplicate_vectors
from shelfwise.sources.tables import read_table

VECTORS = "vec_id long, embedding array<float>, label int, node long"


def all_pairs(rows, similarity=0.98):
    """vec_id -> (n_links, component_id) from the cosines of all pairs."""
    usable = [(i, v, label) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    ids = np.array([i for i, _, _ in usable])
    units = np.array([v for _, v, _ in usable], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for _, _, label in usable])
    linked = (units @ units.T >= similarity) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    lowest = ids.copy()
    while True:
        new = np.minimum(lowest, np.where(linked, lowest[None], ids.max()).min(axis=1))
        if (new == lowest).all():
            break
        lowest = new
    return {i: (0, i) for i, _, _ in rows} | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), lowest)}


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_embedding_table(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = [tuple(r) for r in read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]).collect()]
    got = near_duplicate_embeddings(spark, root).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == all_pairs(rows) and len(got) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_chains_copies_and_long_lists(spark, monkeypatch):
    monkeypatch.setattr(vectordup, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 32))
    near = [(i, [float(x) for x in np.float32(centres[i % 12] + rng.normal(size=32) * 0.12)], i % 2) for i in range(600)]
    chain = [(1000 + i, [float(np.float32(np.cos(i / 6))), float(np.float32(np.sin(i / 6)))] + [0.0] * 30, 7) for i in range(30)]
    copies = [(2000 + i, near[0][1], 0) for i in range(150)]
    rows = near + chain + copies
    got = near_duplicate_vectors(spark.createDataFrame([(*r, 0) for r in rows], VECTORS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == all_pairs(rows)


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1), (6, [1.0, 0.0], None), (7, [1.0, 0.0], 1),
            (8, [2e30, 0.0], 1), (9, [1e-30], 1), (None, [0.0, 1.0], 1), (10, [0.0, 1.0], 2), (10, [0.0, 1.0], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows], VECTORS)
    got = near_duplicate_vectors(table).collect()
    linked = {r.vec_id: (r.n_links, r.component_id) for r in got if r.n_links}
    assert len(got) == len(rows) and linked == {7: (2, 7), 8: (2, 7), 9: (2, 7), 10: (1, 10)}
    assert near_duplicate_vectors(table.limit(0)).collect() == []
    assert [tuple(r) for r in near_duplicate_vectors(table.where("vec_id = 3")).collect()] == [(3, 0, 3, True)]
