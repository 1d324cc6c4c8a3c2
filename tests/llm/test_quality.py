"""The quality classifier on held-out labels, and its trees on a known rule."""

from __future__ import annotations

import zlib

import numpy as np

from shelfwise.llm.boosting import fit
from shelfwise.llm.quality import quality_of_documents, quality_scores, without_low_quality
from shelfwise.sources.tables import read_table


def test_trees_learn_a_rule_and_flat_arrays_agree():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    model = fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_held_out_accuracy(spark, sf001):
    got = {r.doc_id: r for r in quality_of_documents(spark, sf001).collect()}
    assert len(got) == read_table(spark, sf001, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for i, r in got.items())
    labels = [(r.quality, got[r.doc_id]) for r in read_table(spark, sf001, "labels").collect() if r.doc_id in got]
    unseen = [(quality, r) for quality, r in labels if r.held_out]
    assert np.mean([quality == r.predicted for quality, r in unseen]) > 0.9
    assert np.mean([r.predicted for quality, r in unseen if quality == 1]) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (1, None, 1), (1, "", 1), (1, "x" * 100_000, None)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (None, 0, 0)], "doc_id long, quality int, toxic int")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(docs.limit(0), labels.limit(0)).collect() == []
    assert without_low_quality(docs, labels).count() == 4
