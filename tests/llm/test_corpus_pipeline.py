"""Filters of the corpus pipeline judge each row by its own text. All texts are made up for the test."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import keep_one_of_each_group, keep_unseen_by_benchmarks, run
from shelfwise.sources.tables import read_table

COPIED, CLEAN, LEAKED = (" ".join(f"{kind}{i}" for i in range(20)) for kind in ("copied", "clean", "leaked"))


def test_repeated_and_missing_ids(spark, tmp_path):
    spark.createDataFrame([("b1", LEAKED)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, COPIED), (2, COPIED), (2, CLEAN), (None, COPIED), (1, COPIED)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in keep_one_of_each_group(spark, docs, str(tmp_path)).collect()) == [(1, COPIED), (2, CLEAN)]
    docs = spark.createDataFrame([(3, LEAKED), (3, CLEAN), (None, LEAKED)], "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in keep_unseen_by_benchmarks(spark, docs, str(tmp_path)).collect()] == [(3, CLEAN)]


def test_all_stages_over_the_document_table(spark, sf001):
    docs = {r.doc_id: r for r in read_table(spark, sf001, "documents").collect()}
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    pieces = run(spark, sf001).collect()
    packed = {r.doc_id for r in pieces}
    assert packed < set(docs) and {"sequence_id", "offset", "ids_crc32"} <= set(pieces[0].asDict())
    assert len({docs[i].text for i in packed}) == len(packed)  # no exact copies are left
    good, bad = ([i for i, quality in labels.items() if quality == q and i in docs and len((docs[i].text or "").split()) >= 50] for q in (1, 0))
    assert sum(i in packed for i in good) > 0.6 * len(good) and sum(i in packed for i in bad) < 0.4 * len(bad)
    fill = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert fill.get(r.sequence_id, 0) == r.offset
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048
