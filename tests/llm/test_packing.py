"""Packed sequences hold every token once, without gaps, in few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from shelfwise.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(docs, rows, capacity):
    whole = Tokenizer.from_file(PATH)
    ids = {d.doc_id: np.array(whole.encode(d.text or "", add_special_tokens=False).ids + [0], dtype="<u4") for d in docs}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for doc_id, own in pieces.items():
        at = 0
        for i, (piece, start, length, crc) in enumerate(sorted(own)):
            assert (piece, start) == (i, at) and crc == zlib.crc32(ids[doc_id][at : at + length]) and (i == 0 or length == capacity)
            at += length
        assert at == len(ids[doc_id]) and len(own) == -(-at // capacity)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    sizes = np.bincount([r.length for r in rows], minlength=capacity + 1)
    return len(sequences), fewest_bins(sizes)


def test_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    used, least = check(docs.collect(), pack_documents(docs, PATH).collect(), 2048)
    assert used <= least + 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "one two three four five six seven eight", None)], "doc_id long, text string, length int")
    used, least = check(docs.collect(), pack_documents(docs, PATH, capacity=4).collect(), 4)
    assert used == least
    assert pack_documents(docs.limit(0), PATH).collect() == []
    assert pack_documents(spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string"), PATH).count() == 3


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=7))
def test_bound_never_exceeds_the_optimum(sizes):
    def optimum(left, bins):
        if not left:
            return len(bins)
        return min([optimum(left[1:], bins[:i] + [b + left[0]] + bins[i + 1 :]) for i, b in enumerate(bins) if b + left[0] <= 12] + [optimum(left[1:], bins + [left[0]])])

    _, _, used = best_fit_decreasing(np.array(sizes, dtype=int), 12)
    assert fewest_bins(np.bincount(np.array(sizes, dtype=int), minlength=13)) <= optimum(sizes, []) <= used
