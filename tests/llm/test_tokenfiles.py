"""Token files give back exactly the ids that were written."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.tokenfiles import BLOCK_IDS, decode_page, encode_page, read_token_index, token_files_of_documents, write_token_files
from shelfwise.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**32 - 1)), max_size=60), st.integers(1, 400))
def test_round_trip(few, times):
    ids = np.array(few * times, dtype=np.uint32)
    assert (decode_page(*encode_page(ids)) == ids).all()
    assert len(encode_page(ids)[0]) == -(-len(ids) // BLOCK_IDS)


def check(rows, docs):
    whole = Tokenizer.from_file(PATH)
    start, want = 0, []
    for d in sorted(docs, key=lambda d: d.doc_id):
        ids = np.array(whole.encode(d.text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((d.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in rows) == want


def test_documents(spark, sf001):
    check(token_files_of_documents(spark, sf001).collect(), read_table(spark, sf001, "documents").collect())


def test_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(5, None, 1), (3, "", 1), (4, "x" * 300_000 + " end", None)], "doc_id long, text string, page int")
    write_token_files(docs, str(tmp_path / "a"), PATH)
    check(read_token_index(spark, str(tmp_path / "a")).collect(), docs.collect())
    write_token_files(docs.limit(0), str(tmp_path / "b"), PATH)
    assert read_token_index(spark, str(tmp_path / "b")).collect() == []
    twice = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    write_token_files(twice, str(tmp_path / "c"), PATH)
    assert sorted(r.start for r in read_token_index(spark, str(tmp_path / "c")).collect()) == [0, 2, 4]
