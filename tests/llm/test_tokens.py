"""Cached pieces give the ids of encoding whole texts with the tokenizers library."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.tokens import PieceEncoder, encoded_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(PATH)
PARTS = ["a", "the", "Word", "é", "ñó", "×", "÷", "ß", "'", "'s", "'ll", "’", ",", ".", "!!", "—", "%%%", "1", "42", "²", "½", " ", "  ", "\n", "\n\n", "\t",
         " ", " ", "　", "\x85", "日本", "й", "🙂", "́", "<|endoftext|>", "_", "\r\n", "\x00"]


def same(texts):
    want = [e.ids for e in WHOLE.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in encoded_texts(PATH, pa.array(texts, pa.string()))] == want


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), min_size=1, max_size=4))
def test_made_up_mixtures(texts):
    same(texts)


def test_documents_and_empty_texts(sf001):
    same([None, "", *pq.read_table(f"{sf001}/documents.parquet").column("text").to_pylist(), ""])


def test_added_tokens_are_single_ids():
    same(["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>", "<|endof", "text|>", "it'<|endoftext|>s"])
    assert [ids.tolist() for ids in encoded_texts(PATH, pa.array(["<|endoftext|>"]))] == [[WHOLE.token_to_id("<|endoftext|>")]]


def test_other_kinds_of_tokenizers_are_refused(tmp_path):
    from tokenizers import models, pre_tokenizers

    for model, split in [(models.WordPiece(), pre_tokenizers.ByteLevel(add_prefix_space=False)), (models.BPE(), pre_tokenizers.Whitespace()),
                         (models.BPE(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)), (models.BPE(), None)]:
        other = Tokenizer(model)
        if split is not None:
            other.pre_tokenizer = split
        other.save(str(tmp_path / "other.json"))
        with pytest.raises(ValueError, match="not a byte-level BPE"):
            PieceEncoder(str(tmp_path / "other.json"))
