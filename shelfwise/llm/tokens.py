"""Token ids of many texts by a byte-level BPE tokenizer, each distinct piece encoded once.

A byte-level BPE with the usual split pattern never merges across the borders
between words, spaces and marks. Texts are cut at borders that are certain from
the bytes alone, equal pieces are found by their hashes, and the tokenizers
library encodes each distinct piece. The ids are those of encoding whole texts.

Added tokens of the tokenizer file, such as an end-of-text mark, are pieces of
their own wherever a text spells them out, and part the text around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfwise.llm.words import SpanHasher, text_chunks

# Pieces remembered by one Python worker before it starts afresh.
REMEMBERED = 500_000


def _classes() -> np.ndarray:
    """1 letter, 2 digit, 3 mark, 4 apostrophe among ASCII bytes; 0 for all others."""
    table = np.zeros(256, dtype=np.uint8)
    for byte in range(0x21, 0x7F):
        table[byte] = 1 if chr(byte).isalpha() else 2 if chr(byte).isdigit() else 4 if byte == 0x27 else 3
    return table


_CLASS = _classes()
# First bytes that cannot begin a space character.
_FILLED = np.zeros(256, dtype=bool)
_FILLED[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a piece begins: text starts and certain borders inside texts."""
    starts = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        kind = _CLASS[data]
        here, after = data[:-1], data[1:]
        before_filled = _FILLED[after]
        before_filled[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # the next byte is another text's
        newline = (here == 0x0A) & before_filled
        starts[:-2] |= ((here == 0x20) & before_filled) | newline
        starts[1:-1] |= newline
        left, right = kind[:-1], kind[1:]
        starts[1:-1] |= (left != right) & (left > 0) & (right > 0) & (left != 4) & ~((left == 3) & (right == 4))
        # Accented Latin letters (U+00C0 to U+00FF without the two arithmetic signs) beside a mark.
        accented = (here == 0xC3) & (after != 0x97) & (after != 0xB7)
        starts[2:-1] |= accented[:-1] & (kind[2:] >= 3)
        starts[1:-2] |= (kind[:-2] == 3) & accented[1:]
    starts[offsets[:-1]] = True
    return np.flatnonzero(starts[:-1])


class PieceEncoder:
    """Encodes texts with the tokenizer file at `path`; raises ValueError for one that may merge across the borders of pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        split = self.tokenizer.pre_tokenizer
        if not (type(self.tokenizer.model).__name__ == "BPE" and self.tokenizer.normalizer is None
                and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer with the usual split pattern")
        added = sorted((token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added)) or b"(?!)")
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        # The printable character that stands for each ASCII byte and each byte of two-byte letters.
        shown = {byte: level.pre_tokenize_str(chr(byte))[0][0] for byte in range(128)}
        for high in range(0xC2, 0xE0):
            for low in range(0x80, 0xC0):
                text = level.pre_tokenize_str(bytes([high, low]).decode())[0][0]
                shown[high], shown[low] = text[0], text[1]
        self.shown = shown
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.used = 0
        self.first = np.zeros(1 << 18, dtype=np.int64)
        self.count = np.zeros(1 << 18, dtype=np.int64)

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        word = text[1:] if text[0] == " " else text
        if word.isalpha() and not self.added.fullmatch(piece):  # a single word, with or without its leading space
            try:
                return [token.id for token in self.tokenizer.model.tokenize(piece.decode("latin-1").translate(self.shown))]
            except KeyError:
                pass
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _remember(self, key: int, piece: bytes) -> int:
        ids = self._encode_piece(piece)
        slot = self.slots[key] = len(self.slots)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        if slot == len(self.first):
            self.first, self.count = (np.concatenate([a, np.zeros_like(a)]) for a in (self.first, self.count))
        self.ids[self.used : self.used + len(ids)] = ids
        self.first[slot], self.count[slot] = self.used, len(ids)
        self.used += len(ids)
        return slot

    def _piece_starts(self, text: bytes, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin, with each added token whole."""
        if not self.added.search(text):
            return piece_starts(data, offsets)
        found = [token.span() for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for token in self.added.finditer(text, low, high)]
        spans = np.array(found, dtype=np.int64).reshape(-1, 2)
        starts = piece_starts(data, np.union1d(offsets, spans))
        before = np.searchsorted(spans[:, 0], starts)  # added tokens that begin before each start
        return starts[starts >= np.append(0, spans[:, 1])[before]]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one more entry than texts)."""
        if len(data) == 0:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        if len(self.slots) > REMEMBERED:
            self._forget()
        text = data.tobytes()
        starts = self._piece_starts(text, data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, example, which = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        known = np.fromiter((self.slots.get(k, -1) for k in keys.tolist()), dtype=np.int64, count=len(keys))
        new = np.flatnonzero(known < 0)
        for at, key, low, high in zip(new.tolist(), keys[new].tolist(), starts[example[new]].tolist(), ends[example[new]].tolist()):
            known[at] = self._remember(key, text[low:high])
        slots = known[which]
        counts = self.count[slots]
        sums = np.zeros(len(counts) + 1, dtype=np.int64)
        np.cumsum(counts, out=sums[1:])
        ids = self.ids[np.repeat(self.first[slots] - sums[:-1], counts) + np.arange(sums[-1])]
        return ids, sums[np.searchsorted(starts, offsets)]


_encoders: dict[str, PieceEncoder] = {}


def encoded_texts(path: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text (null as empty), without special tokens."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    for first, last, data, offsets in text_chunks(texts):
        ids, edges = _encoders[path].encode(data, offsets)
        for i in range(last - first):
            yield ids[edges[i] : edges[i + 1]]
