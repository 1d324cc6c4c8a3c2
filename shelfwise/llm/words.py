"""Words and lines of a text column as numpy arrays, without a Python object per word.

The texts of an Arrow string column lie end to end in one byte buffer. Word
limits come from a table over byte values (every separator here is ASCII, so
UTF-8 needs no decoding), and the hash of any byte span is a difference of
prefix sums, so a whole batch is cut and hashed in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; arrays of 8 bytes per text byte are made from them.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), _BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.multiply.accumulate(steps)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of byte spans; equal spans get equal hashes in every process."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        values *= _power_table("up", len(data))[: len(data)]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power_table("down", len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * down[starts])


@dataclass
class Spans:
    """Byte spans in text order, with the row each lies in."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `limit` bytes: first row, row after the last, bytes, row offsets into them.

    A null text counts as empty. A text longer than the limit makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = offsets[first], offsets[last]
        yield first, last, data[low:high], offsets[first : last + 1] - low
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Spans:
    """Longest runs of bytes outside `separators`, never across two texts."""
    inside = ~separators[data]
    if not inside.any():
        empty = np.zeros(0, dtype=np.int64)
        return Spans(empty, empty, empty)
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Spans(np.searchsorted(offsets, start, side="right") - 1, start, np.flatnonzero(closes) + 1)


def runs_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive values (rolling n-grams)."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * _BASE + hashes[i : i + count]
    return mix(total)
