"""Counts over whole texts, worked out for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfwise.llm.words import BLANK, SpanHasher, Spans, mix, runs_hash, spans

NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[0x0A] = True


def byte_table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


SYMBOLS = byte_table(b"#*$%&|<>")
FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80  # one for each code point


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of those are not the first occurrence."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    if len(twice) == 0:
        return again, again
    twice = twice[np.r_[True, twice[1:] != twice[:-1]]]
    at = np.searchsorted(twice, keys)
    at[at == len(twice)] = 0
    several = twice[at] == keys
    places = np.flatnonzero(several)
    order = np.argsort(at[places], kind="stable")
    groups = at[places][order]
    again[places[order[1:][groups[1:] == groups[:-1]]]] = True
    return several, again


@dataclass
class TextStats:
    """Counts per text over a run of texts (bytes and row offsets); words are what blanks separate."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> Spans:
        return spans(self.data, self.offsets, BLANK)

    @cached_property
    def hasher(self) -> SpanHasher:
        return SpanHasher(self.data)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hasher(self.words.start, self.words.end)

    @cached_property
    def _points(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(FIRST_BYTES[self.data], out=sums[1:])
        return sums

    def sum_by_row(self, rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, self.rows).astype(np.int64)

    def bytes_in(self, table: np.ndarray) -> np.ndarray:
        """Bytes of a class in each text."""
        places = np.flatnonzero(table[self.data])
        edges = np.searchsorted(places, self.offsets)
        return np.diff(edges)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.sum_by_row(self.words.row)

    @cached_property
    def word_lengths(self) -> np.ndarray:
        """Code points of each word."""
        return self._points[self.words.end] - self._points[self.words.start]

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.sum_by_row(self.words.row, self.word_lengths)

    def _row_keys(self, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return mix(hashes + rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))

    def repeated_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Words inside runs of `length` words that occur more than once in their text: all of them, and without first occurrences."""
        rows = self.words.row
        count = max(len(rows) - length + 1, 0)
        whole = np.flatnonzero(rows[:count] == rows[length - 1 :]) if count else np.zeros(0, dtype=np.int64)
        several, again = repeats(self._row_keys(rows[whole], runs_hash(self.word_hashes, length)[whole]))
        return self._covered(whole[several], length), self._covered(whole[again], length)

    def _covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        change = np.zeros(len(self.words.row) + 1, dtype=np.int32)
        change[starts] += 1
        change[starts + length] -= 1
        return np.cumsum(change[:-1]) > 0

    @cached_property
    def lines(self) -> tuple[Spans, np.ndarray]:
        """Lines with a word, and which of them equal an earlier line of their text."""
        found = spans(self.data, self.offsets, NEWLINE)
        filled = np.searchsorted(self.words.start, found.end) > np.searchsorted(self.words.start, found.start)
        found = Spans(found.row[filled], found.start[filled], found.end[filled])
        return found, repeats(self._row_keys(found.row, self.hasher(found.start, found.end)))[1]

    def line_chars(self) -> np.ndarray:
        """Code points of each line."""
        found, _ = self.lines
        return self._points[found.end] - self._points[found.start]
