"""Quality rules on repetition: how much of a text lies in duplicated word runs and lines.

Rolling hashes of several run lengths find the runs that a text repeats. The
characters of their words, and those of repeated lines, are set against all
characters of the text; a text is dropped when one of the shares is too high.
The longer the runs, the less of a text they may fill, since long ones hardly
repeat by chance. Repeats of fewer than 20 words in all never count: a closing line
that repeats the opening one is common in short, sound texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.textstats import SYMBOLS, TextStats
from shelfwise.llm.words import text_chunks
from shelfwise.sources.tables import read_table

# Words in a run -> largest share of characters that repeated runs may hold.
RUN_LIMITS = {5: 0.30, 8: 0.20, 12: 0.15}
# Words that repeated runs must hold to count at all.
MIN_REPEATED_WORDS = 20
LINE_LIMIT = 0.30
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, run_share double, line_share double")


def repetition_columns(texts: pa.Array, run_limits: dict[int, float] = RUN_LIMITS, line_limit: float = LINE_LIMIT) -> dict[str, np.ndarray]:
    """The rule columns for each text."""
    parts: list[dict[str, np.ndarray]] = []
    for _, _, data, offsets in text_chunks(texts):
        s = TextStats(data, offsets)
        lines, dup_lines = s.lines
        chars = np.maximum(s.word_chars, 1)
        repeat_words = s.sum_by_row(s.words.row, s.repeated_runs(3)[0])
        base_failed = (s.n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * s.n_words)
        dup_chars = s.sum_by_row(lines.row, s.line_chars() * dup_lines)
        line_share = dup_chars / np.maximum(s.sum_by_row(lines.row, s.line_chars()), 1)
        excess, run_share = line_share > line_limit, np.zeros(s.rows)
        for length, limit in run_limits.items():
            repeated = s.repeated_runs(length)[1]
            share = s.sum_by_row(s.words.row, s.word_lengths * repeated) / chars
            excess |= (share > limit) & (s.sum_by_row(s.words.row, repeated) >= MIN_REPEATED_WORDS)
            run_share = np.maximum(run_share, share)
        parts.append({
            "n_words": s.n_words, "word_chars": s.word_chars, "n_symbols": s.bytes_in(SYMBOLS),
            "n_dup_lines": s.sum_by_row(lines.row, dup_lines), "n_repeat_words": repeat_words,
            "base_failed": base_failed, "kept": ~base_failed & ~excess, "run_share": run_share, "line_share": line_share})
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = repetition_columns(batch.column("text"))
        if columns:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())], names=["doc_id", *columns])


def _keep_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.filter(pa.array(repetition_columns(batch.column("text"))["kept"]))


def repetition_rules(docs: DataFrame) -> DataFrame:
    """The rule columns for every row of `docs` (doc_id, text).

    After doc_id come n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, and the highest shares behind the verdict
    (run_share, line_share). A null, empty or blank text has no words and fails.
    Rows are judged one by one: repeated rows each give a row, and other columns
    play no part.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_measure, f"doc_id long, {SCHEMA}")


def without_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the repetition rules, all columns unchanged."""
    return docs.mapInArrow(_keep_clean, docs.schema)


def repetition_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Repetition rules over the whole document table."""
    return repetition_rules(read_table(spark, root, "documents", ["doc_id", "text"]))
