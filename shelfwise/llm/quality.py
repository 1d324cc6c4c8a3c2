"""Quality classifier: boosted trees over statistics of the whole text.

The statistics describe form, not topic or origin: word and line lengths, shares
of symbols, capitals, digits and punctuation, and how much a text repeats
itself. They are worked out for all texts in one pass. The trees learn from a
bounded sample of labelled documents and score every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.boosting import TreeEnsemble, fit
from shelfwise.llm.storage import Workspace
from shelfwise.llm.textstats import SYMBOLS, TextStats, byte_table
from shelfwise.llm.words import text_chunks
from shelfwise.sources.tables import read_table

# Labelled documents that the trees learn from at most.
TRAINING_ROWS = 20_000
# A document scoring below this is taken for low quality.
THRESHOLD = 0.3

CAPITALS = byte_table(bytes(range(65, 91)))
DIGITS = byte_table(bytes(range(48, 58)))
STOPS = byte_table(b".?!")
SHOUTS = byte_table(b"!")
COMMAS = byte_table(b",;:")
OTHER_MARKS = byte_table(b"\"'()-/@=+_[]{}~^`\\")
LINE_ENDS = byte_table(b"\n")

FEATURES = ["words", "word_length", "long_words", "capitals", "digits", "symbols", "stops", "shouts", "commas", "marks", "line_words",
            "distinct_words", "same_as_previous", "repeat_3", "repeat_8", "dup_lines"]


def text_features(texts: pa.Array) -> np.ndarray:
    """A (texts, FEATURES) matrix; texts without words are zero throughout."""
    parts = [np.zeros((0, len(FEATURES)))]
    for _, _, data, offsets in text_chunks(texts):
        s = TextStats(data, offsets)
        words, chars = np.maximum(s.n_words, 1), np.maximum(s.word_chars, 1)
        row, hashes = s.words.row, s.word_hashes
        same = np.zeros(len(row), dtype=bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        lines, dup_lines = s.lines
        columns = [
            np.log1p(s.n_words), s.word_chars / words, s.sum_by_row(row, s.word_lengths > 12) / words,
            *(s.bytes_in(t) / chars for t in (CAPITALS, DIGITS, SYMBOLS, STOPS, SHOUTS, COMMAS, OTHER_MARKS)),
            np.log1p(s.n_words / (1 + s.bytes_in(LINE_ENDS))),
            1 - s.sum_by_row(row, s.repeated_runs(1)[1]) / words, s.sum_by_row(row, same) / words,
            s.sum_by_row(row, s.repeated_runs(3)[1]) / words, s.sum_by_row(row, s.repeated_runs(8)[1]) / words,
            s.sum_by_row(lines.row, dup_lines) / np.maximum(s.sum_by_row(lines.row), 1)]
        parts.append(np.where(s.n_words[:, None] > 0, np.stack(columns, axis=1), 0.0))
    return np.concatenate(parts)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(v) for v in values.T)], names=["doc_id", *FEATURES])


def document_features(work: Workspace, docs: DataFrame) -> DataFrame:
    """doc_id and FEATURES of every row, stored."""
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return work.store(narrow.mapInArrow(_featurise, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)), "features")


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learned from: crc32 of the id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learnable(labels: DataFrame) -> DataFrame:
    """doc_id and quality of the labels outside the held-out fifth."""
    return labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality IN (0, 1)").where(~held_out(F.col("doc_id")))


def train(features: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TreeEnsemble:
    """Trees fitted on at most `rows` labelled documents outside the held-out fifth, drawn by a hash of their ids."""
    sample = features.join(learnable(labels), "doc_id").orderBy(F.xxhash64("doc_id"), "quality", *FEATURES).limit(rows).select(*FEATURES, "quality")
    table = sample.toArrow()
    matrix = np.stack([table.column(f).to_numpy() for f in FEATURES], axis=1)
    return fit(matrix, table.column("quality").to_numpy().astype(float))


def quality_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 if the score reaches THRESHOLD).

    Learns from `labels` (doc_id, quality 0 or 1) and scores every row of `docs`
    (doc_id, text) by its text alone. Null, empty and blank texts get the score of
    a text without words. Without labels of both classes every row gets the share
    of class 1. Repeated rows each give a row; other columns are ignored.
    """
    features = document_features(Workspace(docs.sparkSession, "quality"), docs)
    model = train(features, labels, training_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(matrix))], names=["doc_id", "score"])

    scored = features.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_low_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of `docs` that reach THRESHOLD, all columns unchanged.

    Statistics are worked out ahead only for the documents that the trees learn from.
    """
    drawn = docs.select(F.col("doc_id").cast("long"), "text").join(
        learnable(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("doc_id"), "doc_id", "left_semi")
    model = train(document_features(Workspace(docs.sparkSession, "quality"), drawn), labels, training_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_features(batch.column("text"))) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores for the whole document table, learned from its labels."""
    return quality_scores(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels", ["doc_id", "quality"]))
