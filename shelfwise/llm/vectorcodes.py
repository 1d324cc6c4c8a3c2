"""Embeddings compressed to one code per part, with codebooks fitted over all rows.

Components become whole numbers, so distances, sums and means are exact and do
not depend on how the rows are partitioned. Each part of a vector is coded by the
nearest entry of its codebook, found by Orchard's search: every entry has a list
of all others, nearest first. A search walks the list of the best entry so far,
moves on to the list of any better one it meets, and ends where the list goes
beyond twice the current distance, as no entry from there on can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.llm.vectors import as_matrix, greatest_length, is_sound
from shelfwise.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are stored in steps of 1 / STEPS.
STEPS = 256
# Greatest stored component, so that squared distances of long vectors stay within 64 bits.
LARGEST = 1 << 24
# Vectors searched at once.
BLOCK_ROWS = 8192


def whole_components(matrix: np.ndarray) -> np.ndarray:
    """Components in steps of 1 / STEPS, rounded down."""
    return np.floor(np.clip(matrix * STEPS, -LARGEST, LARGEST)).astype(np.int64)


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


class Codebook:
    """The entries of one part, each with its list of all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = _squared(entries[:, None] - entries[None])
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)
        self.by_sum = np.argsort(entries.sum(axis=1), kind="stable")
        self.sums = entries.sum(axis=1)[self.by_sum]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry (the lowest on a tie) and the squared distance to it."""
        count, size = len(points), len(self.entries)
        best = self.by_sum[np.minimum(np.searchsorted(self.sums, points.sum(axis=1)), size - 1)]
        distance = _squared(points - self.entries[best])
        seen = np.zeros((count, size), dtype=bool)
        seen[np.arange(count), best] = True
        place = np.zeros(count, dtype=np.int64)  # in the list of the best entry
        searching = np.arange(count)
        while len(searching):
            within = self.gaps[best[searching], place[searching]] <= 4 * distance[searching]
            searching = searching[within]
            entry = self.neighbours[best[searching], place[searching]]
            place[searching] += 1
            unseen = ~seen[searching, entry]
            rows, entry = searching[unseen], entry[unseen]
            seen[rows, entry] = True
            found = _squared(points[rows] - self.entries[entry])
            better = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], place[rows] = entry[better], found[better], 0
            searching = searching[place[searching] < size]
        return best, distance


class Quantiser:
    """One codebook per part; `entries` has the shape (parts, entries, components of a part)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.books = [Codebook(part) for part in entries]

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of (points by part, codes, squared distances), the last two of shape (rows, parts)."""
        for first in range(0, len(column), BLOCK_ROWS):
            points = whole_components(as_matrix(column.slice(first, BLOCK_ROWS), self.width)).reshape(-1, len(self.books), self.entries.shape[2])
            found = [book.nearest(points[:, part]) for part, book in enumerate(self.books)]
            yield points, np.stack([codes for codes, _ in found], axis=1), np.stack([distances for _, distances in found], axis=1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def first_entries(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks made of the vectors with the smallest ids."""
    width = -(-greatest_length(vectors) // parts) * parts
    smallest = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    points = whole_components(as_matrix(smallest.column("embedding"), width))
    return points.reshape(len(points), parts, width // parts).transpose(1, 0, 2)


def moved_entries(vectors: DataFrame, quantiser: Quantiser) -> np.ndarray:
    """Each entry at the mean, rounded down, of the parts nearest to it; entries without any stay.

    Every task adds up its own rows, so only totals the size of the codebooks are shuffled and reach the driver.
    """
    parts, size, length = quantiser.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, size, length + 1), dtype=np.int64)  # sums of components, then the count
        for batch in batches:
            for points, codes, _ in quantiser.encode(batch.column("embedding")):
                for part in range(parts):
                    np.add.at(totals[part, :, :length], codes[:, part], points[:, part])
                    totals[part, :, length] += np.bincount(codes[:, part], minlength=size)
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], names=["slot", "total"])

    added = vectors.select("embedding").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((parts, size, length + 1), dtype=np.int64)
    totals.ravel()[added.column("slot").to_numpy()] = added.column("total").to_numpy()
    counts = totals[..., length:]
    return np.where(counts > 0, totals[..., :length] // np.maximum(counts, 1), quantiser.entries)


def compressed_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every sound row of `vectors` (vec_id, embedding, label).

    `code` holds the entry of each part as two hex digits, `error` the squared
    distance to the entries, and `label_error` the errors of all rows with the
    same label, rows without a label together. Rows whose embedding is null or
    holds a null or a number that is not finite are left out. Shorter embeddings
    count as filled up with zeros, components beyond 65,536 as 65,536. Fewer rows
    than `entries` give smaller codebooks. Repeated rows each give a row; other
    columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256, as a code has two hex digits")
    sound = vectors.select(F.col("vec_id").cast("long"), "embedding", "label").where(is_sound(F.col("embedding")))
    quantiser = Quantiser(first_entries(sound, parts, entries))
    if not quantiser.entries.size:  # no rows, or only empty embeddings
        blank = [F.lit("00" * parts).alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")]
        return sound.select("vec_id", *blank, F.lit(quantiser.digest()).alias("codebooks_sha256"))
    for _ in range(rounds):
        quantiser = Quantiser(moved_entries(sound, quantiser))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for _, codes, distances in quantiser.encode(batch.column("embedding")):
                ids, labels = (batch.column(name).slice(first, len(codes)) for name in ("vec_id", "label"))
                text = pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string())
                yield pa.RecordBatch.from_arrays([ids, labels, text, pa.array(distances.sum(axis=1))], names=["vec_id", "label", "code", "error"])
                first += len(codes)

    label = sound.schema["label"].dataType.simpleString()
    work = Workspace(vectors.sparkSession, "vector-codes")
    coded = work.store(sound.mapInArrow(run, f"vec_id long, label {label}, code string, error long"), "codes")
    per_label = work.store(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "labels")
    return coded.join(per_label, coded["label"].eqNullSafe(per_label["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(quantiser.digest()).alias("codebooks_sha256"))


def codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes for the whole embedding table."""
    return compressed_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]))
