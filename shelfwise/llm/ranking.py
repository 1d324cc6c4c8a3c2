"""The best documents for each of many text queries, scored in dense blocks.

The words of all queries make a small vocabulary. Documents are reduced to their
counts of these words, and scored against all queries at once: a tile of
documents by words times a tile of words by queries is one matrix product. Scores
are whole numbers. Products run in doubles, which hold whole numbers exactly up to
2^53, so words are tiled such that no partial sum can pass that limit, and the
partial sums are added as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace
from shelfwise.llm.words import SpanHasher, spans, text_chunks
from shelfwise.sources.tables import read_table

BEST = 20
# Saturation of repeated words, in thousandths and hundredths: the damping 1.2 and the share 0.25 of it that grows with a document's length.
DAMPING = 12
LENGTH_SHARE = 25
IMPACT_SCALE = 1_000_000_000
# No impact reaches this, as it is IMPACT_SCALE * tf / (1000 * tf + something).
GREATEST_IMPACT = 1_000_000
EXACT = 1 << 53
# Different terms of the queries, added up over queries, that are scored in one pass over the documents.
PASS_TERMS = 1_000_000
TILE_DOCUMENTS = 1024
TILE_TERMS = 4096

_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def text_terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts with their terms: first text, text after the last, each term's text and its hash (A-Z as a-z)."""
    for first, last, data, offsets in text_chunks(column):
        found = spans(data, offsets, _SEPARATORS)
        hashes = SpanHasher(data, fold_case=True)(found.start, found.end)
        yield first, last, found.row, hashes.view(np.int64)


def counted(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs in order, with their counts."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])][: len(rows)])
    return rows[first], terms[first], np.diff(np.append(first, len(rows)))


def term_counts(texts: DataFrame, key: str) -> DataFrame:
    """`key`, term (a hash) and count for every different term of every row's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, rows, terms in text_terms(batch.column("text")):
                row, term, count = counted(rows, terms)
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(first + row)), pa.array(term), pa.array(count)], names=[key, "term", "count"])
    return texts.select(key, "text").mapInArrow(run, f"{key} {texts.schema[key].dataType.simpleString()}, term long, count long")


def _postings(vocabulary: np.ndarray):
    """Reduces documents to length, and the numbers and counts of the vocabulary's terms in them; those without any term go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, rows, terms in text_terms(batch.column("text")):
                lengths = np.bincount(rows, minlength=last - first)
                at = np.minimum(np.searchsorted(vocabulary, terms), max(len(vocabulary) - 1, 0))
                known = vocabulary[at] == terms if len(vocabulary) else np.zeros(len(terms), dtype=bool)
                row, term, count = counted(rows[known], at[known])
                filled = np.flatnonzero(lengths)
                edges = pa.array(np.append(np.searchsorted(row, filled), len(row)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + filled)), pa.array(lengths[filled]),
                     pa.ListArray.from_arrays(edges, pa.array(term.astype(np.int32))), pa.ListArray.from_arrays(edges, pa.array(count.astype(np.int64)))],
                    names=["doc_id", "length", "terms", "counts"])
    return run


@dataclass
class QueryTile:
    """Weights of some vocabulary terms in every query: terms first to last, as a (terms, queries) matrix of doubles."""

    first: int
    last: int
    weights: np.ndarray


def query_tiles(weights: np.ndarray, terms: np.ndarray, queries: np.ndarray, values: np.ndarray, size: int) -> list[QueryTile]:
    """Tiles of at most TILE_TERMS terms in which no query can score EXACT or more.

    `values` are the counts of `terms` in `queries`, ordered by term, and `weights`
    those of all terms. A term repeated so often that it passes the limit alone is
    dealt out over several tiles.
    """
    tiles, first, most = [], 0, (EXACT - 1) // GREATEST_IMPACT
    while first < len(weights):
        last = min(first + TILE_TERMS, len(weights))
        while True:
            part = slice(*np.searchsorted(terms, [first, last]))
            matrix = np.zeros((last - first, size), dtype=np.int64)
            matrix[terms[part] - first, queries[part]] = values[part] * weights[terms[part]]
            if last == first + 1 or matrix.sum(axis=0).max(initial=0) <= most:
                break
            last = first + (last - first) // 2
        while matrix.any():
            share = np.minimum(matrix, most)
            tiles.append(QueryTile(first, last, share.astype(np.float64)))
            matrix -= share
        first = last
    return tiles


def best_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of each query's `count` highest scores above 0, and of no row that an equal score with a lower id would push out."""
    if len(scores) > count:
        edge = np.partition(scores, len(scores) - count, axis=0)[len(scores) - count]
    else:
        edge = np.zeros(scores.shape[1], dtype=np.int64)
    queries, rows = np.nonzero(((scores >= edge) & (scores > 0)).T)
    order = np.lexsort((ids[rows], -scores[rows, queries], queries))
    queries, rows = queries[order], rows[order]
    place = np.arange(len(queries)) - np.searchsorted(queries, queries)
    return queries[place < count], rows[place < count]


def _score(tiles: list[QueryTile], size: int, documents: int, words: int, best: int):
    """The best documents of each task for each query: query, doc_id, score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), dtype=np.int64)  # query, doc_id, score
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(at, TILE_DOCUMENTS)
                ids, lengths = part.column("doc_id").to_numpy(), part.column("length").to_numpy()
                terms, counts = (part.column(name).flatten().to_numpy() for name in ("terms", "counts"))
                rows = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                norms = 100 - LENGTH_SHARE + np.array([LENGTH_SHARE * n * documents // words for n in lengths.tolist()], dtype=np.int64)
                impacts = IMPACT_SCALE * counts // (1000 * counts + DAMPING * norms[rows])
                scores = np.zeros((len(ids), size), dtype=np.int64)
                for tile in tiles:
                    inside = (terms >= tile.first) & (terms < tile.last)
                    used, column = np.unique(terms[inside], return_inverse=True)  # only the terms that this tile's documents have
                    dense = np.zeros((len(ids), len(used)))
                    dense[rows[inside], column] = impacts[inside]
                    scores += (dense @ tile.weights[used - tile.first]).astype(np.int64)
                queries, found = best_rows(scores, ids, best)
                held = np.concatenate([held, [queries, ids[found], scores[found, queries]]], axis=1)
                held = held[:, np.lexsort((held[1], -held[2], held[0]))]
                held = held[:, np.arange(held.shape[1]) - np.searchsorted(held[0], held[0]) < best]
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in held], names=["query", "doc_id", "score"])
    return run


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the `best` documents for each row of `items` (item_id, text).

    A term is a run of digits, letters A-Z in either case, and characters beyond
    ASCII. Rare terms weigh more, repeats count less and less, and long documents
    need more of them. Equal scores rank by doc_id. Rows of `items` that share an
    item_id are one query, equal rows counting once; null texts have no terms, and
    rows of `docs` without a doc_id are counted but not ranked. Repeated rows of
    `docs` each take a rank. Other columns are ignored.

    Queries are scored in passes of about PASS_TERMS terms, each over all documents.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "ranking")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = items.select("item_id", F.col("text").cast("string")).distinct()
    counts = work.store(term_counts(wanted, "item_id").groupBy("item_id", "term").agg(F.sum("count").alias("count")), "queries")
    passes = max(1, -(-counts.count() // PASS_TERMS))
    found = [work.store(_one_pass(work, docs, counts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), best), "ranked") for i in range(passes)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionAll(more)
    return ranked


def _one_pass(work: Workspace, docs: DataFrame, counts: DataFrame, best: int) -> DataFrame:
    """Ranks the documents for the queries in `counts`, whose terms fit into memory."""
    table = counts.toArrow()
    numbers: dict[object, int] = {}
    query = np.array([numbers.setdefault(item, len(numbers)) for item in table.column("item_id").to_pylist()], dtype=np.int64)
    vocabulary, term = np.unique(table.column("term").to_numpy(), return_inverse=True)
    postings = work.store(docs.mapInArrow(_postings(vocabulary), "doc_id long, length long, terms array<int>, counts array<long>"), "postings")
    totals = postings.agg(F.count("*"), F.sum("length")).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents")).toArrow()
    frequency = np.zeros(len(vocabulary))
    frequency[held.column("term").to_numpy()] = held.column("documents").to_numpy()
    weights = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * frequency + 1))).astype(np.int64)
    order = np.argsort(term, kind="stable")
    tiles = query_tiles(weights, term[order], query[order], table.column("count").to_numpy()[order], len(numbers))

    scored = postings.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _score(tiles, len(numbers), totals[0], totals[1] or 1, best), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    named = docs.sparkSession.createDataFrame([(number, item) for item, number in numbers.items()], f"query long, item_id {counts.schema['item_id'].dataType.simpleString()}")
    return scored.withColumn("rank", rank).where(F.col("rank") <= best).join(named, "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for each benchmark item, over the whole document table."""
    return ranked_documents(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
