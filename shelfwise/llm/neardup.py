"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every distinct set of word shingles is posted under the values of its signature
coordinates. Two sets with at least `MATCHES` equal coordinates must meet in one
of the `COORDINATES - MATCHES + 1` rarest lists of either, so only those are
merged; the longer lists are skipped and merely looked up, by counting equal
coordinates for the candidates. Pairs that reach the count are compared on
their full shingle sets.

Groups of copies are never paired off. Equal shingle sets are folded to one row
first. In each list the documents meet the list's leaders, the members whose
values are the most widely shared: the first leader alone, then the next ones,
where documents already known to be connected are not compared again. A list of
up to `LEADERS + 1` documents is thereby compared in full. In a longer list that
still holds unconnected documents, each of these meets all others, block by
block, so that no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import component_labels
from shelfwise.llm.storage import Workspace
from shelfwise.llm.words import BLANK, SpanHasher, runs_hash, spans, text_chunks
from shelfwise.sources.tables import read_table

COORDINATES = 64
# Two sets of similarity 0.8 agree in 51 of 64 coordinates on average; fewer than 36 happens once in 100,000 pairs.
MATCHES = 36
LEADERS = 8
# Documents, and bytes of their shingle sets, in one block of a long list.
BLOCK_ROWS = 2048
BLOCK_BYTES = 32 << 20

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _rng.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    for first, last, data, offsets in text_chunks(texts):
        found = spans(data, offsets, BLANK)
        hashes = SpanHasher(data, fold_case=True)(found.start, found.end)
        shingles = runs_hash(hashes, words)
        edges = np.searchsorted(found.row, np.arange(last - first + 1))
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low >= words:
                ordered = np.sort(shingles[low : high - words + 1])
                yield ordered[np.r_[True, ordered[1:] != ordered[:-1]]]
            else:
                yield runs_hash(hashes[low:high], high - low) if high > low else shingles[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each of the random permutations over a non-empty set."""
    lowest = None
    for at in range(0, len(shingles), 2048):
        values = (shingles[at : at + 2048, None] * _FACTORS + _SHIFTS).min(axis=0)
        lowest = values if lowest is None else np.minimum(lowest, values)
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _node(shingles: np.ndarray) -> int | None:
    """64-bit name of a shingle set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _node(s), signature(s) if len(s) else None) for s in shingle_sets(batch.column("text"), words)]
            sizes, nodes, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "node", "signature"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])
    return run


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted non-empty sets share at least `percent` percent of their union."""
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    common = int((one[at] == other).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64), percent)
                    for one, other in zip(batch.column("one"), batch.column("other"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links_between_labels(percent: int):
    """Links between the differently labelled documents of a list's two blocks (or one block, when both are the same).

    Two documents may meet in several lists; they are compared in the one of
    their lowest common coordinate.
    """
    def run(group: pa.Table) -> pa.Table:
        rows = len(group)
        node, label, block = (group.column(name).to_numpy() for name in ("node", "label", "block"))
        coordinates = group.column("coordinates").to_numpy().view(np.uint64)
        here = np.uint64(1 << (group.column("key")[0].as_py() >> 32))
        signatures = group.column("signature").combine_chunks().flatten().to_numpy().reshape(rows, COORDINATES)
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")]
        one_block = group.column("first_block")[0].as_py() == group.column("last_block")[0].as_py()
        values, inverse, counts = np.unique(label, return_inverse=True, return_counts=True)
        common = inverse == counts.argmax()
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(~common):
            others = (label != label[i]) & (common | (np.arange(rows) > i))
            if not one_block:
                others &= block != block[i]
            near = np.flatnonzero(others)
            equal = signatures[near] == signatures[i]
            enough = equal.sum(axis=1) >= MATCHES
            near, equal = near[enough], equal[enough]
            shared = np.packbits(equal, axis=1, bitorder="little").view(np.uint64).ravel() & coordinates[near] & coordinates[i]
            near = near[(shared & (~shared + np.uint64(1))) == here]
            found += [(node[i], node[j]) for j in near if _similar(sets[i], sets[j], percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _remaining_links(work: Workspace, lists: DataFrame, labels: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that no leader showed: from the long lists whose documents are not all connected yet."""
    labelled = lists.select("key", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    sized = labelled.join(sets.select("node", F.length("shingles").alias("bytes")), "node")
    open_lists = sized.groupBy("key").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"),
        F.count("*").alias("length"), F.min("label").alias("low"), F.max("label").alias("high"),
    ).where((F.col("length") > LEADERS + 1) & (F.col("low") < F.col("high"))).select("key", "blocks")
    members = work.store(labelled.join(open_lists, "key"), "open-lists")
    met = members.groupBy("node").agg(F.expr("bit_or(shiftleft(1L, cast(shiftright(key, 32) AS int)))").alias("coordinates"))
    described = met.join(signatures, "node").join(sets, "node").select("node", "coordinates", "signature", "shingles")
    # Every two blocks of a list meet once; a list of one block meets itself.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key", "node", "label", "block", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("last_block"))
    return meetings.join(described, "node").groupBy("key", "first_block", "last_block").applyInArrow(_links_between_labels(percent), "a long, b long")


def _posted(work: Workspace, nodes: DataFrame) -> DataFrame:
    """The lists to merge: key (coordinate, then the value's 32 bits), node and `spread`, how widely the node's values are shared."""
    postings = nodes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(0xFFFFFFFF)).alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    merged = COORDINATES - MATCHES + 1
    # Values that no other document has come first in the rarest-first order, and need no list.
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("length", "key"))), F.lit(1), F.greatest(F.lit(0), F.count("*").cast("int") - (COORDINATES - merged)))
    lists = (postings.join(shared, "key").groupBy("node").agg(rarest.alias("rarest"), F.sum("length").alias("spread"))
             .select("node", "spread", F.explode("rarest").alias("list")).select("node", "spread", F.col("list.key").alias("key")))
    return work.store(lists, "lists")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of distinct `words`-word shingles (A-Z
    lower-cased, split at ASCII blanks) share at least `percent` percent of
    their union; a text of fewer words is one shingle. `component_id` is the
    smallest doc_id reachable over links, and `kept` marks that document.

    Null, empty and blank texts have no shingles and link with nothing. Each row
    stands for itself, so rows that repeat a doc_id are judged by their own
    texts. A row without a doc_id links with nothing and is kept with a null
    component. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = work.store(docs.mapInArrow(_sketches(words), "doc_id long, n_shingles long, node long, signature array<int>"), "sketches")
    linkable = F.col("node").isNotNull() & F.col("doc_id").isNotNull()
    # One node for each distinct set; its smallest document lends the text when full sets are compared.
    nodes = work.store(sketches.where(linkable).groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "nodes")
    lists = _posted(work, nodes)
    signatures = work.store(nodes.join(lists.select("node").distinct(), "node", "left_semi"), "signatures")
    sets = work.store(docs.join(signatures, "doc_id", "left_semi").select("text").mapInArrow(_full_sets(words), "node long, shingles binary"), "sets")

    by_spread = Window.partitionBy("key").orderBy(F.desc("spread"), "node")
    ranked = lists.withColumn("place", F.row_number().over(by_spread)).where(F.col("place") <= LEADERS).select("key", "node", "place")
    leaders = work.store(ranked.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "node"))).alias("leaders")), "leaders")
    labels = links = None
    for turn in (F.slice("leaders", 1, 1), F.slice("leaders", 2, LEADERS)):
        met = lists.select("key", F.col("node").alias("a")).join(leaders.select("key", turn["node"].alias("leaders")), "key")
        pairs = met.groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("leaders"))).alias("leaders")).select("a", F.explode("leaders").alias("b")).where("a <> b")
        if labels is not None:
            for side in ("a", "b"):
                pairs = pairs.join(labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label")), side, "left")
            pairs = pairs.where("coalesce(a_label, a) <> coalesce(b_label, b)").select("a", "b")
        signed = pairs.join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("one")), "a").join(
            signatures.select(F.col("node").alias("b"), F.col("signature").alias("other")), "b")
        equal = F.size(F.filter(F.zip_with("one", "other", lambda x, y: x == y), lambda same: same))
        candidates = work.store(signed.where(equal >= MATCHES).select("a", "b"), "candidates")
        full = candidates.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
        found = work.store(full.mapInArrow(_confirm(percent), "a long, b long"), "links")
        if found.limit(1).count():
            links = found if links is None else links.unionByName(found)
            labels = component_labels(work, links)
    if labels is None:
        labels = nodes.select("node", F.col("node").alias("label")).limit(0)
    found = work.store(_remaining_links(work, lists, labels, signatures, sets, percent), "links")
    if found.limit(1).count():
        # A label stands for all it names, so the links so far need not be followed again.
        labels = component_labels(work, labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(found))

    grouped = nodes.select("node", "doc_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "label").select("node", "component_id")
    alone = sketches.where(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = sketches.where(linkable).select("doc_id", "n_shingles", "node").join(named, "node").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole document table, by four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]), words=4)
