"""Near-duplicate embeddings through a product-quantised inverted index.

Embeddings are compared only under equal labels. Each is filed in the list of its
nearest centre, with a short code of what separates it from that centre, and is
looked up in every list that a near duplicate may be filed in. In a list, distances
to the codes come from tables, one entry for each part of the code. A pair that
could be near enough, given how far each code is from its embedding, is measured
exactly. Equal embeddings go through the index as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import component_labels
from shelfwise.llm.storage import Workspace
from shelfwise.llm.vectors import as_matrix, greatest_length, is_sound
from shelfwise.sources.tables import read_table

SIMILARITY = 0.98
# Different embeddings that the index is fitted on at most; all are filed in it.
SAMPLE_ROWS = 20_000
PARTS = 16
ENTRIES = 64
FIT_ROUNDS = 6
# Rows of a list on each side of one task's comparison; longer lists are compared block by block.
BLOCK_ROWS = 4096
# Lookups compared with a block at once.
CHUNK_ROWS = 256
# Rounding of distances worked out in single precision.
_ROUNDING = 1e-3


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, very large and very small numbers included."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _means(points: np.ndarray, owner: np.ndarray, before: np.ndarray) -> np.ndarray:
    counts = np.bincount(owner, minlength=len(before))[:, None]
    sums = np.zeros_like(before)
    np.add.at(sums, owner, points)
    return np.where(counts > 0, sums / np.maximum(counts, 1), before)


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((entries * entries).sum(axis=1) - 2 * points @ entries.T).argmin(axis=1)


def _fit(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """`count` centres of the points by repeated means."""
    entries = points[rng.choice(len(points), count, replace=count > len(points))]
    for _ in range(FIT_ROUNDS):
        entries = _means(points, _nearest(points, entries), entries)
    return entries


@dataclass
class VectorIndex:
    """Centres of the lists and codebooks (parts, entries, components) for what separates an embedding from its centre."""

    centres: np.ndarray
    books: np.ndarray
    similarity: float

    @classmethod
    def fitted(cls, sample: np.ndarray, lists: int, similarity: float) -> VectorIndex:
        rng = np.random.default_rng(11)
        centres = _fit(sample, lists, rng)
        rest = (sample - centres[_nearest(sample, centres)]).reshape(len(sample), PARTS, -1)
        return cls(centres, np.stack([_fit(rest[:, part], ENTRIES, rng) for part in range(PARTS)]), similarity)

    @property
    def radius(self) -> float:
        """Greatest distance of two unit vectors that are similar enough."""
        return float(np.sqrt(max(2 - 2 * self.similarity, 0)))

    def lists_within_reach(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each unit vector's own list, and a (rows, lists) mask of those to look it up in.

        A near duplicate is filed elsewhere only if it lies across the plane halfway
        between two centres. Up to 16 components, all lists whose plane is within the
        radius are taken. With more, the difference of two vectors has only a small part
        in any one direction, and planes within four times its usual size are enough.
        """
        norms = (self.centres * self.centres).sum(axis=1)
        squared = norms - 2 * units @ self.centres.T
        own = squared.argmin(axis=1)
        gaps = np.sqrt(np.maximum(norms[own][:, None] + norms - 2 * self.centres[own] @ self.centres.T, 0))
        slack = self.radius * min(1.0, 4 / np.sqrt(units.shape[1]))
        return own, squared - squared[np.arange(len(units)), own][:, None] <= 2 * slack * gaps + _ROUNDING

    def codes(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (rows, parts) of the vectors in their own lists, and how far each code is from its vector."""
        rest = (units - self.centres[own]).reshape(len(units), PARTS, -1)
        codes = np.stack([_nearest(rest[:, part], self.books[part]) for part in range(PARTS)], axis=1)
        coded = self.books[np.arange(PARTS), codes]
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=(1, 2)))

    def distances(self, units: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Distances of unit vectors to codes in list `own`, from one table of squared distances per vector and part."""
        rest = (units - self.centres[own]).reshape(len(units), PARTS, 1, -1)
        tables = ((rest - self.books[None]) ** 2).sum(axis=3).astype(np.float32)
        total = np.zeros((len(units), len(codes)), dtype=np.float32)
        for part in range(PARTS):
            total += tables[:, part, codes[:, part]]
        return np.sqrt(total)


def _file(index: VectorIndex, width: int):
    """Adds to each embedding its list, its code, the code's error and the lists to look it up in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2048):
                rows = batch.slice(first, 2048)
                units = unit_rows(as_matrix(rows.column("embedding"), width))
                own, within = index.lists_within_reach(units)
                codes, errors = index.codes(units, own)
                edges = np.append(0, within.sum(axis=1).cumsum()).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.nonzero(within)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(own.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors), lists],
                    names=[*rows.schema.names, "own", "code", "error", "lists"])
    return run


def _join_groups(group: np.ndarray, members: np.ndarray) -> None:
    """Gives all groups that `members` belong to the lowest of their numbers."""
    found = np.unique(group[members])
    if len(found) > 1:
        group[np.isin(group, found)] = found[0]


def _compare(index: VectorIndex, width: int):
    """Links between the lookups and the filed rows of one block of a list: node, links, near (a node that it is connected with)."""
    def run(table: pa.Table) -> pa.Table:
        units = unit_rows(as_matrix(table.column("embedding"), width))
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        filed, asked = (np.flatnonzero(table.column(name).to_numpy()) for name in ("filed", "asked"))
        links, group = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        if len(filed):
            codes = np.stack([np.frombuffer(c, dtype=np.uint8) for c in table.column("code").take(pa.array(filed)).to_pylist()])
            reach = (table.column("error").to_numpy()[filed] + index.radius + _ROUNDING).astype(np.float32)
            own = table.column("list")[0].as_py()
            for first in range(0, len(asked), CHUNK_ROWS):
                rows = asked[first : first + CHUNK_ROWS]
                near = index.distances(units[rows], own, codes) <= reach
                near &= nodes[rows][:, None] != nodes[filed][None]
                rows, others = rows[near.any(axis=1)], near.any(axis=0)
                linked = near[near.any(axis=1)][:, others] & (units[rows] @ units[filed[others]].T >= index.similarity)
                links[rows] += linked @ copies[filed[others]]
                for row, found in zip(rows, linked):
                    if found.any():
                        _join_groups(group, np.append(filed[others][found], row))
        kept = np.flatnonzero((links > 0) | (group != np.arange(len(nodes))))
        return pa.table({"node": nodes[kept], "links": links[kept], "near": nodes[group[kept]]})
    return run


def _in_blocks(filed: DataFrame, work: Workspace) -> DataFrame:
    """One row per embedding and block of a list that it takes part in, as filed row, as lookup or as both."""
    lookups = filed.select("*", F.explode("lists").alias("list")).drop("lists")
    home = F.col("list") == F.col("own")
    sizes = work.store(lookups.groupBy("label", "list").agg(
        F.ceil(F.greatest(F.count_if(home), F.lit(1)) / BLOCK_ROWS).cast("int").alias("filed_blocks"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asked_blocks")), "sizes")
    placed = lookups.join(sizes, ["label", "list"]).withColumns({
        "home": home, "i": F.pmod(F.xxhash64("node"), "filed_blocks").cast("int"), "j": F.pmod(F.hash("node"), "asked_blocks").cast("int")})
    blocks = F.expr("""array_distinct(concat(
        transform(sequence(0, filed_blocks - 1), b -> struct(b AS i, j AS j)),
        if(home, transform(sequence(0, asked_blocks - 1), b -> struct(i AS i, b AS j)), array())))""")
    return placed.withColumn("block", F.explode(blocks)).select(
        "label", "list", F.col("block.i").alias("filed_block"), F.col("block.j").alias("asked_block"), "node", "copies", "embedding",
        (F.col("home") & (F.col("block.i") == F.col("i"))).alias("filed"), (F.col("block.j") == F.col("j")).alias("asked"),
        F.when(home, F.col("code")).alias("code"), F.when(home, F.col("error")).alias("error"))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding, label).

    Two rows are linked when their labels are equal and the cosine of their
    embeddings reaches `similarity`. `n_links` counts the other rows linked with a
    row, `component_id` is the smallest vec_id that links lead to, and `kept` marks
    the rows that carry it. A row without a label, or whose embedding is null, zero
    or holds a null or a number that is not finite, is linked with nothing. Shorter
    embeddings count as filled up with zeros. Repeated rows are linked copies;
    other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "vector-copies")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = rows.where(F.col("label").isNotNull() & is_sound(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    different = usable.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    nodes = work.store(different.withColumn("node", F.monotonically_increasing_id()), "vectors")
    width = -(-greatest_length(nodes) // PARTS) * PARTS
    if width == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = nodes.orderBy(F.xxhash64("embedding"), "embedding").limit(sample_rows).select("embedding").toArrow()
    lists = max(1, round(nodes.count() ** 0.5 / 4))
    index = VectorIndex.fitted(unit_rows(as_matrix(sample.column("embedding"), width)), lists, similarity)

    described = nodes.select("label", "node", "copies", "embedding")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in described.schema)
    filed = work.store(described.mapInArrow(_file(index, width), f"{fields}, own int, code binary, error double, lists array<int>"), "index")
    pairs = _in_blocks(filed, work).groupBy("label", "list", "filed_block", "asked_block").applyInArrow(_compare(index, width), "node long, links long, near long")
    found = work.store(pairs, "links")

    groups = component_labels(work, found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    members = work.store(nodes.select("node", "lowest").join(groups, "node"), "members")
    lowest = members.groupBy(F.col("label").alias("group")).agg(F.min("lowest").alias("component_id"))
    component = members.join(lowest, F.col("label") == F.col("group")).select("node", "component_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    described = (nodes.join(links, "node", "left").join(component, "node", "left")
                 .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "lowest").alias("component")))
    linked = work.store(described.where("links > 0"), "linked")
    joined = rows.join(linked, ["label", "embedding"], "left")
    component_id = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component_id).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among the whole embedding table."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"]))
