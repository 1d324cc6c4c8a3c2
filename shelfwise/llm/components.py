"""Connected components of an edge table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node near it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b")))


def component_labels(work: Workspace, edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge (columns a, b): node, label.

    Alternates the two star steps until every component is a star around its
    smallest node. Neighbours are only ever reduced to a minimum, which Spark
    combines before the shuffle, so a hub's neighbours are never gathered.
    """
    stars = work.store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = work.store(_small_star(_large_star(stars).distinct()).distinct(), "edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
