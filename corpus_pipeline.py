"""A document table turned into training sequences, stage by stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # folder with documents, labels and benchmark as <name>.parquet

Each stage takes what the one before kept. The filters return whole documents;
the last stage returns one row per piece of a packed sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.decontamination import contamination
from shelfwise.llm.neardup import near_duplicates
from shelfwise.llm.packing import default_tokenizer, pack_documents
from shelfwise.llm.quality import without_low_quality
from shelfwise.llm.repetition import without_repetitive
from shelfwise.llm.storage import Workspace
from shelfwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return without_low_quality(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))


def keep_varied_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not mostly repeat themselves."""
    return without_repetitive(docs)


def _numbered(docs: DataFrame, work: Workspace) -> DataFrame:
    """`docs` stored with a number for each row, in the order of doc_id, so that rows stay apart where ids repeat or are missing."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    return work.store(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _by_row(numbered: DataFrame) -> DataFrame:
    """The texts under their row numbers."""
    return numbered.select(F.col("_row").alias("doc_id"), "text")


def _without(numbered: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Rows of `numbered` whose number is not a doc_id of `unwanted`, without the number."""
    return numbered.join(unwanted.select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    work = Workspace(spark, "copies")
    numbered = _numbered(docs, work)
    copies = near_duplicates(_by_row(numbered)).where("NOT kept").select("doc_id")
    return _without(numbered, work.store(copies, "rows"))


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    work = Workspace(spark, "leaks")
    numbered = _numbered(docs, work)
    leaks = contamination(_by_row(numbered), read_table(spark, sf_dir, "benchmark", ["item_id", "text"]), proximity=False).where("contaminated").select("doc_id")
    return _without(numbered, work.store(leaks, "rows"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the documents that are left."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_varied_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_unseen_by_benchmarks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table, each one's result stored before the next reads it."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
