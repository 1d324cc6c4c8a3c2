"""The rule log and the noted weekly tables, kept current as sheet edits stream in.

Edits may arrive in any order: a late one counts at its place in edit order and
can change rules written before. So the edits themselves are kept, dealt into
parts by recipient, and each batch replays the parts it touches and replaces
their rules. A replayed batch writes the same edits and rules again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import keywords as kw
from shelfwise.plans.advertising import rep_weekly_extract
from shelfwise.session import work_path
from shelfwise.sinks.publish import publish_by_recipient
from shelfwise.sinks.versions import VersionedTable
from shelfwise.sources import stream_table
from shelfwise.streaming.runner import path_exists, run_available, write_partitions

RULE_SCHEMA = (
    "edit_seq bigint, recipient string, row_no bigint, rule_date date, campaign string, ad_group string, "
    "rule_text string, rule_type string, note string, exact boolean"
)
NOTE_SCHEMA = (
    "recipient string, campaign string, ad_group string, keyword string, match_type string, search_term string, "
    "note string, rule_seq bigint"
)
# Groups of recipients whose edits are stored and replayed together.
PARTS = 16


def _in_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.pmod(F.xxhash64("recipient"), F.lit(PARTS)).cast("int")).hint("rebalance", F.col("part"))


def _read_rules(spark: SparkSession, base: str) -> DataFrame:
    if not path_exists(spark, f"{base}/rules"):
        return spark.createDataFrame([], f"{RULE_SCHEMA}, part int")
    return spark.read.schema(f"{RULE_SCHEMA}, part int").parquet(f"{base}/rules")


def _take_in(batch: DataFrame, batch_id: int, base: str) -> DataFrame:
    """Stores a batch's edits, replays the parts they belong to, and returns the rules of those parts."""
    spark = batch.sparkSession
    edits = _in_parts(kw.rule_edits(batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    write_partitions(edits, f"{base}/edits", ["part", "batch_id"])
    stored = spark.read.schema(edits.schema).parquet(f"{base}/edits")
    touched = [r.part for r in stored.where(F.col("batch_id") == batch_id).select("part").distinct().collect()]
    rules = kw.rule_log(stored.where(F.col("part").isin(touched)))
    write_partitions(_in_parts(rules), f"{base}/rules", ["part"])
    return _read_rules(spark, base).where(F.col("part").isin(touched)).select(*kw.RULE_COLUMNS)


def rule_log_stream(spark: SparkSession, root: str, target: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams sheet edits, in any order, into a rule table; returns the rules found so far."""
    base = target or work_path(spark, "rule_log_stream")

    def step(batch: DataFrame, batch_id: int) -> None:
        _take_in(batch, batch_id, base)

    run_available(stream_table(spark, root, "sheet_edits", max_files_per_trigger), step, f"{base}/_checkpoint")
    return _read_rules(spark, base).select(*kw.RULE_COLUMNS)


def negative_keyword_notes_stream(spark: SparkSession, root: str, target: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams sheet edits and updates each recipient's noted weekly table as rules arrive.

    The weekly extract is computed once and kept as a table; it and the first
    publication, without any rule, count as done only once they are committed.
    Per batch, only the recipients who made edits are matched and published again.
    """
    base = target or work_path(spark, "notes_stream")
    published = f"{base}/published"
    start = VersionedTable(spark, f"{base}/start")
    if start.latest() is None:
        start.commit({"weekly": rep_weekly_extract(spark, root).select(*kw.WEEKLY_KEYS)}, {"step": "weekly extract"}, version=1)
    weekly = start.read("weekly", 1)
    if start.latest() == 1:
        publish_by_recipient(kw.notes(weekly, spark.createDataFrame([], RULE_SCHEMA)), published)
        start.commit({}, {"step": "first publication"}, version=2)

    def step(batch: DataFrame, batch_id: int) -> None:
        rules = _take_in(batch, batch_id, base)
        editors = kw.rule_edits(batch).select("recipient").distinct()
        publish_by_recipient(kw.notes(weekly.join(editors, "recipient", "left_semi"), rules), published)

    run_available(stream_table(spark, root, "sheet_edits", max_files_per_trigger), step, f"{base}/_checkpoint")
    return spark.read.schema(NOTE_SCHEMA).parquet(published).select(*kw.WEEKLY_KEYS, "note", "rule_seq")
