"""More lines are dealt to more partitions, so that what one task holds does not grow with the tables."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import advertising as ad
from shelfwise.operators import frames
from shelfwise.operators import keywords as kw
from shelfwise.plans import advertising, ingest
from shelfwise.plans.advertising import SNAPSHOTS
from shelfwise.plans.ingest import ingest_term_snapshots
from shelfwise.sources import table_path
from shelfwise.streaming import term_deltas
from shelfwise.streaming.rules import negative_keyword_notes_stream
from shelfwise.streaming.term_deltas import search_term_delta_stream

FILES = {"a.txt": dt.date(2026, 6, 1), "b.txt": dt.date(2026, 6, 2)}


def snapshots(spark, terms: int = 300):
    """Made-up snapshot lines: two files that hold the same terms, with more impressions in the second."""
    rows = [(name, "c", "g", "k", "EXACT", f"term {i}", FILES["a.txt"], day, n * (100 if i == 0 else 1), 1, 1, 0, 0, 0, 0)
            for n, (name, day) in enumerate(FILES.items(), start=1) for i in range(terms)]
    raw = spark.createDataFrame(rows, ["file_name", *ad.SLICE_KEYS, "last_day", *ad.COUNTERS])
    return raw.select("file_name", *ad.SLICE_KEYS, "last_day", *[ad.typed_counter(raw[c], c) for c in ad.COUNTERS])


def test_slices_follow_the_lines(spark, monkeypatch):
    monkeypatch.setattr(frames, "PARTITION_ROWS", 20)
    deltas = ad.snapshot_deltas(spark, snapshots(spark))
    assert deltas.rdd.getNumPartitions() == 30
    assert deltas.count() == 300


def test_partitions_have_a_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "PARTITION_ROWS", 1)
    assert frames.deal_out(spark.range(5), 1_000_000, "id").rdd.getNumPartitions() == frames.MOST_PARTITIONS
    assert frames.deal_out(spark.range(5), 0, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("report", [
    advertising.search_term_history,
    advertising.heavy_hitter_terms,
    advertising.keyword_bid_plan,
    search_term_delta_stream,
    ingest_term_snapshots,
    negative_keyword_notes_stream,
])
def test_reports_deal_out_all_lines(spark, tmp_path, monkeypatch, report):
    dealt = []

    def deal_out(df, rows, *keys):
        dealt.append(rows)
        return frames.deal_out(df, rows, *keys)

    for module in (ad, ingest, term_deltas):
        monkeypatch.setattr(module, "deal_out", deal_out)
    root = str(tmp_path)
    snapshots(spark).write.parquet(table_path(root, SNAPSHOTS))
    spark.createDataFrame([("Ann", "c")], "recipient string, campaign string").write.parquet(table_path(root, advertising.ASSIGNMENTS))
    spark.createDataFrame([], "edit_seq bigint, ts timestamp, recipient string, sheet string, row_no bigint, col_no bigint, value string").write.parquet(table_path(root, "sheet_edits"))
    assert report(spark, root).count() > 0
    assert dealt[0] == 600


def test_weekly_rows_are_not_copied_to_every_task(spark, tmp_path):
    path = str(tmp_path / "weekly")
    spark.createDataFrame([("Ann", "c", "g", "k", "EXACT", f"green cup {i}") for i in range(20)], kw.WEEKLY_KEYS).write.parquet(path)
    rules = spark.createDataFrame([("Ann", "c", "g", "green cup 1", n, "Negative", n == 1) for n in (1, 2)], [*kw.GROUP_KEYS, "rule_text", "edit_seq", "note", "exact"])
    weekly = spark.read.parquet(path)
    joins = lambda found: re.findall(r"(\w+Join) \[", found._jdf.queryExecution().executedPlan().toString())
    exact, phrase = kw.exact_matches(weekly, rules), kw.phrase_matches(weekly, rules)
    assert joins(exact) == ["SortMergeJoin"]
    # Only the rules' own texts may be copied, where they are joined to the terms found to hold them.
    assert joins(phrase).count("BroadcastHashJoin") <= 1
    assert exact.count() == 1
    assert phrase.count() == 11


def test_lines_are_dealt_out_before_repeats_are_counted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "PARTITION_ROWS", 20)
    lines = snapshots(spark)
    one = lambda n: lines.where(f"file_name = 'a.txt' AND search_term = 'term {n}'")
    nameless = one(3).withColumn("campaign", F.lit(None).cast("string"))
    more = [one(1), one(2).withColumn("clicks", F.lit(None).cast("bigint")), nameless, nameless]
    reduce(type(lines).unionAll, [lines, *more]).write.parquet(table_path(str(tmp_path), SNAPSHOTS))
    found = advertising.snapshot_key_problems(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex("REPARTITION_BY_NUM") < plan.rindex("FileScan")
    assert re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan) == ["31"]
    assert sorted((r.search_term, r.campaign, r.lines, r.distinct_lines, r.conflicting) for r in found.collect()) == [
        ("term 1", "c", 2, 1, False), ("term 2", "c", 2, 2, True), ("term 3", None, 2, 1, False)]
