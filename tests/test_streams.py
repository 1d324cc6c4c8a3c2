"""Streams over files landing in several runs equal the batch reports, and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import normalized
from shelfwise.operators import advertising as ad
from shelfwise.plans import advertising, keywords, ledgers, orders
from shelfwise.streaming import daily_units, ledgers as ledger_streams, rules, term_deltas

STATIC = ["inventory_sheet", "rep_campaigns", "term_snapshots", "sheet_edits", "order_report", "settlement_rows", "storage_fees"]


def rows(df):
    return normalized(tuple(r) for r in df.collect())


class Landing:
    """A table folder where a streamed table arrives as several files; other tables are copied whole."""

    def __init__(self, source: str, folder: str, streamed: str, parts: list):
        self.folder, self.streamed, self.parts = folder, streamed, parts
        for name in STATIC:
            if name != streamed and os.path.exists(f"{source}/{name}.parquet"):
                pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{folder}/{name}.parquet")
        os.makedirs(f"{folder}/{streamed}.parquet")

    def land(self, indexes):
        for i in indexes:
            pq.write_table(self.parts[i], f"{self.folder}/{self.streamed}.parquet/part-{i:03d}.parquet")


def split_by(table, column):
    values = sorted(set(table.column(column).to_pylist()), key=lambda v: (v is None, v))
    return [table.filter(pc.equal(table.column(column), v)) for v in values]


def split_rows(table, n):
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


@pytest.mark.parametrize("merged_every", [2, 32])
def test_daily_units_stream_restarts_and_replays(spark, sf0001, tmp_dir, monkeypatch, merged_every):
    monkeypatch.setattr(daily_units, "MERGED_EVERY", merged_every)
    landing = Landing(sf0001, tmp_dir, "order_report", split_rows(pq.read_table(f"{sf0001}/order_report.parquet"), 4))
    target = f"{tmp_dir}/out"
    landing.land([0, 1])
    daily_units.daily_units_stream(spark, tmp_dir, target, max_files_per_trigger=1)
    landing.land([2, 3])
    got = daily_units.daily_units_stream(spark, tmp_dir, target, max_files_per_trigger=1)
    want = orders.daily_units(spark, sf0001)
    assert rows(got) == rows(want)
    again = daily_units.daily_units_stream(spark, tmp_dir, target, max_files_per_trigger=1)
    assert rows(again) == rows(want)
    # A batch that is written again, as after a crash, changes nothing.
    last = spark.read.parquet(f"{target}/changes").where("batch_id = 3").drop("batch_id").checkpoint()
    daily_units.upsert(last, 3, target)
    assert rows(daily_units.current_units(spark, target, 4 if merged_every == 2 else None)) == rows(want)


def edit_parts(source):
    """Edits dealt over three files so that later edits lie in files that arrive first."""
    edits = pq.read_table(f"{source}/sheet_edits.parquet").sort_by([("edit_seq", "descending")])
    third = pc.cast(pc.divide(edits.column("edit_seq"), 50), pa.int64()).to_pylist()
    return [edits.filter(pa.array([t % 3 == i for t in third])) for i in range(3)]


def test_rule_log_stream_takes_edits_in_any_order(spark, sf001, tmp_dir):
    landing = Landing(sf001, tmp_dir, "sheet_edits", edit_parts(sf001))
    target = f"{tmp_dir}/out"
    landing.land([2])
    rules.rule_log_stream(spark, tmp_dir, target, max_files_per_trigger=1)
    landing.land([1, 0])
    got = rules.rule_log_stream(spark, tmp_dir, target, max_files_per_trigger=1)
    assert rows(got) == rows(keywords.rule_log(spark, sf001))
    assert rows(rules.rule_log_stream(spark, tmp_dir, target)) == rows(got)


def test_notes_stream_takes_edits_in_any_order_and_mends_a_broken_start(spark, sf001, tmp_dir):
    landing = Landing(sf001, tmp_dir, "sheet_edits", edit_parts(sf001))
    os.makedirs(f"{tmp_dir}/out/start/v=000001/weekly")  # a first write that never ended
    landing.land([2])
    rules.negative_keyword_notes_stream(spark, tmp_dir, f"{tmp_dir}/out")
    landing.land([1, 0])
    got = rules.negative_keyword_notes_stream(spark, tmp_dir, f"{tmp_dir}/out", max_files_per_trigger=1)
    assert rows(got) == rows(keywords.negative_keyword_notes(spark, sf001))


def test_delta_stream_pairs_out_of_order_files(spark, sf001, tmp_dir):
    table = pq.read_table(f"{sf001}/term_snapshots.parquet")
    parts = split_by(table, "file_name")[-8:]
    subset = f"{tmp_dir}/subset"
    os.makedirs(subset)
    pq.write_table(pa.concat_tables(parts), f"{subset}/term_snapshots.parquet")
    landing = Landing(subset, tmp_dir, "term_snapshots", parts)
    target = f"{tmp_dir}/out"
    landing.land([0, 2, 4, 7])
    term_deltas.search_term_delta_stream(spark, tmp_dir, target, max_files_per_trigger=2)
    landing.land([5, 1, 6, 3])
    got = term_deltas.search_term_delta_stream(spark, tmp_dir, target, max_files_per_trigger=1)
    assert rows(got) == rows(advertising.snapshot_deltas(spark, subset))


def test_delta_stream_counts_only_stored_neighbours(spark, tmp_dir, monkeypatch):
    """Made-up snapshots with a repeated line and a null counter; landed slices are not read again to count them."""
    day = dt.date(2026, 6, 1)

    def land(n):
        lines = [(f"{n}.txt", *[term] * 5, day, day + dt.timedelta(n), impressions, 1, 1, 1, 1, 1, 1) for term, impressions in (("a", n), ("a", n), ("b", n), ("c", None))]
        raw = spark.createDataFrame(lines, ["file_name", *ad.SLICE_KEYS, "last_day", *ad.COUNTERS])
        raw.select("file_name", *ad.SLICE_KEYS, "last_day", *[ad.typed_counter(raw[c], c) for c in ad.COUNTERS]).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/term_snapshots.parquet")

    counted, frame = [], type(spark.range(0))
    monkeypatch.setattr(frame, "count", lambda self, f=frame.count: counted.append(f(self)) or counted[-1])
    run = lambda: sorted((r.newer_file, r.search_term, r.impressions) for r in term_deltas.search_term_delta_stream(spark, tmp_dir, f"{tmp_dir}/out").collect())
    land(1)
    land(2)
    assert run() == [("2.txt", "a", 1), ("2.txt", "b", 1)]
    assert counted == []
    land(3)
    assert run() == [(f"{n}.txt", term, 1) for n in (2, 3) for term in "ab"]
    assert counted == [3]


@pytest.mark.parametrize("feed", ["transaction", "storage"])
def test_ledger_streams_hold_files_until_the_gap_closes(spark, sf001, tmp_dir, feed):
    table, key = ("settlement_rows", "batch") if feed == "transaction" else ("storage_fees", "file_name")
    parts = split_by(pq.read_table(f"{sf001}/{table}.parquet"), key)
    landing = Landing(sf001, tmp_dir, table, parts)
    target = f"{tmp_dir}/out"
    run = ledger_streams.transaction_ledger_stream if feed == "transaction" else ledger_streams.storage_ledger_stream
    landing.land(range(len(parts) - 1, len(parts) // 2 - 1, -1))
    run(spark, tmp_dir, target)
    landing.land(range(len(parts) // 2 - 1, -1, -1))
    got = run(spark, tmp_dir, target)
    admitted = ledgers.ledger_catchup(spark, sf001).where(f"feed = '{feed}'").collect()
    files = [r.file for r in admitted]
    want = ledgers.transaction_ledger(spark, sf001, files) if feed == "transaction" else ledgers.storage_ledger(spark, sf001, files)
    assert rows(got) == rows(want)
    assert rows(run(spark, tmp_dir, target)) == rows(want)


def test_storage_ledger_folds_each_batch_when_asked(spark, sf001, tmp_dir):
    parts = split_by(pq.read_table(f"{sf001}/storage_fees.parquet"), "file_name")
    landing = Landing(sf001, tmp_dir, "storage_fees", parts)
    landing.land(range(len(parts)))
    got = ledger_streams.storage_ledger_stream(spark, tmp_dir, f"{tmp_dir}/out", max_files_per_trigger=1, fold_each_batch=True)
    admitted = [r.file for r in ledgers.ledger_catchup(spark, sf001).where("feed = 'storage'").collect()]
    assert rows(got) == rows(ledgers.storage_ledger(spark, sf001, admitted))
