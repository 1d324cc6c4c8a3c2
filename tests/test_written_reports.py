"""Reports that also write their tables return the plain report's rows and leave whole versions behind."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import normalized
from shelfwise.operators.incremental import StorageLedger, TransactionLedger
from shelfwise.plans import inventory, ledgers, orders, publish
from shelfwise.sinks import VersionedTable

WRITING = {
    "search_term_daily": publish.published_daily_terms,
    "search_term_weekly": publish.published_weekly_terms,
    "rep_daily_extract": publish.published_rep_daily,
    "rep_weekly_extract": publish.published_rep_weekly,
    "negative_keyword_notes": publish.published_notes,
    "promotion_reconciliation": publish.reconciled_promotions,
    "stock_after_shipments": inventory.committed_stock,
    "shipment_queue_update": inventory.committed_queue,
    "transaction_ledger": ledgers.loaded_transaction_ledger,
    "storage_ledger": ledgers.loaded_storage_ledger,
    "fee_refresh": ledgers.committed_fee_refresh,
}


def test_sales_matrix_is_exported_and_returned(spark, sf001, tmp_dir):
    got = publish.exported_sales_matrix(spark, sf001, f"{tmp_dir}/matrix")
    want = orders.sales_matrix(spark, sf001)
    assert got.columns == want.columns and normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))
    assert spark.read.option("header", "true").csv(f"{tmp_dir}/matrix").count() == got.count()


def test_loaded_ledgers_go_on_from_their_mark(spark, sf001, tmp_dir):
    ledgers.loaded_transaction_ledger(spark, sf001, f"{tmp_dir}/transactions")
    ledger = TransactionLedger(spark, f"{tmp_dir}/transactions")
    batches = [r for r in ledgers.settlement_batch_periods(spark, sf001).collect()]
    assert ledger.mark() == max(b.period_end for b in batches if b.period_end) and set(ledger.files()) == {b.batch for b in batches}
    ledgers.loaded_storage_ledger(spark, sf001, f"{tmp_dir}/storage")
    ledger = StorageLedger(spark, f"{tmp_dir}/storage")
    mixed = {r.file_name for r in ledgers.storage_file_months(spark, sf001).collect() if r.mixed or r.bad_rows}
    assert set(ledger.store.meta()["rejected"]) == mixed and mixed.isdisjoint(ledger.files()) and ledger.mark().day == 1


def test_fees_and_their_date_are_one_version(spark, sf001, tmp_dir):
    day = dt.date(2026, 7, 28)
    for _ in range(2):  # a repeated run of the day changes nothing
        ledgers.committed_fee_refresh(spark, sf001, f"{tmp_dir}/fees", day)
        store = VersionedTable(spark, f"{tmp_dir}/fees")
        assert store.versions() == [1] and store.meta()["loaded_through"] == str(day)


def test_reps_without_rows_keep_their_output(spark, sf001, tmp_dir):
    """A made-up output of a rep who has no campaigns."""
    spark.createDataFrame([("gone", "old")], "recipient string, campaign string").write.partitionBy("recipient").parquet(f"{tmp_dir}/reps")
    rows = publish.published_rep_weekly(spark, sf001, f"{tmp_dir}/reps")
    kept = spark.read.schema(rows.schema).parquet(f"{tmp_dir}/reps")
    assert rows.where("recipient = 'gone'").count() == 0 and kept.where("recipient = 'gone'").count() == 1 and kept.count() == rows.count() + 1
