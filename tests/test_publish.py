"""Publishing jobs write what their readers expect, as whole versions."""

from __future__ import annotations

import glob
import re

from compare import normalized
from shelfwise.plans import advertising, inventory, orders, publish
from shelfwise.sinks import VersionedTable


def test_search_term_report_version_keeps_the_file_choice(spark, sf001, tmp_dir):
    store = VersionedTable(spark, f"{tmp_dir}/report")
    version = publish.publish_search_term_report(spark, sf001, store.path)
    meta = store.meta(version)
    assert len(meta["files"]) == 7 and meta["files"] == sorted(meta["files"], reverse=True)
    weekly = store.read("weekly", version)
    assert normalized(tuple(r) for r in weekly.collect()) == normalized(tuple(r) for r in advertising.search_term_weekly(spark, sf001).collect())
    assert store.read("files", version).count() == 7


def test_rep_extracts_one_output_per_recipient(spark, sf001, tmp_dir):
    publish.publish_rep_extracts(spark, sf001, tmp_dir)
    weekly = spark.read.parquet(f"{tmp_dir}/weekly")
    want = advertising.rep_weekly_extract(spark, sf001)
    assert weekly.count() == want.count()
    assert {r.recipient for r in weekly.select("recipient").distinct().collect()} == {r.recipient for r in want.select("recipient").distinct().collect()}


def test_sales_matrix_export(spark, sf001, tmp_dir):
    publish.export_sales_matrix(spark, sf001, f"{tmp_dir}/matrix")
    parts = glob.glob(f"{tmp_dir}/matrix/part-*.csv")
    header = open(parts[0]).readline().strip().split(",")
    assert header == orders.sales_matrix(spark, sf001).columns
    back = spark.read.option("header", "true").csv(f"{tmp_dir}/matrix")
    assert back.count() == orders.sales_matrix(spark, sf001).count()


def test_purchase_days_written_back_by_row(spark, sf001, tmp_dir):
    store = VersionedTable(spark, f"{tmp_dir}/promos")
    version = publish.write_back_purchase_days(spark, sf001, store.path)
    written = {r.row_no: r.purchase_day for r in store.read("promotions", version).collect()}
    matched = {}
    for r in orders.promotion_reconciliation(spark, sf001).collect():
        if r.purchase_day is not None:
            matched[r.row_no] = max(matched.get(r.row_no, r.purchase_day), r.purchase_day)
    assert {k: v for k, v in written.items() if v is not None} == matched


def test_inventory_update_commits_stock_and_queue_together(spark, sf001, tmp_dir):
    store = VersionedTable(spark, f"{tmp_dir}/inventory")
    version = inventory.commit_inventory_update(spark, sf001, store.path)
    assert {r.status for r in store.read("queue", version).collect()} == {"Update"}
    assert store.read("stock", version).count() == inventory.stock_after_shipments(spark, sf001).count()


def test_reports_prune_the_partitioned_clean_table(spark, sf001, tmp_dir):
    from shelfwise.plans import ingest

    clean = ingest.ingest_term_snapshots(spark, sf001, f"{tmp_dir}/load")
    clean.write.partitionBy("file_name").parquet(f"{tmp_dir}/lake/term_snapshots.parquet")
    clean.write.parquet(f"{tmp_dir}/flat/term_snapshots.parquet")
    weekly = advertising.search_term_weekly(spark, f"{tmp_dir}/lake")
    assert normalized(tuple(r) for r in weekly.collect()) == normalized(
        tuple(r) for r in advertising.search_term_weekly(spark, f"{tmp_dir}/flat").collect())
    plan = weekly._jdf.queryExecution().executedPlan().toString()
    # The week's seven file names prune the scan to their partitions.
    assert re.search(r"PartitionFilters: \[[^\]]*file_name#\d+ IN \(", plan)


def test_refresh_run_commits_fees_with_their_date(spark, sf001, tmp_dir):
    import datetime as dt

    from shelfwise.operators.incremental import FeeLedger
    from shelfwise.operators.ledgers import fee_view
    from shelfwise.plans import ledgers

    run = {r.feed: r for r in ledgers.ledger_refresh_run(spark, sf001, ledger_path=f"{tmp_dir}/ledgers").collect()}
    fees = FeeLedger(spark, f"{tmp_dir}/ledgers/fees")
    assert fees.mark() == dt.date(2026, 7, 28) == run["fee"].loaded_through
    assert fees.store.meta()["files"] == [run["fee"].admitted_file]
    want = ledgers.fee_refresh(spark, sf001, run["fee"].admitted_file)
    catalog = spark.read.parquet(f"{sf001}/inventory_sheet.parquet")
    assert normalized(tuple(r) for r in fee_view(catalog, fees.fees()).collect()) == normalized(tuple(r) for r in want.collect())
    again = {r.feed: r for r in ledgers.ledger_refresh_run(spark, sf001, ledger_path=f"{tmp_dir}/ledgers").collect()}
    assert again["fee"].admitted_file is None


def test_weekly_ignores_shuffle_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = normalized(tuple(r) for r in advertising.search_term_weekly(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    many = normalized(tuple(r) for r in advertising.search_term_weekly(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many
