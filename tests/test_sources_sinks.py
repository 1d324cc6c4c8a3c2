"""Raw report files and published outputs: exact round trips on small awkward files."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from decimal import Decimal as D

from shelfwise.schemas import (
    FEE_HEADERS,
    ORDER_HEADERS,
    SEARCH_TERM_HEADERS,
    SETTLEMENT_HEADERS,
    SKU_SPEND_HEADERS,
    STORAGE_HEADERS,
    UTF_8,
)
from shelfwise.sinks import VersionedTable, export_csv, publish_by_recipient, update_column
from shelfwise.sources.reports import classify_reports, report_manifest, scan_preamble_csv, scan_report_tsv


def write_tsv(path, header, rows, encoding="ISO-8859-1"):
    with open(path, "w", encoding=encoding, newline="") as f:
        w = csv.writer(f, delimiter="\t", quotechar='"', lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def test_search_term_files_with_different_header_orders(spark, tmp_dir):
    names = list(SEARCH_TERM_HEADERS)
    first = ["Portfolio"] + names
    values = {
        "Campaign Name": "Camp", "Ad Group Name": "G", "Keyword": "*", "Match Type": "BROAD",
        "Customer Search Term": 'crème "brûlée" mug', "First Day of Impression": "9/5/2017",
        "Last Day of Impression": "9/15/2017", "Impressions": "1,204", "Clicks": "3", "Total Spend": "$2.50",
        "Same SKU units Ordered within 1-week of click": "1", "Other SKU units Ordered within 1-week of click": "0",
        "Same SKU units Product Sales within 1-week of click": "19.99",
        "Other SKU units Product Sales within 1-week of click": "",
    }
    write_tsv(f"{tmp_dir}/search-term-report-2017-09-16-1.txt", first, [["p"] + [values[h] for h in names]])
    second = list(reversed(names)) + ["Currency"]
    write_tsv(f"{tmp_dir}/search-term-report-2017-09-17-2.txt", second, [[values[h] for h in reversed(names)] + ["USD"]])
    manifest = report_manifest(spark, tmp_dir, r"search-term-report-\d{4}-\d{2}-\d{2}-\d+\.txt")
    df = scan_report_tsv(spark, [r.path for r in manifest.collect()], SEARCH_TERM_HEADERS)
    got = sorted(df.collect(), key=lambda r: r.file_name)
    assert [r.file_name for r in got] == ["search-term-report-2017-09-16-1.txt", "search-term-report-2017-09-17-2.txt"]
    for r in got:
        assert r.search_term == 'crème "brûlée" mug'
        assert (r.first_day, r.last_day) == (dt.date(2017, 9, 5), dt.date(2017, 9, 15))
        assert (r.impressions, r.ads_cost, r.same_sales, r.other_sales) == (1204, D("2.50"), D("19.99"), None)


def test_missing_column_is_rejected(spark, tmp_dir):
    write_tsv(f"{tmp_dir}/1.txt", ["asin", "sku"], [["A", "s"]])
    try:
        scan_report_tsv(spark, [f"{tmp_dir}/1.txt"], FEE_HEADERS)
    except ValueError as e:
        assert "lacks the columns" in str(e)
    else:
        raise AssertionError("a file without the fee columns was accepted")


def test_classify_numbered_reports(spark, tmp_dir):
    write_tsv(f"{tmp_dir}/99.txt", ["sku", "asin", "sales-price", "estimated-referral-fee-per-unit", "expected-fulfillment-fee-per-unit"], [["s", "A", "1", "2", "3"]])
    write_tsv(f"{tmp_dir}/100.txt", ["asin", "fulfillment-center", "month-of-charge", "estimated-monthly-storage-fee"], [["A", "X", "2017-08", "1.5"]])
    write_tsv(f"{tmp_dir}/7.txt.bak", ["asin"], [["A"]])
    paths = [r.path for r in report_manifest(spark, tmp_dir, r"\d+\.txt").collect()]
    got = {r.file_name: r.kind for r in classify_reports(spark, paths).collect()}
    assert got == {"99.txt": "fee_preview", "100.txt": "storage"}
    storage = scan_report_tsv(spark, [f"{tmp_dir}/100.txt"], STORAGE_HEADERS).first()
    assert (storage.month_of_charge, storage.estimated_monthly_storage_fee) == ("2017-08", D("1.5000"))


def test_preamble_csv_keeps_text_and_finds_header(spark, tmp_dir):
    # Made-up transaction file: seven preamble lines, then the header, then rows.
    lines = [f'"Preamble line {i}, with a comma"' for i in range(7)]
    header = ",".join(f'"{h}"' for h in SETTLEMENT_HEADERS)
    row = '"Sep 5, 2017 1:02:03 AM PDT","1","Order","o1","A","Mug, ""large""","2","amazon.com","Amazon","1,234.50","-1.00","-2.00","0","1,231.50"'
    path = f"{tmp_dir}/2017Sep5-2017Sep15CustomTransaction.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines + [header, row]) + "\n")
    df = scan_preamble_csv(spark, [path], SETTLEMENT_HEADERS)
    orders = [r for r in df.collect() if r.type == "Order"]
    assert len(orders) == 1
    r = orders[0]
    assert (r.batch, r.description, r.product_sales, r.total) == (os.path.basename(path), 'Mug, "large"', "1,234.50", "1,231.50")
    assert {x.type for x in df.collect()} == {None, "type", "Order"}


def test_export_csv_writes_whole_numbers(spark, tmp_dir):
    df = spark.createDataFrame([("X", 3.0, 1), ("Y", 0.0, 4)], "asin string, `2017-09-01` double, `2017-09-03` bigint")
    export_csv(df, f"{tmp_dir}/sales", key="asin", single_file=True)
    [path] = glob.glob(f"{tmp_dir}/sales/part-*.csv")
    assert open(path).read().splitlines() == ["asin,2017-09-01,2017-09-03", "X,3,1", "Y,0,4"]


def test_publish_by_recipient_spares_absent_recipients(spark, tmp_dir):
    target = f"{tmp_dir}/out"
    publish_by_recipient(spark.createDataFrame([("a", 1), ("b", 2)], "recipient string, v int"), target)
    publish_by_recipient(spark.createDataFrame([("a", 3)], "recipient string, v int"), target)
    got = sorted((r.recipient, r.v) for r in spark.read.parquet(target).collect())
    assert got == [("a", 3), ("b", 2)]


def test_update_column_by_key(spark):
    table = spark.createDataFrame([(1, "x", None), (2, "y", None)], "row_no bigint, order_id string, purchase_day date")
    changes = spark.createDataFrame([(2, dt.date(2017, 9, 1))], "row_no bigint, purchase_day date")
    got = sorted(tuple(r) for r in update_column(table, changes, "row_no", "purchase_day").collect())
    assert got == [(1, "x", None), (2, "y", dt.date(2017, 9, 1))]


def test_versioned_table_commits_and_reads_back(spark, tmp_dir):
    store = VersionedTable(spark, f"{tmp_dir}/ledger")
    assert store.latest() is None
    store.commit({"totals": spark.createDataFrame([("A", 1)], "k string, v int")}, {"loaded_through": "2017-09-01"})
    store.commit({"totals": spark.createDataFrame([("A", 2)], "k string, v int")}, {"loaded_through": "2017-09-02"})
    # An unfinished version (no metadata yet) is not visible.
    spark.createDataFrame([("A", 9)], "k string, v int").write.parquet(f"{tmp_dir}/ledger/v=000003/totals")
    assert store.versions() == [1, 2]
    assert store.meta() == {"loaded_through": "2017-09-02"}
    assert store.read("totals").first().v == 2


def test_order_and_ad_spend_reports_by_header_name(spark, tmp_dir):
    header = ["ship-state", "asin", "amazon-order-id", "quantity", "sales-channel", "purchase-date", "order-status", "sku", "item-price"]
    write_tsv(f"{tmp_dir}/orders.txt", header, [["WA", "X", "o1", "2", "Amazon.com", "2017-09-01T23:30:00-07:00", "", "s", "1,019.98"]], UTF_8)
    r = scan_report_tsv(spark, [f"{tmp_dir}/orders.txt"], ORDER_HEADERS, encoding=UTF_8).first()
    # An empty cell is the only text read as null.
    assert (r.order_id, r.asin, r.quantity, r.item_price, r.order_status) == ("o1", "X", 2, D("1019.98"), None)
    write_tsv(f"{tmp_dir}/sp-sku-performance-report-2017-09-08-1.txt", ["Campaign Name", "SKU", "Total Spend"], [["C", "s", "3.10"]])
    r = scan_report_tsv(spark, [f"{tmp_dir}/sp-sku-performance-report-2017-09-08-1.txt"], SKU_SPEND_HEADERS).first()
    assert (r.advertised_sku, r.total_spend) == ("s", D("3.10"))
