"""Hand-worked results for rows that are easy to get wrong. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pyarrow.parquet as pq

from shelfwise.functions import parse_whole_number
from shelfwise.operators import ledgers as lg
from shelfwise.operators import orders as od
from shelfwise.plans import advertising, ledgers
from shelfwise.streaming import ledgers as ledger_streams

FEES = "file_name string, asin string, sales_price decimal(18,2), referral decimal(18,2), fulfillment decimal(18,2)"
STORAGE = "file_name string, asin string, month_of_charge string, average_quantity_on_hand double, estimated_monthly_storage_fee decimal(18,4)"
LINES = "asin string, purchase_date string, order_status string, sales_channel string, quantity bigint, item_price decimal(18,2)"


def test_whole_numbers_written_with_a_point(spark):
    df = spark.createDataFrame([("3.0",), ("1,200.00",), ("3.5",), ("x",)], "v string")
    assert [r[0] for r in df.select(parse_whole_number("v")).collect()] == [3, 1200, None, None]


def test_inserted_catalog_row_moves_no_fee(spark):
    fees = lg.merge_fees(None, spark.createDataFrame([("f", "A", D("10"), D("1"), D("2")), ("f", "B", D("20"), D("3"), D("4"))], FEES), dt.date(2026, 1, 1))
    fees = lg.merge_fees(fees, spark.createDataFrame([("g", "C", D("5"), None, None)], FEES), dt.date(2026, 1, 2))
    catalog = spark.createDataFrame([(1, "new", "N"), (2, "a", "A"), (3, "b", "B"), (4, "c", "C")], "row_no bigint, sid string, asin string")
    assert {r.asin: r.current_price for r in lg.fee_view(catalog, fees).collect()} == {"N": None, "A": D("10.00"), "B": D("20.00"), "C": D("5.00")}


def test_unreadable_purchase_date_keeps_the_product(spark):
    lines = [("A", "2026-06-01T00:00:00-07:00", "Shipped", "Amazon.com", 2, D("1")), ("A", "soon", "Shipped", "Amazon.com", 1, D("1")), ("B", "?", "Shipped", "Amazon.com", 1, D("1"))]
    daily = od.daily_units(spark.createDataFrame(lines, LINES))
    wide = od.pivot_daily_units(daily, od.observed_days(daily))
    assert sorted(tuple(r) for r in wide.collect()) == [("A", 2), ("B", 0)] and wide.columns == ["asin", "2026-06-01"]


def test_storage_fee_per_unit_prefers_files_of_one_month(spark, tmp_path):
    rows = [("1.txt", "A", "2026-04", 2.0, D("4")), ("1.txt", "B", "2026-04", 4.0, D("4")), ("2.txt", "A", "2026-04", 1.0, D("9")), ("2.txt", "A", "2026-05", 1.0, D("9"))]
    spark.createDataFrame(rows, STORAGE).write.parquet(str(tmp_path / "storage_fees.parquet"))
    got = {(r.asin, r.month.month): r.fee_per_unit for r in ledgers.storage_fee_per_unit(spark, str(tmp_path)).collect()}
    assert got == {("A", 4): 2.0, ("B", 4): 1.0, ("A", 5): 9.0}


def test_spend_without_sales_has_no_share(spark, tmp_path):
    spend = [("A", dt.date(2026, 6, 1), D("5")), ("B", dt.date(2026, 6, 1), D("5"))]
    spark.createDataFrame(spend, "advertised_asin string, start_date date, total_spend decimal(18,2)").write.parquet(str(tmp_path / "sku_ad_spend.parquet"))
    spark.createDataFrame([("A", "2026-06-02T00:00:00", "Shipped", "Amazon.com", 1, D("10"))], LINES).write.parquet(str(tmp_path / "order_report.parquet"))
    assert {r.asin: r.ad_share for r in ledgers.asin_weekly_ad_share(spark, str(tmp_path)).collect()} == {"A": 0.5, "B": None}


def test_distinct_terms_of_small_campaigns(spark, tmp_path):
    rows = [(f"c{c}", f"term {c} {t}") for c in range(400) for t in range(18)]
    spark.createDataFrame(rows, "campaign string, search_term string").write.parquet(str(tmp_path / "term_snapshots.parquet"))
    assert all(abs(r.distinct_terms - 18) <= 0.9 for r in advertising.approx_distinct_terms(spark, str(tmp_path)).collect())


def test_transaction_file_split_over_parquet_files_and_triggers(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    whole = pq.read_table(f"{source}/settlement_rows.parquet")
    (tmp_path / "settlement_rows.parquet").mkdir()
    for i in range(4):  # every batch has rows in each of the four files
        pq.write_table(whole.take(list(range(i, whole.num_rows, 4))), str(tmp_path / "settlement_rows.parquet" / f"part-{i}.parquet"))
    pq.write_table(pq.read_table(f"{source}/inventory_sheet.parquet"), str(tmp_path / "inventory_sheet.parquet"))
    want = sorted(map(str, ledger_streams.transaction_ledger_stream(spark, source, str(tmp_path / "one")).collect()))
    got = sorted(map(str, ledger_streams.transaction_ledger_stream(spark, str(tmp_path), str(tmp_path / "many"), max_files_per_trigger=1).collect()))
    assert got == want
