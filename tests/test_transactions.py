"""Hand-worked results over small tables. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shelfwise.plans import orders, transactions

COLUMNS = ["batch", "date_time", "settlement_id", "type", "order_id", "sku", "description", "quantity", "marketplace", "fulfillment",
           "product_sales", "selling_fees", "fba_fees", "other", "total"]
WEEK, FORTNIGHT = "2026Jun1-2026Jun7CustomTransaction.csv", "2026Jun5-2026Jun18CustomTransaction.csv"


def line(batch, day, order, sku="A", fee="-3.00", kind="Order"):
    return (batch, f"{day} 10:00:00 UTC", "1", kind, order, sku, None, "2", "m", "Amazon", "1,000.00", "0", fee, "0", "1")


def write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def june(day):
    return dt.date(2026, 6, day)


def test_each_day_comes_from_the_file_with_the_longest_period(spark, tmp_path):
    rows = [line(WEEK, "2026-06-02", "o1"), line(WEEK, "2026-06-06", "week only"), line(FORTNIGHT, "2026-06-06", "o2"), line(FORTNIGHT, "2026-06-06", "o2"),
            line(FORTNIGHT, "2026-06-01", "early"), line("other.csv", "2026-06-02", "o9"), line(WEEK, "2026-06-03", "o3", "B", "", "Refund"),
            line(WEEK, "2026-06-04", "bad", fee="three")]
    write(spark, tmp_path, "settlement_rows", rows, ", ".join(f"{c} string" for c in COLUMNS))
    write(spark, tmp_path, "fee_previews", [("1.txt", "A", D("1.00")), ("2.txt", "A", D("1.25")), ("2.txt", "A", D("1.20")), ("3.txt", "A", None)],
          "file_name string, sku string, expected_fulfillment_fee_per_unit decimal(18,2)")
    got = sorted((r.day, r.order_id, r.batch) for r in transactions.transactions_once(spark, str(tmp_path), f"{tmp_path}/out").collect())
    assert got == [(june(2), "o1", WEEK), (june(3), "o3", WEEK), (june(6), "o2", FORTNIGHT), (june(6), "o2", FORTNIGHT)]
    left_out = spark.read.parquet(f"{tmp_path}/out/v=000001/quarantine").collect()
    assert sorted((r.order_id, r.reason) for r in left_out) == [
        ("bad", "unparsable fba_fees"), ("early", "outside the file's period"), ("o9", "file without a period")]
    audit = [tuple(r) for r in transactions.fulfilment_fee_audit(spark, str(tmp_path)).collect()]
    assert audit == [("A", 6, D("9.00"), D("1.25"), D("7.50"), D("1.50"))]


def test_profit_by_month(spark, tmp_path):
    total = lambda row, amount: (*row[:-1], amount)
    rows = [total(line(FORTNIGHT, "2026-06-06", "o1"), "900"), total(line(FORTNIGHT, "2026-06-07", "o1", kind="Refund"), "-100"), total(line(FORTNIGHT, "2026-06-08", None, kind="Transfer"), "-700")]
    write(spark, tmp_path, "settlement_rows", rows, ", ".join(f"{c} string" for c in COLUMNS))
    write(spark, tmp_path, "storage_fees", [("1.txt", "2026-05", D("5")), ("1.txt", "2026-06", D("7")), ("2.txt", "2026-06", D("8")), ("2.txt", "2026-06", None)],
          "file_name string, month_of_charge string, estimated_monthly_storage_fee decimal(18,4)")
    # Ten days, four of them in July; and a span that ends before it starts.
    write(spark, tmp_path, "sku_ad_spend", [(june(25), dt.date(2026, 7, 4), D("10")), (june(25), dt.date(2026, 7, 4), None), (june(30), june(1), D("3"))],
          "start_date date, end_date date, total_spend decimal(18,2)")
    got = {r.month.month: tuple(r)[1:] for r in transactions.monthly_profit_statement(spark, str(tmp_path)).collect()}
    assert got == {6: (D("1000.00"), D("1000.00"), D("800.00"), D("8.0000"), 9.0, 783.0, True), 7: (D("0.00"), D("0.00"), D("0.00"), D("0.0000"), 4.0, -4.0, False)}


def test_orders_against_their_settlement(spark, tmp_path):
    rows = [line(WEEK, "2026-06-02", order) for order in ("paid", "half", "twice", "twice", "cancelled", None)]
    write(spark, tmp_path, "settlement_rows", rows, ", ".join(f"{c} string" for c in COLUMNS))
    ordered = [("paid", 1, "Shipped", "A"), ("paid", 1, None, "B"), ("half", 3, "Shipped", "A"), ("half", 3, "Shipped", "A"), ("twice", 2, "Shipped", "A"),
               ("cancelled", 2, "Cancelled", "A"), ("open", 1, "Pending", "A"), ("void", 0, "Pending", "A"), (None, 1, "Shipped", "A")]
    write(spark, tmp_path, "order_report", [(o, "2026-06-01T23:00:00-07:00", s, q, sku) for o, q, s, sku in ordered],
          "order_id string, purchase_date string, order_status string, quantity bigint, sku string")
    got = {r.order_id: tuple(r)[1:] for r in transactions.order_settlement_check(spark, str(tmp_path)).collect()}
    assert got == {"half": ("short", june(1), 3, 2, D("1.00")), "twice": ("over", june(1), 2, 4, D("2.00")),
                   "cancelled": ("no order", None, 0, 2, D("1.00")), "open": ("unsettled", june(1), 1, 0, D("0.00"))}


def test_cases_that_cover_the_lead_time(spark, tmp_path):
    write(spark, tmp_path, "inventory_sheet", [(1, "A", D("2")), (2, "B", D("50")), (3, "C", D("1")), (4, "A", D("-1.5"))], "row_no bigint, sku string, on_hand decimal(18,4)")
    write(spark, tmp_path, "shipment_queue", [], "row_no bigint, shipment_id string, type string, status string, created date")
    lines = [("s", "A", D("1"), 10, dt.date(2026, 1, 2), "x"), ("s", "A", D("1"), 99, None, "x"), ("s", "B", D("1"), 10, None, "x"), ("s", "C", D("1"), 0, None, "x")]
    write(spark, tmp_path, "shipment_lines", lines, "shipment_id string, sku string, cases decimal(18,4), units_per_case bigint, ship_date date, destination string")
    sold = [("o", "2026-07-20T12:00:00-07:00", "Shipped", "Amazon.com", "X", sku, 28, D("1")) for sku in "ABC"]
    write(spark, tmp_path, "order_report", sold, "order_id string, purchase_date string, order_status string, sales_channel string, asin string, sku string, quantity bigint, item_price decimal(18,2)")
    got = {r.row_no: (r.units_per_case, r.days_of_cover, r.cases_to_ship) for r in orders.stock_reorder_list(spark, str(tmp_path)).collect()}
    # One unit a day: A has 20 days and needs one case for 30; C has no known case size.
    assert got == {1: (10, 20.0, 1), 3: (None, 1.0, None), 4: (10, -15.0, 5)}
