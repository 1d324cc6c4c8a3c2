"""Downloaded report files of mixed kinds. All files are made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

from shelfwise.plans import downloads
from shelfwise.plans.downloads import load_downloads
from shelfwise.schemas import FEE_HEADERS, ORDER_HEADERS, SETTLEMENT_HEADERS, STORAGE_HEADERS


def write(folder, name, lines, separator="\t"):
    (folder / name).write_text("".join(separator.join(line) + "\n" for line in lines), encoding="utf-8")


def test_kinds_orders_and_bad_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    orders, fees = list(ORDER_HEADERS), list(FEE_HEADERS)
    line = ["o1", "2026-06-01T10:00:00-07:00", "Shipped", "Amazon.com", '"tab\there ""quoted"" ☕"', "A1", "2", "10.50"]
    write(landing, "orders-1.txt", [orders, line])
    write(landing, "orders-2.txt", [["extra", *orders[::-1]], ["x", *line[::-1]], ["x", "1", "two", *line[:6][::-1]]])
    write(landing, "11111111111.txt", [fees, ["s", "A1", "1,020.00", "", "3.10"]])
    write(landing, "22222222222.txt", [[h for h in STORAGE_HEADERS if h != "month-of-charge"], ["A1", "X", "1"]])
    write(landing, "notes.txt", [["nothing", "known"]])
    write(landing, "2026Jun1-2026Jun7CustomTransaction.csv", [["a preamble"]] * 40 + [list(SETTLEMENT_HEADERS), ["2026-06-01 10:00:00 UTC", "1", "Order", *["7"] * 11]], ",")
    tables = load_downloads(spark, str(landing), str(tmp_path / "out"))
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")

    rejected = {r.file_name: r.problem for r in spark.read.parquet(f"{tmp_path}/out/rejected_files").collect()}
    assert rejected == {"22222222222.txt": "lacks month-of-charge", "notes.txt": "no known header"}
    assert sorted((r.file_name, r.order_id, r.sku, r.quantity, r.item_price) for r in read("order_report").collect()) == [
        (f"orders-{i}.txt", "o1", 'tab\there "quoted" ☕', 2, D("10.50")) for i in (1, 2)]
    assert [(r.file_name, r.quantity, r.reason) for r in spark.read.parquet(f"{tmp_path}/out/quarantine/order_report").collect()] == [("orders-2.txt", None, "unparsable quantity")]
    assert [tuple(r) for r in read("fee_previews").select("sales_price", "estimated_referral_fee_per_unit").collect()] == [(D("1020.00"), None)]
    assert [(r.batch, r.sku) for r in read("settlement_rows").where("type = 'Order'").collect()] == [("2026Jun1-2026Jun7CustomTransaction.csv", "7")]
    assert read("term_snapshots").count() == read("storage_fees").count() == 0 and dict(read("term_snapshots").dtypes)["first_day"] == "date"


def test_lines_are_kept_once_and_only_mixed_files_are_read_again(spark, tmp_path, monkeypatch):
    """Good lines go straight to the table; repeated, short and empty lines stay as they are."""
    landing = tmp_path / "landing"
    landing.mkdir()
    good = ["o1", "2026-06-01T10:00:00-07:00", "Shipped", "Amazon.com", "s", "A1", "2", "10.50"]
    bad = [*good[:6], "two", "ten"]  # made up: a count and a price that are no numbers
    write(landing, "orders-1.txt", [list(ORDER_HEADERS), good, good, [""], good[:2]])
    write(landing, "orders-2.txt", [["extra", *ORDER_HEADERS], ["x", *good], ["x", *bad], ["x", *bad]])
    read = []
    monkeypatch.setattr(downloads, "read_reports", lambda spark, files, table, f=downloads.read_reports: read.append((table, [x.name for x in files])) or f(spark, files, table))
    tables = load_downloads(spark, str(landing), str(tmp_path / "out"))

    assert [names for table, names in read if table == "order_report"] == [["orders-1.txt", "orders-2.txt"], ["orders-2.txt"]]
    assert [names for table, names in read if table == "fee_previews"][1] == []
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"rejected_files", "tables", "quarantine"}
    key = lambda r: (r.file_name, r.sku or "", r.quantity or 0)
    assert sorted(map(key, spark.read.parquet(f"{tables}/order_report.parquet").collect())) == [
        ("orders-1.txt", "", 0), ("orders-1.txt", "s", 2), ("orders-1.txt", "s", 2), ("orders-2.txt", "s", 2)]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine/order_report").collect()
    assert [(r.file_name, r.order_id, r.quantity, r.reason) for r in quarantined] == [("orders-2.txt", "o1", None, "unparsable quantity,unparsable item_price")] * 2
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/fee_previews").count() == 0
