"""Small worked examples, one per report family, with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfwise.operators import advertising as ad
from shelfwise.operators import gates
from shelfwise.operators import inventory as inv
from shelfwise.operators import keywords as kw
from shelfwise.operators import ledgers as lg
from shelfwise.operators import orders as od
from shelfwise.plans import advertising
from tests_support import SNAPSHOT_SCHEMA

SEP = dt.date(2017, 9, 1)


def day(n: int) -> dt.date:
    return SEP + dt.timedelta(days=n - 1)


def snapshot_rows(spark, rows):
    """(file day, term, first, last, impressions, clicks, cost, same sales) into snapshot lines."""
    data = [
        (f"search-term-report-2017-09-{fd:02d}-1.txt", "C", "G", "k", "EXACT", term, day(first), day(last),
         imp, clk, D(cost), 0, D(sales), 0, D("0"), "USD", None)
        for fd, term, first, last, imp, clk, cost, sales in rows
    ]
    schema = (
        "file_name string, campaign string, ad_group string, keyword string, match_type string, search_term string, "
        "first_day date, last_day date, impressions bigint, clicks bigint, ads_cost decimal(18,2), "
        "same_transactions bigint, same_sales decimal(18,2), other_transactions bigint, other_sales decimal(18,2), "
        "currency string, portfolio string"
    )
    return spark.createDataFrame(data, schema)


SEARCH_TERMS = [
    (1, "mug", 1, 1, 100, 10, "5.00", "20.00"),
    (1, "jar", 1, 1, 10, 1, "1.00", "0"),
    (2, "mug", 1, 2, 150, 18, "6.00", "20.00"),
    (2, "jar", 1, 1, 10, 1, "1.00", "0"),
    (2, "cup", 2, 2, 30, 3, "0.90", "0"),
    (3, "mug", 1, 3, 210, 22, "9.00", "50.00"),
    (3, "jar", 1, 3, 25, 2, "2.00", "0"),
    (3, "cup", 2, 3, 30, 4, "1.20", "0"),
    (3, "pot", 3, 3, 7, 0, "0", "0"),
]


def test_search_term_daily_and_weekly(spark):
    week = ad.Week(spark, snapshot_rows(spark, SEARCH_TERMS), 7)
    daily = ad.daily_activity(week)
    got = sorted(
        (r.search_term, r.from_date.day, r.to_date.day, r.impressions, r.clicks, r.ads_cost, r.cpc, r.acos)
        for r in daily.collect()
    )
    assert got == [
        ("mug", 1, 2, 50, 8, D("1.00"), 0.12, 0.0),
        ("mug", 2, 3, 60, 4, D("3.00"), 0.75, 0.1),
        ("pot", 3, 3, 7, 0, D("0.00"), 0.0, 0.0),
    ]
    weekly = ad.weekly_rollup(daily, week.from_date, week.to_date)
    got = sorted(
        (r.search_term, r.from_date.day, r.to_date.day, r.impressions, r.clicks, r.ads_cost, r.cpc, r.acos)
        for r in weekly.collect()
    )
    assert got == [("mug", 1, 3, 110, 12, D("4.00"), 0.33, 0.13), ("pot", 1, 3, 7, 0, D("0.00"), 0.0, 0.0)]


def test_slices_count_exact_repeats_once_and_add_conflicting_lines(spark):
    rows = SEARCH_TERMS + [(3, "mug", 1, 3, 210, 22, "9.00", "50.00"), (3, "pot", 3, 3, 1, 0, "0", "0")]
    week = ad.Week(spark, snapshot_rows(spark, rows), 7)
    slices = {(r.file_rank, r.search_term): r.impressions for r in week.slices().collect()}
    assert slices[(3, "mug")] == 210
    assert slices[(3, "pot")] == 8


def test_no_files_gives_no_rows(spark):
    week = ad.Week(spark, snapshot_rows(spark, []), 7)
    assert ad.daily_activity(week).count() == 0


def catalog(spark, rows):
    return spark.createDataFrame(rows, "row_no bigint, sid string, asin string, sku string")


def settlement(spark, rows, batch="b1"):
    data = [(batch, t, sku, q, ps, tot) for t, sku, q, ps, tot in rows]
    return spark.createDataFrame(data, "batch string, type string, sku string, quantity string, product_sales string, total string")


def test_transaction_ledger_nets_refunds_and_keeps_catalog_rows(spark):
    rows = settlement(spark, [
        ("Order", "A", "2", "1,200.00", "1,000.00"),
        ("Refund", "A", "1", "-600.00", "-500.00"),
        ("Refund", "B", "1", "-10.00", "-8.00"),
        ("Order", "Z", "1", "5.00", "4.00"),
        ("Adjustment", "A", "1", "0", "9.00"),
        (None, None, None, None, None),
        ("type", "sku", "quantity", "product sales", "total"),
    ])
    previous = spark.createDataFrame([("A", D("100"), D("80"), 5, 0)],
                                     "sku string, total_sales decimal(18,2), total_revenue decimal(18,2), sold bigint, returned bigint")
    totals = lg.accumulate(previous, lg.sku_totals(lg.batch_sku_net(rows)), ["sku"], lg.TRANSACTION_MEASURES)
    view = lg.transaction_view(catalog(spark, [(2, "s1", "x", "A"), (3, "s2", "y", "B"), (4, "s3", "z", "C")]), totals)
    got = {r.sku: (r.total_sales, r.total_revenue, r.sold, r.returned) for r in view.collect()}
    assert got == {"A": (D("700.00"), D("580.00"), 7, 1), "B": (D("0.00"), D("0.00"), 0, 0), "C": (D("0.00"), D("0.00"), 0, 0)}


def storage(spark, rows):
    return spark.createDataFrame(
        [(f, a, m, D(fee)) for f, a, m, fee in rows],
        "file_name string, asin string, month_of_charge string, estimated_monthly_storage_fee decimal(18,4)",
    )


def test_storage_ledger_keeps_totals_per_asin(spark):
    cat = catalog(spark, [(2, "s1", "X", "a"), (3, "s2", "X", "b"), (4, "s3", "Y", "c")])
    august = storage(spark, [("8.txt", "X", "2017-08", "1.25"), ("8.txt", "X", "2017-08", "0.75")])
    totals = lg.asin_storage_totals(lg.accepted_storage_rows(august))
    assert {r.sid: r.storage_fee for r in lg.storage_view(cat, totals).collect()} == {
        "s1": D("2.0000"), "s2": D("2.0000"), "s3": D("0.0000")}
    september = storage(spark, [("9.txt", "X", "2017-09", "1.00")])
    totals = lg.accumulate(totals, lg.asin_storage_totals(september), ["asin"], lg.STORAGE_MEASURES)
    assert {r.sid: r.storage_fee for r in lg.storage_view(cat, totals).collect()} == {
        "s1": D("3.0000"), "s2": D("3.0000"), "s3": D("0.0000")}


def test_mixed_month_storage_file_adds_nothing(spark):
    rows = storage(spark, [("5.txt", "X", "2017-05", "1.00"), ("5.txt", "X", "2017-04", "1.00"), ("6.txt", "X", "2017-06", "2.00")])
    assert [r.file_name for r in lg.accepted_storage_rows(rows).select("file_name").distinct().collect()] == ["6.txt"]


def test_fee_refresh_rules(spark):
    cat = spark.createDataFrame([(i, f"s{i}", f"A{i}") for i in range(1, 6)], "row_no bigint, sid string, asin string")
    old = dt.date(2017, 1, 1)
    previous = spark.createDataFrame(
        [(f"A{i}", D("10"), D("3"), 0.15, old) for i in range(1, 6)],
        "asin string, current_price decimal(18,2), fulfillment decimal(18,2), referral_rate double, update_date date",
    )
    report = spark.createDataFrame([
        ("f", "A1", D("20"), D("2.5"), D("4")),
        ("f", "A2", None, D("2"), D("5")),
        ("f", "A3", D("12"), None, None),
        ("f", "A4", D("0"), D("1"), None),
    ], "file_name string, asin string, sales_price decimal(18,2), referral decimal(18,2), fulfillment decimal(18,2)")
    as_of = dt.date(2017, 9, 20)
    got = {r.row_no: (r.current_price, r.fulfillment, r.referral_rate, r.update_date)
           for r in lg.fee_view(cat, lg.merge_fees(previous, report, as_of)).collect()}
    assert got == {
        1: (D("20.00"), D("4.00"), 0.12, as_of),
        2: (D("10.00"), D("5.00"), 0.15, old),
        3: (D("12.00"), D("3.00"), None, as_of),
        4: (D("0.00"), D("3.00"), None, as_of),
        5: (D("10.00"), D("3.00"), 0.15, old),
    }


def test_fee_report_reduced_to_one_row_per_asin(spark):
    report = spark.createDataFrame([
        ("f", "A", None, D("9"), D("9")), ("f", "A", D("5"), D("1"), None), ("f", "A", D("5"), D("2"), D("1")),
    ], "file_name string, asin string, sales_price decimal(18,2), referral decimal(18,2), fulfillment decimal(18,2)")
    r = lg.one_row_per_asin(report).first()
    assert (r.sales_price, r.referral, r.fulfillment) == (D("5.00"), D("2.00"), D("1.00"))


def test_inventory_update(spark):
    stock = spark.createDataFrame([(2, "A", D("10")), (3, "B", None), (4, "C", D("4"))], "row_no bigint, sku string, on_hand decimal(18,4)")
    queue = spark.createDataFrame(
        [(1, "h1", "Shipping", None), (2, "h2", "Shipping", "Update"), (3, "h3", "Receiving", None), (4, "h9", "Shipping", None)],
        "row_no bigint, shipment_id string, type string, status string",
    )
    lines = spark.createDataFrame(
        [("h1", "A", D("2.5")), ("h1", "B", D("1")), ("h2", "A", D("5")), ("h3", "C", D("1"))],
        "shipment_id string, sku string, cases decimal(18,4)",
    )
    after = inv.deduct_stock(stock, inv.shipped_cases(inv.pending_lines(queue, lines)))
    assert {r.sku: r.on_hand for r in after.collect()} == {"A": D("7.5000"), "B": D("-1.0000"), "C": D("4.0000")}
    marked = inv.mark_processed(queue)
    assert {r.status for r in marked.collect()} == {"Update"}
    again = inv.deduct_stock(after, inv.shipped_cases(inv.pending_lines(marked, lines)))
    assert {r.sku: r.on_hand for r in again.collect()} == {r.sku: r.on_hand for r in after.collect()}


def order_lines(spark):
    return spark.createDataFrame([
        ("o1", "2017-09-01T23:30:00-07:00", "Amazon.com", "Shipped", "X", "x1", 2, D("1")),
        ("o2", "2017-09-01T08:00:00+00:00", "Amazon.com", None, "X", "x1", 1, D("1")),
        ("o3", "2017-09-02T08:00:00+00:00", "Amazon.com", "Cancelled", "X", "x1", 9, D("1")),
        ("o4", "2017-09-03T08:00:00+00:00", "Amazon.com", "Pending", "Y", "y1", 4, None),
        ("o5", "2017-09-03T08:00:00+00:00", "Other", "Shipped", "Y", "y1", 7, D("1")),
    ], "order_id string, purchase_date string, sales_channel string, order_status string, asin string, sku string, "
       "quantity bigint, item_price decimal(18,2)")


def test_sales_matrix_has_observed_days_only(spark):
    daily = od.daily_units(order_lines(spark))
    matrix = od.pivot_daily_units(daily, od.observed_days(daily))
    assert matrix.columns == ["asin", "2017-09-01", "2017-09-03"]
    assert sorted(tuple(r) for r in matrix.collect()) == [("X", 3, 0), ("Y", 0, 4)]


def test_promotion_matching_strips_keys(spark):
    # Made-up promotion rows; the first id is padded with a tab and a space as typed by hand.
    promos = spark.createDataFrame([(2, "\to1 ", "X"), (3, "o3", "X"), (4, None, "X")], "row_no bigint, order_id string, asin string")
    got = {r.row_no: r.purchase_day for r in od.match_promotion_orders(promos, order_lines(spark)).collect()}
    assert got == {2: dt.date(2017, 9, 1), 3: None, 4: None}


def weekly_terms(spark, terms, ad_group="G"):
    return spark.createDataFrame(
        [("rep", "C", ad_group, "k", "BROAD", t) for t in terms],
        "recipient string, campaign string, ad_group string, keyword string, match_type string, search_term string",
    )


def rules(spark, rows):
    return spark.createDataFrame(
        [(seq, "rep", "C", "G", text, kind, "AM" if "AM" in kind else "Negative", "EXACT" in kind) for seq, text, kind in rows],
        "edit_seq bigint, recipient string, campaign string, ad_group string, rule_text string, rule_type string, note string, exact boolean",
    )


def test_keyword_notes_latest_rule_wins(spark):
    weekly = weekly_terms(spark, ["mug", "red mug", "smuggle", "Mug", "cup"]).unionByName(weekly_terms(spark, ["mug"], "H"))
    first = rules(spark, [(1, "mug", "PHRASE"), (2, "red mug", "AM EXACT")])
    got = {(r.ad_group, r.search_term): r.note for r in kw.notes(weekly, first).collect()}
    assert got == {("G", "mug"): "Negative", ("G", "red mug"): "AM", ("G", "smuggle"): "Negative",
                   ("G", "Mug"): "", ("G", "cup"): "", ("H", "mug"): ""}
    swapped = rules(spark, [(2, "mug", "PHRASE"), (1, "red mug", "AM EXACT")])
    got = {r.search_term: r.note for r in kw.notes(weekly, swapped).where(F.col("ad_group") == "G").collect()}
    assert got["red mug"] == "Negative"


def test_empty_phrase_matches_whole_ad_group(spark):
    weekly = weekly_terms(spark, ["a", "b"])
    got = {r.search_term: r.rule_seq for r in kw.notes(weekly, rules(spark, [(5, "", "PHRASE")])).collect()}
    assert got == {"a": 5, "b": 5}


def test_gates():
    d = dt.date
    assert gates.fee_gate(["99.txt", "100.txt"], d(2017, 9, 20), d(2017, 9, 20)) is None
    assert gates.fee_gate(["99.txt", "100.txt"], d(2017, 9, 19), d(2017, 9, 20)) == "99.txt"
    months = [gates.StorageFile(f"{m}.txt", d(2017, m, 1), False) for m in (6, 7, 8)]
    assert gates.storage_gate(months, d(2017, 6, 1), d(2017, 9, 20)).file_name == "7.txt"
    assert gates.storage_gate(months[2:], d(2017, 6, 1), d(2017, 9, 20)) is None
    assert gates.storage_gate([gates.StorageFile("9.txt", d(2017, 9, 1), False)], d(2017, 8, 1), d(2017, 9, 20)) is None
    assert gates.storage_gate([gates.StorageFile("7.txt", d(2017, 7, 1), True)], d(2017, 6, 1), d(2017, 9, 20)) is None
    batches = [gates.TransactionBatch(n, d(2017, 9, a), d(2017, 9, b)) for n, a, b in
               [("Sep5-9", 5, 9), ("Sep5-15", 5, 15), ("Sep6-19", 6, 19)]]
    assert gates.transaction_gate(batches, d(2017, 9, 4), d(2017, 9, 20)).batch == "Sep5-15"
    new_year = [gates.TransactionBatch("Jan1-2", d(2018, 1, 1), d(2018, 1, 2))]
    assert gates.transaction_gate(new_year, d(2017, 12, 31), d(2018, 1, 3)).batch == "Jan1-2"
    assert gates.transaction_gate(new_year, d(2018, 1, 2), d(2018, 1, 3)) is None


def test_batch_periods_parse_file_names(spark):
    rows = spark.createDataFrame([("2017Sep5-2017Sep15CustomTransaction.csv",), ("2017Dec30-2018Jan2CustomTransaction.csv",),
                                  ("other.csv",)], "batch string")
    got = {r.batch: (r.period_start, r.period_end, r.days) for r in lg.batch_periods(rows).collect()}
    assert got == {
        "2017Sep5-2017Sep15CustomTransaction.csv": (dt.date(2017, 9, 5), dt.date(2017, 9, 15), 11),
        "2017Dec30-2018Jan2CustomTransaction.csv": (dt.date(2017, 12, 30), dt.date(2018, 1, 2), 4),
        "other.csv": (None, None, None),
    }


def test_phrases_and_keywords_from_weekly_terms(spark, tmp_path):
    day, schema = dt.date(2026, 6, 1), SNAPSHOT_SCHEMA
    row = lambda term, cost, sold, keyword="*", match="BROAD", group="G": (
        "search-term-report-2026-06-01-1.txt", "C", group, keyword, match, term, day, day, 10, 2, D(cost), sold, D(sold * 10), 0, D(0), "USD", None)
    rows = [row("Red  mug red", "3", 0), row("red mug", "3", 0), row("big red\tmug", "1", 0), row("blue mug", "9", 1), row("Blue Mug ", "1", 1, group="H"),
            row("tea pot", "2", 1), row("x", "1", 0, " TEA  pot", "EXACT")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/term_snapshots.parquet")
    phrases = {r.phrase: (r.terms, r.clicks, r.ads_cost) for r in advertising.negative_phrase_candidates(spark, str(tmp_path)).collect()}
    assert phrases == {"red": (3, 6, D("7.00")), "red mug": (3, 6, D("7.00"))}
    keywords = [tuple(r) for r in advertising.new_keyword_candidates(spark, str(tmp_path)).collect()]
    assert keywords == [("blue mug", 1, 4, D("10.00"), 2, D("20.00"), 0.5)]
