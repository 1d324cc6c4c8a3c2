"""Reports without a fixed statement, checked against exact brute force over the same tables."""

from __future__ import annotations

import duckdb

from compare import duckdb_rows
from shelfwise.plans import advertising, ledgers, orders


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    got = {r.campaign: r.distinct_terms for r in advertising.approx_distinct_terms(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "SELECT campaign, count(DISTINCT search_term) FROM term_snapshots GROUP BY campaign")
    assert set(got) == {c for c, _ in exact}
    for campaign, n in exact:
        assert abs(got[campaign] - n) <= 0.05 * n


def test_approx_distinct_orders_within_two_percent(spark, sf001):
    got = {(r.asin, r.day): r.orders for r in orders.approx_distinct_orders(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """
        SELECT asin, TRY_CAST(substr(purchase_date, 1, 10) AS DATE) AS day, count(DISTINCT order_id)
        FROM order_report WHERE sales_channel = 'Amazon.com' AND order_status IS DISTINCT FROM 'Cancelled' AND asin IS NOT NULL
        GROUP BY ALL""")
    assert len(got) == len(exact)
    for asin, day, n in exact:
        assert abs(got[(asin, day)] - n) <= 0.02 * n


def test_sales_matrix_matches_daily_units(spark, sf001):
    matrix = orders.sales_matrix(spark, sf001)
    daily = {(r.asin, r.day.isoformat()): r.units for r in orders.daily_units(spark, sf001).collect()}
    days = sorted({d for _, d in daily})
    assert matrix.columns == ["asin"] + days
    cells = {}
    for r in matrix.collect():
        for d in days:
            cells[(r.asin, d)] = r[d]
    assert {k: v for k, v in cells.items() if v} == {k: v for k, v in daily.items() if v}
    assert len({a for a, _ in daily}) == matrix.count()


def test_fee_change_history_walks_files_in_name_order(spark, sf001):
    got = sorted(tuple(r) for r in ledgers.fee_change_history(spark, sf001).collect())
    con = duckdb.connect()
    rows = con.sql(f"""
        SELECT file_name, asin, max({{'hp': sales_price IS NOT NULL, 'p': sales_price, 'hr': estimated_referral_fee_per_unit IS NOT NULL,
            'r': estimated_referral_fee_per_unit, 'hf': expected_fulfillment_fee_per_unit IS NOT NULL, 'f': expected_fulfillment_fee_per_unit}}).p
        FROM read_parquet('{sf001}/fee_previews.parquet') GROUP BY ALL ORDER BY file_name""").fetchall()
    last, want = {}, []
    for file_name, asin, price in rows:
        if price is None:
            continue
        if asin not in last or last[asin] != price:
            want.append((asin, file_name, last.get(asin), price))
        last[asin] = price
    assert got == sorted(want)
