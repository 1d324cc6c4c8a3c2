"""The demand forecast against what was sold afterwards, and as the plain mean where it has nothing else to go by."""

from __future__ import annotations

import datetime as dt

from shelfwise.plans import orders

LAST = dt.date(2026, 7, 12)


def test_no_worse_than_the_plain_mean(spark, sf001):
    sold = {(r.asin, r.day): r.units for r in orders.daily_units(spark, sf001).collect() if r.day}
    forecast = orders.demand_forecast(spark, sf001).collect()
    asins = {asin for asin, day in sold if day <= LAST}
    assert len(forecast) == 14 * len(asins) and {r.asin for r in forecast} == asins
    plain = {a: sum(sold.get((a, LAST - dt.timedelta(days=i)), 0) for i in range(28)) / 28 for a in asins}
    error = sum((r.units - sold.get((r.asin, r.day), 0)) ** 2 for r in forecast)
    assert error <= 1.05 * sum((plain[r.asin] - sold.get((r.asin, r.day), 0)) ** 2 for r in forecast)


def test_even_sales_and_later_orders(spark, tmp_path):
    rows = [("A", f"{LAST - dt.timedelta(days=i)}T00:00:00", "Shipped", "Amazon.com", 2) for i in range(56)] + [("A", "2026-07-20T00:00:00", "Shipped", "Amazon.com", 99)]
    spark.createDataFrame([("o", *r, "s", None) for r in rows], "order_id string, asin string, purchase_date string, order_status string, sales_channel string, quantity bigint, sku string, item_price decimal(18,2)").write.parquet(f"{tmp_path}/order_report.parquet")
    assert [(r.asin, r.units) for r in orders.demand_forecast(spark, str(tmp_path)).collect()] == [("A", 2.0)] * 14
