"""Generic table steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import tables as tb
from shelfwise.sources.reports import scan_sheet_table


def test_conform_fill_update_union(spark):
    df = spark.createDataFrame([("a", None, 1), ("b", 2.5, None)], "`Order ID` string, `Case` double, n bigint")
    conformed = tb.conform_columns(df, {"n": "count", "Order ID": "order_id", "Case": "cases"})
    assert conformed.columns == ["count", "order_id", "cases"]
    filled = tb.fill_missing(conformed, {"count": 0, "cases": 0})
    assert sorted(tuple(r) for r in filled.collect()) == [(0, "b", 2.5), (1, "a", 0.0)]
    updated = tb.conditional_update(filled, F.col("order_id") == "a", {"cases": F.lit(9.0)})
    assert {r.order_id: r.cases for r in updated.collect()} == {"a": 9.0, "b": 2.5}
    other = spark.createDataFrame([("c", 1.0)], "order_id string, cases double")
    both = tb.union_batches([filled, other, other])
    assert both.count() == 4 and {r.order_id: r["count"] for r in both.collect()}["c"] is None


def test_align_to_catalog_repeats_shared_keys(spark):
    catalog = spark.createDataFrame([(2, "A"), (3, "A"), (4, "B")], "row_no bigint, sku string")
    facts = spark.createDataFrame([("A", 5), ("Z", 7)], "sku string, sold bigint")
    got = sorted(tuple(r) for r in tb.align_to_catalog(catalog, facts, ["sku"], {"sold": 0}).select("row_no", "sku", "sold").collect())
    assert got == [(2, "A", 5), (3, "A", 5), (4, "B", 0)]


def test_presentation_order(spark):
    daily = spark.createDataFrame(
        [("C", "G", "k", "EXACT", "t", dt.date(2017, 9, 1), dt.date(2017, 9, d)) for d in (2, 4, 3)],
        "campaign string, ad_group string, keyword string, match_type string, search_term string, first_day date, to_date date",
    )
    assert [r.to_date.day for r in tb.presentation_order(daily, "daily").collect()] == [4, 3, 2]


def test_sheet_table_short_rows_are_null(spark, tmp_dir):
    # Made-up sheet export: the second row stops before the last column.
    with open(f"{tmp_dir}/queue.csv", "w") as f:
        f.write("ID,Type,Status\nFBA1,Shipping,Update\nFBA2,Shipping\n")
    got = sorted(tuple(r) for r in scan_sheet_table(spark, f"{tmp_dir}/queue.csv", ["ID", "Status"]).collect())
    assert got == [("FBA1", "Update"), ("FBA2", None)]
