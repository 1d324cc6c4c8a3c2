"""Column functions on awkward values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shelfwise.functions import (
    filename_period,
    is_previous_period,
    month_start,
    parse_amount,
    parse_whole_number,
    purchase_day,
    referral_rate,
    rule_is_exact,
    rule_note,
    stamp_date,
    strip_text,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_file_name_periods(spark):
    start, end = filename_period("v")
    assert one(spark, start, "2026Feb30-2026Mar1CustomTransaction.csv") is None
    assert one(spark, end, "2026Jun29-2026Jul12CustomTransaction.csv") == dt.date(2026, 7, 12)
    assert one(spark, start, "2026Jun01-2026Jun7CustomTransaction.csv") is None
    assert one(spark, start, "2026jun1-2026Jun7CustomTransaction.csv") is None
    assert one(spark, start, "2026Jun1-2026Jun7CustomTransaction.csv.bak") is None


def test_months_and_days(spark):
    assert one(spark, month_start("v"), "2026-06") == dt.date(2026, 6, 1)
    assert one(spark, month_start("v"), "2026-13") is None
    assert one(spark, month_start("v"), " 2026-06") is None
    assert one(spark, purchase_day("v"), "2026-06-24T23:59:59-07:00") == dt.date(2026, 6, 24)
    assert one(spark, purchase_day("v"), "garbage") is None
    d = spark.createDataFrame([(dt.date(2026, 5, 1), dt.date(2026, 6, 17))], "a date, b date")
    assert d.select(is_previous_period("a", "b").alias("m"), is_previous_period("a", "b", "day").alias("d")).first() == (True, False)


def test_amounts(spark):
    assert one(spark, parse_amount("v"), "-1,234.50") == D("-1234.50")
    assert one(spark, parse_amount("v"), "  ") is None
    assert one(spark, parse_amount("v"), "1.2.3") is None
    assert one(spark, parse_whole_number("v"), "1,204") == 1204
    assert one(spark, parse_whole_number("v"), "2.5") is None


def test_strip_and_rules(spark):
    # Made-up hand-typed id with a tab, a no-break space and an ideographic space around it.
    assert one(spark, strip_text("v"), "\t 100-1　 ") == "100-1"
    assert one(spark, strip_text("v"), "a b") == "a b"
    assert one(spark, rule_note("v"), "am phrase") == "Negative"
    assert one(spark, rule_note("v"), "AM PHRASE") == "AM"
    assert one(spark, rule_is_exact("v"), "Negative EXACT") is True
    assert one(spark, rule_is_exact("v"), "exact") is False


def test_referral_rate_and_dates(spark):
    df = spark.createDataFrame([(D("2.50"), D("20.00")), (D("1"), D("0")), (None, D("5"))], "f decimal(18,2), p decimal(18,2)")
    assert [r.r for r in df.select(referral_rate("f", "p").alias("r")).collect()] == [0.12, None, None]
    ts = spark.createDataFrame([(dt.datetime(2026, 7, 27, 6, 59),), (dt.datetime(2026, 7, 27, 7, 0),)], "t timestamp_ntz")
    assert [r.d for r in ts.select(stamp_date("t").alias("d")).collect()] == [dt.date(2026, 7, 26), dt.date(2026, 7, 27)]
