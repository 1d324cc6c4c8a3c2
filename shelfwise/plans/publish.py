"""Publishing jobs: the report tables written where their readers look for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import advertising as ad
from shelfwise.operators import orders as od
from shelfwise.plans.advertising import ASSIGNMENTS, SNAPSHOTS, rep_daily_extract, rep_weekly_extract
from shelfwise.plans.keywords import negative_keyword_notes, noted_weekly_rows
from shelfwise.plans.orders import ORDER_COLUMNS, ORDERS, PROMOTIONS
from shelfwise.session import checkpoint_root, work_path
from shelfwise.sinks import VersionedTable, export_csv, publish_by_recipient, publish_sheets, update_column
from shelfwise.sources import read_table


def publish_search_term_report(spark: SparkSession, root: str, target: str, n: int = 7, tables: tuple[str, ...] = ("daily", "weekly")) -> int:
    """The daily and weekly tables, or one of them, as one new version, with the files chosen and their snapshot dates."""
    week = ad.Week(spark, read_table(spark, root, SNAPSHOTS, ad.SNAPSHOT_COLUMNS), n)
    daily = ad.daily_activity(week)
    reports = {"daily": daily, "weekly": ad.weekly_rollup(daily, week.from_date, week.to_date)}
    files = ad.files_frame(spark, week.order)
    meta = {"files": week.names, "from_date": week.from_date, "to_date": week.to_date}
    return VersionedTable(spark, target).commit({name: reports[name] for name in tables} | {"files": files}, meta)


def published_daily_terms(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes the daily search-term table as a new version and returns it."""
    target = target or work_path(spark, "daily-terms")
    return VersionedTable(spark, target).read("daily", publish_search_term_report(spark, root, target, tables=("daily",)))


def published_weekly_terms(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes the weekly search-term table as a new version and returns it."""
    target = target or work_path(spark, "weekly-terms")
    return VersionedTable(spark, target).read("weekly", publish_search_term_report(spark, root, target, tables=("weekly",)))


def _published_per_rep(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Writes one output per recipient and returns all rows, worked out once.

    The rows come from a checkpoint, not from the outputs: those of recipients
    without rows this time are older, and folder names cannot tell a blank name
    from a missing one.
    """
    checkpoint_root(spark)
    rows = rows.checkpoint()
    publish_by_recipient(rows, target)
    return rows


def published_rep_daily(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes each recipient's daily rows as their own output and returns them all."""
    return _published_per_rep(spark, rep_daily_extract(spark, root), target or work_path(spark, "rep-daily"))


def published_rep_weekly(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes each recipient's weekly rows as their own output and returns them all."""
    return _published_per_rep(spark, rep_weekly_extract(spark, root), target or work_path(spark, "rep-weekly"))


def published_notes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes each recipient's weekly terms with their notes as their own output and returns them all."""
    return _published_per_rep(spark, negative_keyword_notes(spark, root), target or work_path(spark, "notes"))


def publish_rep_extracts(spark: SparkSession, root: str, target: str, n: int = 7) -> None:
    """Each recipient's daily and weekly rows as their own outputs.

    Recipients without rows this time keep their previous outputs; others are untouched.
    """
    week = ad.Week(spark, read_table(spark, root, SNAPSHOTS, ad.SNAPSHOT_COLUMNS), n)
    daily = ad.daily_activity(week)
    weekly = ad.weekly_rollup(daily, week.from_date, week.to_date)
    assignments = read_table(spark, root, ASSIGNMENTS)
    publish_by_recipient(ad.rows_for_recipients(daily, assignments), f"{target}/daily")
    publish_by_recipient(ad.rows_for_recipients(weekly, assignments), f"{target}/weekly")


def publish_rep_workbooks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes each rep's 'Daily' and 'Weekly' sheet, weekly rows with their notes; returns what each rep got.

    A sheet without rows is not written, so the one that an earlier run published
    stays, and so does one that fails to be written, which stops no other.
    """
    checkpoint_root(spark)
    target = target or work_path(spark, "workbooks")
    reps = read_table(spark, root, ASSIGNMENTS, ["recipient"]).where(F.col("recipient").isNotNull()).distinct()
    report = None
    for sheet, rows in {"Daily": rep_daily_extract(spark, root), "Weekly": noted_weekly_rows(spark, root)}.items():
        rows = rows.checkpoint()
        outcome = publish_sheets(rows, f"{target}/{sheet}")
        written = spark.createDataFrame([(name,) for name, error in outcome.items() if error is None], "recipient string")
        noted = F.count_if(F.col("note") != "") if sheet == "Weekly" else F.lit(None).cast("bigint")
        totals = rows.join(written, "recipient", "left_semi").groupBy("recipient").agg(
            F.count("*").alias("rows"), F.sum("ads_cost").alias("ads_cost"), noted.alias("noted"))
        got = reps.join(totals, "recipient", "left").select(
            "recipient", F.lit(sheet).alias("sheet"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("ads_cost", F.lit(0)).cast("decimal(18,2)").alias("ads_cost"), (F.coalesce("noted", F.lit(0)) if sheet == "Weekly" else F.col("noted")).cast("bigint").alias("noted"))
        report = got if report is None else report.unionAll(got)
    return report


def export_sales_matrix(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Writes the ASIN-by-day units grid as a headered CSV, asin first, whole numbers, and returns it."""
    checkpoint_root(spark)
    daily = od.daily_units(read_table(spark, root, ORDERS, ORDER_COLUMNS)).checkpoint()
    matrix = od.pivot_daily_units(daily, od.observed_days(daily))
    export_csv(matrix, path, key="asin")
    return matrix


def exported_sales_matrix(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The ASIN-by-day units grid, exported as CSV to `path` or a new folder."""
    return export_sales_matrix(spark, root, path or work_path(spark, "sales-matrix"))


def write_back_purchase_days(spark: SparkSession, root: str, target: str) -> int:
    """The promotion rows with their matched purchase day filled in by row_no, and the matches, as one new version."""
    checkpoint_root(spark)
    promos = read_table(spark, root, PROMOTIONS)
    matches = od.match_promotion_orders(promos.select("row_no", "order_id", "asin"), read_table(spark, root, ORDERS, ORDER_COLUMNS)).checkpoint()
    days = matches.groupBy("row_no").agg(F.max("purchase_day").alias("purchase_day"))
    base = promos.withColumn("purchase_day", F.lit(None).cast("date"))
    return VersionedTable(spark, target).commit({"promotions": update_column(base, days, "row_no", "purchase_day"), "matches": matches},
                                                {"job": "promotion_purchase_days"})


def reconciled_promotions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Promotion rows matched to their valid order lines, their purchase days written back to the promotion rows."""
    target = target or work_path(spark, "promotions")
    return VersionedTable(spark, target).read("matches", write_back_purchase_days(spark, root, target))
