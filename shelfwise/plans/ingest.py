"""Loading report tables: declared columns, typed values, quarantine of bad lines.

Each load writes the clean table (partitioned the way later reports read
it, so they prune partitions) and a quarantine table of rejected lines with
their reason, together as one version; the job returns the clean table as
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import filename_period, month_start, purchase_day
from shelfwise.operators import advertising as ad
from shelfwise.operators.frames import deal_out
from shelfwise.operators.ledgers import fee_report_rows, storage_file_months
from shelfwise.operators.transactions import SETTLEMENT_AMOUNTS, settlement_checks
from shelfwise.session import work_path
from shelfwise.sinks.versions import VersionedTable
from shelfwise.sources import read_table

TERM_COLUMNS = ["file_name"] + ad.SLICE_KEYS + ["last_day"] + ad.COUNTERS
SETTLEMENT_COLUMNS = ["batch", "date_time", "settlement_id", "type", "order_id", "sku", "quantity", *SETTLEMENT_AMOUNTS]
# Rows per written Parquet file: keeps files near a few hundred MB however large a partition is.
MAX_RECORDS_PER_FILE = 5_000_000
ORDER_COLUMNS = ["order_id", "purchase_ts", "purchase_day", "order_status", "sales_channel", "asin", "sku", "quantity", "item_price"]


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Comma-separated reasons of the failed checks; null when all pass."""
    parts = [F.when(failed, F.lit(reason)) for failed, reason in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def publish_load(spark: SparkSession, target: str, clean: DataFrame, quarantine: DataFrame,
                 partition: str, meta: dict) -> tuple[DataFrame, DataFrame]:
    """Writes clean and quarantined rows as one version; returns both as written."""
    store = VersionedTable(spark, target)
    version = store.commit({"clean": clean.hint("rebalance", F.col(partition)), "quarantine": quarantine}, meta, partition_by={"clean": [partition]},
                           max_records_per_file=MAX_RECORDS_PER_FILE)
    written = spark.read.schema(clean.schema).parquet(f"{store.path}/v={version:06d}/clean")
    return written.select(*clean.columns), store.read("quarantine", version)


def term_snapshot_checks(rows: DataFrame) -> DataFrame:
    """Adds `reason` to each search-term line: null keys, inverted dates, negative counters."""
    key_missing = None
    for c in ad.SLICE_KEYS + ["last_day"]:
        cond = F.col(c).isNull()
        key_missing = cond if key_missing is None else key_missing | cond
    negative = None
    for c in ad.COUNTERS:
        cond = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = cond if negative is None else negative | cond
    return rows.withColumn("reason", _reasons(
        (key_missing, "missing key"),
        (F.coalesce(F.col("last_day") < F.col("first_day"), F.lit(False)), "last_day before first_day"),
        (negative, "negative counter"),
    ))


def ingest_term_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Search-term lines by declared columns; exact repeats once; bad lines quarantined."""
    rows = read_table(spark, root, "term_snapshots", TERM_COLUMNS)
    checked = term_snapshot_checks(rows)
    # Dealt out first: looking for repeats in the lines as they are read would hold a whole input split in memory.
    clean = deal_out(checked.where(F.col("reason").isNull()).select(*TERM_COLUMNS), rows.count(), *TERM_COLUMNS).distinct()
    bad = checked.where(F.col("reason").isNotNull())
    written, _ = publish_load(spark, target or work_path(spark, "term_snapshots"), clean, bad, "file_name",
                              {"table": "term_snapshots"})
    return written


def ingest_settlement_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed transaction lines: preambles and header repeats dropped, bad lines quarantined."""
    checked = settlement_checks(read_table(spark, root, "settlement_rows"))
    clean = checked.where(F.col("reason").isNull()).select(
        "batch", F.col("_ts").alias("date_time"), "settlement_id", "type", "order_id", "sku",
        F.col("_quantity").alias("quantity"), *[F.col(f"_{c}").alias(c) for c in SETTLEMENT_AMOUNTS],
    )
    bad = checked.where(F.col("reason").isNotNull()).select(*SETTLEMENT_COLUMNS, "reason")
    written, _ = publish_load(spark, target or work_path(spark, "settlement_rows"), clean, bad, "batch",
                              {"table": "settlement_rows"})
    return written


def ingest_order_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Order lines with the purchase instant and day; lines whose purchase date does not parse are quarantined."""
    rows = read_table(spark, root, "order_report")
    ts = F.try_to_timestamp(F.col("purchase_date"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    typed = rows.select("*", ts.alias("purchase_ts"), purchase_day("purchase_date").alias("purchase_day"))
    bad_date = F.col("purchase_ts").isNull() | F.col("purchase_day").isNull()
    clean = typed.where(~bad_date).select(
        *ORDER_COLUMNS[:-1], F.col("item_price").cast("decimal(18,2)").alias("item_price")
    )
    bad = typed.where(bad_date).select(*rows.columns, F.lit("unparsable purchase_date").alias("reason"))
    written, _ = publish_load(spark, target or work_path(spark, "order_report"), clean, bad, "purchase_day",
                              {"table": "order_report"})
    return written


def ingest_storage_fees(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Storage rows with the charge month as a date; files mixing months (or unparsable) rejected whole."""
    rows = read_table(spark, root, "storage_fees")
    months = storage_file_months(rows)
    rejected = months.where(F.col("mixed") | (F.col("bad_rows") > 0))
    kept = rows.join(rejected.select("file_name"), "file_name", "left_anti")
    clean = kept.select(
        "file_name", "asin", "fulfillment_center", month_start("month_of_charge").alias("month"),
        F.col("estimated_monthly_storage_fee").cast("decimal(18,4)").alias("storage_fee"),
    )
    report = rejected.withColumn("reason", F.when(F.col("mixed"), "mixed months").otherwise("unparsable month"))
    written, _ = publish_load(spark, target or work_path(spark, "storage_fees"), clean, report, "month",
                              {"table": "storage_fees"})
    return written


def ingest_fee_previews(spark: SparkSession, root: str) -> DataFrame:
    """Fee preview lines with the columns the fee refresh needs; repeats kept."""
    return fee_report_rows(read_table(spark, root, "fee_previews"))


def report_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed report file of every kind, with the date or period its name carries."""
    def files(table: str, column: str, kind: str) -> DataFrame:
        t = read_table(spark, root, table, [column])
        return t.groupBy(F.col(column).alias("file_name")).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(kind))

    parts = [
        files("term_snapshots", "file_name", "search_term"),
        files("settlement_rows", "batch", "transaction"),
        files("storage_fees", "file_name", "storage"),
        files("fee_previews", "file_name", "fee_preview"),
        files("sku_ad_spend", "file_name", "sku_ad_spend"),
    ]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    start, end = filename_period("file_name")
    name_date = F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    dated = F.col("kind").isin("search_term", "sku_ad_spend")
    is_txn = F.col("kind") == "transaction"
    return allf.groupBy("file_name").agg(F.first("kind").alias("kind"), F.sum("rows").cast("bigint").alias("rows")).select(
        "file_name", "kind",
        F.when(dated, name_date).alias("name_date"),
        F.when(is_txn, start).alias("period_start"),
        F.when(is_txn, end).alias("period_end"),
        "rows",
    )
