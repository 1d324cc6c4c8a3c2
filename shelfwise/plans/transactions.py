"""Reports on transactions of overlapping downloads, each day counted once: the transactions themselves,
fulfilment fees, profit by month, and orders set against their settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import month_start, purchase_day
from shelfwise.operators import gates
from shelfwise.operators import transactions as tx
from shelfwise.plans.ingest import SETTLEMENT_COLUMNS, publish_load
from shelfwise.session import work_path
from shelfwise.sources import read_table


def _judged(spark: SparkSession, root: str) -> DataFrame:
    batches = gates.transaction_batches(read_table(spark, root, "settlement_rows", ["batch"]))
    return tx.judged_lines(spark, read_table(spark, root, "settlement_rows"), batches)


def _once(spark: SparkSession, root: str) -> DataFrame:
    return tx.counted_lines(_judged(spark, root))


def transactions_once(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every transaction once, although the periods of the downloaded files overlap.

    Each day comes from one file, the one with the longest period around it.
    Lines that no file's period can count are written beside the result, as its
    quarantine table with the reason: above all, those dated outside the period
    that their own file names.
    """
    judged = _judged(spark, root)
    left_out = judged.where(F.col("reason").isNotNull()).select(*SETTLEMENT_COLUMNS, "day", "reason")
    written, _ = publish_load(spark, target or work_path(spark, "transactions_once"), tx.counted_lines(judged), left_out, "day", {"table": "transactions"})
    return written


def fulfilment_fee_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU, fulfilment fees charged on orders against those of the newest fee preview that states one."""
    orders = _once(spark, root).where((F.col("type") == "Order") & (F.col("fulfillment") == "Amazon") & F.col("sku").isNotNull())
    charged = orders.groupBy("sku").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        (-F.coalesce(F.sum("fba_fees"), F.lit(0))).cast("decimal(18,2)").alias("charged_fees"))
    fee = F.col("expected_fulfillment_fee_per_unit").cast("decimal(18,2)")
    previews = read_table(spark, root, "fee_previews", ["file_name", "sku", "expected_fulfillment_fee_per_unit"])
    expected = previews.where(fee.isNotNull()).groupBy("sku").agg(F.max(F.struct("file_name", fee.alias("fee")))["fee"].alias("expected_per_unit"))
    expected_fees = (F.col("units") * F.col("expected_per_unit")).cast("decimal(18,2)")
    return charged.join(expected, "sku", "left").select(
        "sku", "units", "charged_fees", "expected_per_unit", expected_fees.alias("expected_fees"),
        (F.col("charged_fees") - expected_fees).cast("decimal(18,2)").alias("overcharge"))


def _monthly_settlements(transactions: DataFrame) -> DataFrame:
    kind = F.col("type")
    return transactions.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum(F.when(kind == "Order", F.col("product_sales"))).alias("sales"),
        F.sum(F.when(kind == "Refund", F.col("product_sales"))).alias("refunds"),
        F.sum(F.when(kind != "Transfer", F.col("total"))).alias("revenue"))


def _monthly_storage(storage: DataFrame) -> DataFrame:
    """Fees of each month from the greatest file whose latest charge month it is."""
    per = storage.withColumn("month", month_start("month_of_charge")).where(F.col("month").isNotNull()).groupBy("file_name", "month").agg(
        F.sum("estimated_monthly_storage_fee").alias("storage_fee"))
    latest = per.groupBy("file_name").agg(F.max(F.struct("month", "storage_fee")).alias("last")).select("file_name", "last.*")
    return latest.groupBy("month").agg(F.max_by("storage_fee", "file_name").alias("storage_fee"))


def spread_over_months(spend: DataFrame) -> DataFrame:
    """month, ad_spend: each amount dealt evenly over the days start_date to end_date, and those days added up by month.

    An amount whose end lies before its start falls on its start. Amounts of the
    same days are added first, as exact decimals, so a month holds few numbers.
    """
    end = F.greatest("start_date", "end_date")
    spans = spend.groupBy("start_date", end.alias("end_date")).agg(F.coalesce(F.sum("total_spend"), F.lit(0)).alias("amount"))
    months = spans.withColumn("month", F.explode(F.expr("sequence(trunc(start_date, 'month'), trunc(end_date, 'month'), interval 1 month)")))
    days = F.date_diff(F.least("end_date", F.last_day("month")), F.greatest("start_date", "month")) + 1
    share = F.col("amount").cast("double") * days / (F.date_diff("end_date", "start_date") + 1)
    return months.groupBy("month").agg(F.sum(share).alias("ad_spend"))


def monthly_profit_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: settled revenue less storage fees and advertising, with sales and refunds shown apart.

    A month that one of the three sources lacks counts 0 for it and is not complete.
    """
    sources = [_monthly_settlements(_once(spark, root)),
               _monthly_storage(read_table(spark, root, "storage_fees", ["file_name", "month_of_charge", "estimated_monthly_storage_fee"])),
               spread_over_months(read_table(spark, root, "sku_ad_spend", ["start_date", "end_date", "total_spend"]))]
    settled, stored, advertised = (s.withColumn(f"has_{i}", F.lit(True)) for i, s in enumerate(sources))
    joined = settled.join(stored, "month", "full").join(advertised, "month", "full")
    amount = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    out = joined.select("month", *[amount(c, "decimal(18,2)") for c in ("sales", "refunds", "revenue")], amount("storage_fee", "decimal(18,4)"),
                        amount("ad_spend", "double"), F.coalesce(F.col("has_0") & F.col("has_1") & F.col("has_2"), F.lit(False)).alias("complete"))
    net = F.col("revenue").cast("double") - F.col("storage_fee").cast("double") - F.col("ad_spend")
    return out.select("month", "sales", "refunds", "revenue", "storage_fee", "ad_spend", net.alias("net"), "complete")


def order_settlement_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose units sold and units paid for differ, and how.

    'no order': paid, but no order line counts; 'unsettled': ordered, never paid;
    'short' and 'over': fewer or more units paid than ordered. Repeated order
    lines count once, cancelled ones not at all.
    """
    lines = read_table(spark, root, "order_report").where(F.col("order_id").isNotNull() & ~F.col("order_status").eqNullSafe("Cancelled")).distinct()
    ordered = lines.groupBy("order_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("ordered"), F.min(purchase_day("purchase_date")).alias("purchase_day"))
    paid = _once(spark, root).where((F.col("type") == "Order") & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("settled"), F.sum("total").alias("total"))
    both = ordered.join(paid, "order_id", "full").withColumns({
        "ordered_units": F.coalesce("ordered", F.lit(0)).cast("bigint"), "settled_units": F.coalesce("settled", F.lit(0)).cast("bigint")})
    status = (F.when(F.col("ordered").isNull(), "no order").when(F.col("settled").isNull(), "unsettled")
              .when(F.col("settled_units") < F.col("ordered_units"), "short").otherwise("over"))
    return both.where("ordered_units <> settled_units").select(
        "order_id", status.alias("status"), "purchase_day", "ordered_units", "settled_units", F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("settled_total"))


def restated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that two files with shared days hold a different number of times: lines added, dropped or corrected.

    Equal lines of a file are counted first. Each count then meets those of every
    file whose period shares its day, so no line is compared with another one.
    """
    batches = gates.transaction_batches(read_table(spark, root, "settlement_rows", ["batch"]))
    line = [c for c in tx.TRANSACTION_COLUMNS if c not in ("batch", "day", "fulfillment")]
    dated = sorted((b.batch, b.period_start, b.period_end) for b in batches if b.period_start and b.period_end and b.period_start <= b.period_end)
    shared = [(a[0], b[0], max(a[1], b[1]), min(a[2], b[2])) for i, a in enumerate(dated) for b in dated[i + 1:] if max(a[1], b[1]) <= min(a[2], b[2])]
    sides = [(side, *pair) for pair in shared for side in pair[:2]]
    pairs = spark.createDataFrame(sides, "batch string, batch_a string, batch_b string, low date, high date")
    readable = tx.settlement_checks(read_table(spark, root, "settlement_rows")).where("reason IS NULL")
    typed = tx.typed_lines(readable.withColumn("day", tx.utc_day(F.col("_ts"))))
    copies = typed.groupBy("batch", "day", *line).agg(F.count("*").alias("copies"))
    met = copies.join(pairs, "batch").where(F.col("day").between(F.col("low"), F.col("high")))
    of = lambda side: F.coalesce(F.sum(F.when(F.col("batch") == F.col(side), F.col("copies"))), F.lit(0)).cast("bigint")
    return met.groupBy("batch_a", "batch_b", *line).agg(of("batch_a").alias("copies_a"), of("batch_b").alias("copies_b")).where("copies_a <> copies_b")
