"""Transaction, storage, fee and ad-spend ledgers per catalog product.

Facts are aggregated to one row per key before they meet the catalog, so the
catalog join works on small per-key totals. Totals are kept per key, apart
from the catalog view, so a product added to the catalog later still gets
its history, and two catalog rows sharing a key each show the full value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import filename_period, month_start, parse_amount, parse_whole_number, referral_rate

CATALOG_KEYS = ["row_no", "sid", "asin", "sku"]
COUNTED_TYPES = ["Order", "Refund"]


def _zero(c: str, t: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)


# --- settlement transactions --------------------------------------------------


def counted_transactions(rows: DataFrame) -> DataFrame:
    """Order and refund rows with a SKU, amounts parsed (',' grouping; blank as 0).

    Preamble lines have no type and repeated header lines have type 'type',
    so neither qualifies.
    """
    return rows.where(F.col("type").isin(COUNTED_TYPES) & F.col("sku").isNotNull()).select(
        "batch",
        "sku",
        "type",
        F.coalesce(parse_whole_number("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(parse_amount("product_sales"), F.lit(0)).cast("decimal(18,2)").alias("product_sales"),
        F.coalesce(parse_amount("total"), F.lit(0)).cast("decimal(18,2)").alias("total"),
    )


def totals_by_type(rows: DataFrame) -> DataFrame:
    """Quantity, product sales and total per (batch, sku, type)."""
    return counted_transactions(rows).groupBy("batch", "sku", "type").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("product_sales").cast("decimal(18,2)").alias("product_sales"),
        F.sum("total").cast("decimal(18,2)").alias("total"),
    )


def batch_sku_net(rows: DataFrame) -> DataFrame:
    """Per (batch, sku) with at least one order: refunds netted into sales and revenue.

    Refund amounts arrive negative and are added. A (batch, sku) with refunds
    only is dropped, so results depend on file boundaries.
    """
    t = counted_transactions(rows)
    is_order = F.col("type") == "Order"
    agg = t.groupBy("batch", "sku").agg(
        F.sum("product_sales").cast("decimal(18,2)").alias("total_sales"),
        F.sum("total").cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.when(is_order, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce(F.sum(F.when(~is_order, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned"),
        F.count(F.when(is_order, 1)).alias("orders"),
    )
    return agg.where(F.col("orders") > 0).drop("orders")


def sku_totals(net: DataFrame) -> DataFrame:
    """Running totals per sku over the batches in `net`."""
    return net.groupBy("sku").agg(
        F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"),
        F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("sold").cast("bigint").alias("sold"),
        F.sum("returned").cast("bigint").alias("returned"),
    )


def accumulate(previous: DataFrame | None, batch: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Adds a batch of per-key totals to previous totals; keys from either side survive."""
    both = batch if previous is None else previous.select(*keys, *measures).unionByName(batch.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in measures.items()])


TRANSACTION_MEASURES = {
    "total_sales": "decimal(18,2)", "total_revenue": "decimal(18,2)", "sold": "bigint", "returned": "bigint",
}
STORAGE_MEASURES = {"storage_fee": "decimal(18,4)"}


def transaction_view(catalog: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per catalog row, totals matched on sku, 0 where there are none."""
    joined = catalog.select(*CATALOG_KEYS).join(totals, "sku", "left")
    return joined.select(*CATALOG_KEYS, *[_zero(c, t) for c, t in TRANSACTION_MEASURES.items()])


# --- storage fees ---------------------------------------------------------------


def storage_file_months(storage: DataFrame) -> DataFrame:
    """Per storage file: least and greatest charge month, whether they differ, row counts."""
    m = month_start("month_of_charge")
    return storage.groupBy("file_name").agg(
        F.min(m).alias("first_month"),
        F.max(m).alias("last_month"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(m.isNull(), 1)).cast("bigint").alias("bad_rows"),
    ).select(
        "file_name", "first_month", "last_month",
        F.coalesce(F.col("first_month") != F.col("last_month"), F.lit(False)).alias("mixed"),
        "rows", "bad_rows",
    )


def storage_by_file_asin(storage: DataFrame) -> DataFrame:
    """Storage fee per (file, asin), all fulfilment centres summed."""
    return storage.where(F.col("asin").isNotNull()).groupBy("file_name", "asin").agg(
        F.coalesce(F.sum("estimated_monthly_storage_fee"), F.lit(0)).cast("decimal(18,4)").alias("storage_fee"),
        F.count(F.lit(1)).cast("bigint").alias("centres"),
    )


def accepted_storage_rows(storage: DataFrame) -> DataFrame:
    """Rows of files that carry exactly one parsable charge month."""
    months = storage_file_months(storage).where(~F.col("mixed") & (F.col("bad_rows") == 0))
    return storage.join(months.select("file_name"), "file_name", "left_semi")


def asin_storage_totals(storage: DataFrame) -> DataFrame:
    return storage.groupBy("asin").agg(
        F.coalesce(F.sum("estimated_monthly_storage_fee"), F.lit(0)).cast("decimal(18,4)").alias("storage_fee")
    )


def storage_view(catalog: DataFrame, totals: DataFrame) -> DataFrame:
    joined = catalog.select("row_no", "sid", "asin").join(totals, "asin", "left")
    return joined.select("row_no", "sid", "asin", _zero("storage_fee", "decimal(18,4)"))


# --- fee previews -----------------------------------------------------------------


def fee_report_rows(fees: DataFrame) -> DataFrame:
    """The columns the fee refresh needs, renamed."""
    return fees.select(
        "file_name", "sku", "asin",
        F.col("sales_price").cast("decimal(18,2)").alias("sales_price"),
        F.col("estimated_referral_fee_per_unit").cast("decimal(18,2)").alias("referral"),
        F.col("expected_fulfillment_fee_per_unit").cast("decimal(18,2)").alias("fulfillment"),
    )


def one_row_per_asin(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Greatest price, then greater referral, then greater fulfilment per asin; nulls lowest."""
    keys = (by or []) + ["asin"]
    best = report.groupBy(*keys).agg(F.max(F.struct("sales_price", "referral", "fulfillment")).alias("b"))
    return best.select(*keys, "b.sales_price", "b.referral", "b.fulfillment")


def merge_fees(previous: DataFrame | None, report: DataFrame, as_of) -> DataFrame:
    """Fees per asin: a new price sets price, referral rate and date; a new fulfilment fee sets only that fee."""
    new = one_row_per_asin(report.where(F.col("asin").isNotNull())).select(
        "asin",
        F.col("sales_price").alias("new_price"),
        F.col("referral").alias("new_referral"),
        F.col("fulfillment").alias("new_fulfillment"),
    )
    if previous is None:
        kept = {"current_price": "decimal(18,2)", "fulfillment": "decimal(18,2)", "referral_rate": "double", "update_date": "date"}
        j = new.select("*", *[F.lit(None).cast(t).alias(c) for c, t in kept.items()])
    else:
        j = previous.join(new, "asin", "full")
    priced = F.col("new_price").isNotNull()
    return j.select(
        "asin",
        F.when(priced, F.col("new_price")).otherwise(F.col("current_price")).cast("decimal(18,2)").alias("current_price"),
        F.coalesce("new_fulfillment", "fulfillment").cast("decimal(18,2)").alias("fulfillment"),
        F.when(priced, referral_rate("new_referral", "new_price")).otherwise(F.col("referral_rate")).alias("referral_rate"),
        F.when(priced, F.lit(as_of).cast("date")).otherwise(F.col("update_date")).alias("update_date"),
    )


def fee_view(catalog: DataFrame, fees: DataFrame) -> DataFrame:
    """The fees of each catalog row by its asin, nulls without any."""
    return catalog.select("row_no", "sid", "asin").join(fees, "asin", "left").select(
        "row_no", "sid", "asin", "current_price", "fulfillment", "referral_rate", "update_date"
    )


# --- advertised-product spend -----------------------------------------------------


def sku_spend(ads: DataFrame) -> DataFrame:
    return ads.groupBy("advertised_sku").agg(
        F.coalesce(F.sum("total_spend"), F.lit(0)).cast("decimal(18,2)").alias("ad_spend"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.countDistinct("file_name").cast("bigint").alias("files"),
    )


def ad_spend_view(catalog: DataFrame, ads: DataFrame) -> DataFrame:
    spend = ads.groupBy(F.col("advertised_sku").alias("sku")).agg(F.sum("total_spend").alias("ad_spend"))
    joined = catalog.select(*CATALOG_KEYS).join(spend, "sku", "left")
    return joined.select(*CATALOG_KEYS, _zero("ad_spend", "decimal(18,2)"))


# --- file names -------------------------------------------------------------------


def batch_periods(rows: DataFrame) -> DataFrame:
    """Per settlement batch: the period its name carries, its length in days, its rows."""
    start, end = filename_period("batch")
    per = rows.groupBy("batch").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return per.select(
        "batch", start.alias("period_start"), end.alias("period_end"),
        (F.datediff(end, start) + 1).cast("bigint").alias("days"), "rows",
    )
