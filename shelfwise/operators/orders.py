"""Order lines: valid sales, units per day, the ASIN-by-day matrix, promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import purchase_day, strip_text

MAIN_CHANNEL = "Amazon.com"


def valid_orders(orders: DataFrame, channel: str = MAIN_CHANNEL) -> DataFrame:
    """Lines on the main storefront that are not cancelled; a null status passes."""
    return orders.where(
        (F.col("sales_channel") == channel) & ~F.col("order_status").eqNullSafe("Cancelled")
    ).withColumn("purchase_day", purchase_day("purchase_date"))


def valid_order_lines(orders: DataFrame) -> DataFrame:
    return valid_orders(orders).select(
        "order_id", "purchase_day", "order_status", "asin", "sku", "quantity",
        F.col("item_price").cast("decimal(18,2)").alias("item_price"),
    )


def daily_units(orders: DataFrame) -> DataFrame:
    """Units per (asin, purchase day) over valid lines; repeated lines count each time."""
    v = valid_orders(orders).where(F.col("asin").isNotNull())
    return v.groupBy("asin", F.col("purchase_day").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")
    )


def observed_days(daily: DataFrame) -> list:
    """The pivot labels: days with at least one row, ascending. Lines with an unreadable date have none."""
    return sorted(r.day for r in daily.where(F.col("day").isNotNull()).select("day").distinct().collect())


def pivot_daily_units(daily: DataFrame, days: list) -> DataFrame:
    """One row per asin, one bigint column per day (yyyy-MM-dd), 0 where absent."""
    labels = [d.isoformat() for d in days]
    wide = (
        daily.withColumn("label", F.date_format("day", "yyyy-MM-dd"))
        .groupBy("asin")
        .pivot("label", labels)
        .agg(F.sum("units"))
    )
    return wide.select("asin", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c) for c in labels])


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Lines and units per purchase day, channel and status, all lines included."""
    return orders.groupBy(
        purchase_day("purchase_date").alias("day"), "sales_channel", "order_status"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def stripped_promotions(promotions: DataFrame) -> DataFrame:
    """Promotion rows with order id and asin stripped of surrounding white space."""
    return promotions.select("row_no", strip_text("order_id").alias("order_id"), strip_text("asin").alias("asin"))


def match_promotion_orders(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each promotion row with its valid order lines on (order id, asin); unmatched rows once."""
    lines = valid_order_lines(orders).select("order_id", "asin", "purchase_day", "order_status", "quantity", "item_price")
    wanted = stripped_promotions(promotions)
    # Only lines of promoted orders need to meet the (small) promotion table.
    lines = lines.join(wanted.select("order_id", "asin").distinct(), ["order_id", "asin"], "left_semi")
    return wanted.join(lines, ["order_id", "asin"], "left").select(
        "row_no", "order_id", "asin", "purchase_day", "order_status", "quantity", "item_price"
    )


def promotion_share(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per asin: valid units, units on promotion pairs (each pair counted once), and their share."""
    pairs = stripped_promotions(promotions).select("order_id", "asin").distinct().withColumn("promo", F.lit(True))
    lines = valid_orders(orders).where(F.col("asin").isNotNull()).select("order_id", "asin", "quantity")
    flagged = lines.join(pairs, ["order_id", "asin"], "left")
    agg = flagged.groupBy("asin").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(F.col("promo"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("promo_units"),
    )
    return agg.withColumn(
        "promo_share", F.when(F.col("units") != 0, F.col("promo_units").cast("double") / F.col("units").cast("double"))
    )
