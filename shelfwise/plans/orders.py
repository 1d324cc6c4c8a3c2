"""Order-line reports: valid sales, units per day, the sales matrix, promotions, stock cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import orders as od
from shelfwise.operators.inventory import deduct_stock, pending_lines, shipped_cases
from shelfwise.sources import read_table

ORDERS = "order_report"
PROMOTIONS = "promo_orders"
ORDER_COLUMNS = ["order_id", "purchase_date", "order_status", "sales_channel", "asin", "sku", "quantity", "item_price"]
DEFAULT_END_DAY = dt.date(2026, 7, 26)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDERS, ORDER_COLUMNS)


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines on the main storefront that are not cancelled, with their purchase day."""
    return od.valid_order_lines(_orders(spark, root))


def daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per asin and purchase day."""
    return od.daily_units(_orders(spark, root))


def sales_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Asin by day grid of units; one column per observed day, ascending."""
    daily = od.daily_units(_orders(spark, root))
    return od.pivot_daily_units(daily, od.observed_days(daily))


def order_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Lines and units per day, channel and status over all order lines."""
    return od.order_status_daily(_orders(spark, root))


def promotion_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Promotion rows matched to their valid order lines."""
    return od.match_promotion_orders(read_table(spark, root, PROMOTIONS, ["row_no", "order_id", "asin"]), _orders(spark, root))


def promotion_order_share(spark: SparkSession, root: str) -> DataFrame:
    """Per asin, the share of valid units that came from promotion orders."""
    return od.promotion_share(read_table(spark, root, PROMOTIONS, ["row_no", "order_id", "asin"]), _orders(spark, root))


def approx_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per asin and purchase day among valid lines.

    The count is exact: an (asin, day) holds few orders, and there a single
    HyperLogLog register collision is already an error of several percent.
    Spark plans the distinct count as two aggregations, the first on
    (asin, day, order_id), so no group is gathered in one task.
    """
    v = od.valid_orders(_orders(spark, root)).where(F.col("asin").isNotNull())
    return v.groupBy("asin", F.col("purchase_day").alias("day")).agg(
        F.count_distinct("order_id").cast("double").alias("orders")
    )


def stock_cover(spark: SparkSession, root: str, end_day: dt.date = DEFAULT_END_DAY) -> DataFrame:
    """Days of stock left per catalog row: stock after pending shipments over 28-day unit sales."""
    stock = read_table(spark, root, "inventory_sheet", ["row_no", "sku", "on_hand"])
    lines = pending_lines(read_table(spark, root, "shipment_queue"), read_table(spark, root, "shipment_lines"))
    after = deduct_stock(stock, shipped_cases(lines))
    start = end_day - dt.timedelta(days=27)
    recent = od.valid_orders(_orders(spark, root)).where(
        F.col("purchase_day").between(F.lit(start), F.lit(end_day)) & F.col("sku").isNotNull()
    )
    units = recent.groupBy("sku").agg(F.sum("quantity").alias("units_28d"))
    j = after.join(units, "sku", "left").select(
        "row_no", "sku", "on_hand", F.coalesce("units_28d", F.lit(0)).cast("bigint").alias("units_28d")
    )
    return j.withColumn(
        "days_of_cover",
        F.when(F.col("units_28d") != 0, F.col("on_hand").cast("double") / (F.col("units_28d").cast("double") / 28.0)),
    )


def stock_reorder_list(spark: SparkSession, root: str, end_day: dt.date = DEFAULT_END_DAY, lead_days: int = 30) -> DataFrame:
    """Catalog rows whose stock runs out within the lead time, with the whole cases that would cover it.

    A SKU's case size is that of its latest shipment line. Without one, stock
    counts as in `stock_cover` and no number of cases is given.
    """
    sized = read_table(spark, root, "shipment_lines", ["sku", "units_per_case", "ship_date"]).where("units_per_case > 0")
    cases = sized.groupBy("sku").agg(F.max(F.struct("ship_date", "units_per_case"))["units_per_case"].alias("units_per_case"))
    stock = stock_cover(spark, root, end_day).where("units_28d > 0").join(cases, "sku", "left")
    in_units = F.col("on_hand").cast("double") * F.col("units_per_case") / (F.col("units_28d") / 28.0)
    short = stock.withColumn("days_of_cover", F.coalesce(in_units, "days_of_cover")).where(F.col("days_of_cover") < lead_days)
    # In ten-thousandths of a unit over 28 days, so that whole numbers decide how many cases are enough.
    missing = F.lit(lead_days * 10_000) * F.col("units_28d") - (F.col("on_hand") * 10_000).cast("bigint") * F.col("units_per_case") * 28
    per_case = F.col("units_per_case") * 280_000
    counted = short.withColumn("missing", missing).withColumn("per_case", per_case)
    return counted.select("row_no", "sku", "on_hand", "units_28d", "units_per_case", "days_of_cover",
                          F.expr("(missing + per_case - 1) div per_case").alias("cases_to_ship"))


def promotion_cost_by_order(spark: SparkSession, root: str) -> DataFrame:
    """What promotions cost on each order against what the order sold for.

    Reports overlap and later ones correct earlier ones, so an item counts only from the greatest file that holds it.
    """
    lines = read_table(spark, root, "promotion_discounts")
    newest = lines.groupBy("shipment_item_id").agg(F.max("file_name").alias("file_name"))
    counted = lines.join(newest, ["shipment_item_id", "file_name"], "left_semi").distinct()
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
    costs = counted.groupBy("order_id").agg(F.count_distinct("promotion_id").alias("promotions"), (zero("item_discount") + zero("ship_discount")).cast("decimal(18,2)").alias("discount"))
    sold = read_table(spark, root, ORDERS).where(~F.col("order_status").eqNullSafe("Cancelled")).join(costs.select("order_id"), "order_id", "left_semi").distinct()
    sales = sold.groupBy("order_id").agg(F.sum("item_price").alias("sold"))
    kept = od.stripped_promotions(read_table(spark, root, PROMOTIONS, ["row_no", "order_id", "asin"])).select("order_id").distinct().withColumn("kept", F.lit(True))
    joined = costs.join(sales, "order_id", "left").join(kept, "order_id", "left").withColumn("sales", F.coalesce("sold", F.lit(0)).cast("decimal(18,2)"))
    share = F.when(F.col("sales") != 0, F.col("discount").cast("double") / F.col("sales").cast("double"))
    return joined.select("order_id", "promotions", "discount", "sales", share.alias("discount_share"), F.coalesce("kept", F.lit(False)).alias("hand_kept"))


def products_bought_together(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least min_orders orders, and more than chance would have it (lift above 1)."""
    held = (od.valid_orders(_orders(spark, root)).where("quantity > 0 AND order_id IS NOT NULL AND asin IS NOT NULL").select("order_id", "asin").distinct())
    orders = held.groupBy("asin").agg(F.count("*").alias("orders"))
    everything = held.agg(F.count_distinct("order_id")).first()[0]
    # Only orders with several products can hold a pair.
    several = held.join(held.groupBy("order_id").agg(F.count("*").alias("products")).where("products > 1"), "order_id", "left_semi")
    pairs = (several.withColumnRenamed("asin", "asin_a").join(several.withColumnRenamed("asin", "asin_b"), "order_id").where("asin_a < asin_b")
             .groupBy("asin_a", "asin_b").agg(F.count("*").alias("orders_both")).where(F.col("orders_both") >= min_orders))
    counted = (pairs.join(orders.select(F.col("asin").alias("asin_a"), F.col("orders").alias("orders_a")), "asin_a")
               .join(orders.select(F.col("asin").alias("asin_b"), F.col("orders").alias("orders_b")), "asin_b"))
    together, apart = F.col("orders_both") * F.lit(everything), F.col("orders_a") * F.col("orders_b")
    return counted.where(together > apart).select("asin_a", "asin_b", "orders_both", "orders_a", "orders_b", (together.cast("double") / apart).alias("lift"))


def demand_forecast(spark: SparkSession, root: str, last_day: dt.date = dt.date(2026, 7, 12), days: int = 14) -> DataFrame:
    """Units of each product that customers will probably order on each of the `days` after last_day.

    A product's level is its mean per day over the last four weeks. The days of the
    week share it out as all products together sold over eight weeks, since a single
    product sells too little to show a week of its own. Later orders play no part.
    """
    sold = od.daily_units(_orders(spark, root)).where(F.col("day") <= F.lit(last_day))
    since = lambda n: F.col("day") > F.lit(last_day - dt.timedelta(days=n))
    levels = sold.groupBy("asin").agg((F.coalesce(F.sum(F.when(since(28), F.col("units"))), F.lit(0)) / 28.0).alias("level"))
    by_weekday = {r.weekday: max(r.units, 0) for r in sold.where(since(56)).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("units")).collect()}
    total = sum(by_weekday.values())
    coming = [last_day + dt.timedelta(days=i) for i in range(1, days + 1)]
    shares = [(day, 7 * by_weekday.get(day.weekday(), 0) / total if total else 1.0) for day in coming]
    ahead = F.explode(F.array(*[F.struct(F.lit(day).alias("day"), F.lit(share).alias("share")) for day, share in shares])).alias("ahead")
    return levels.select("asin", "level", ahead).select("asin", "ahead.day", F.greatest(F.col("level") * F.col("ahead.share"), F.lit(0.0)).alias("units"))
