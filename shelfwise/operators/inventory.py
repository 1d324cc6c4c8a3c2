"""Stock on hand, the outbound shipment queue and its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROCESSED = "Update"


def pending_shipments(queue: DataFrame) -> DataFrame:
    """Queue rows of type exactly 'Shipping' whose status is null (a space is not null)."""
    return queue.where((F.col("type") == "Shipping") & F.col("status").isNull())


def pending_lines(queue: DataFrame, lines: DataFrame) -> DataFrame:
    """Pending queue rows expanded to their (sku, cases) lines; an id without lines stays once."""
    pending = pending_shipments(queue).select("row_no", "shipment_id")
    return pending.join(lines.select("shipment_id", "sku", "cases"), "shipment_id", "left").select(
        "row_no", "shipment_id", "sku", F.col("cases").cast("decimal(18,4)").alias("cases")
    )


def shipped_cases(expanded: DataFrame) -> DataFrame:
    """Cases per sku; an id queued twice counts twice; lines without sku drop out."""
    return expanded.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.coalesce(F.sum("cases"), F.lit(0)).cast("decimal(18,4)").alias("cases"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def deduct_stock(stock: DataFrame, shipped: DataFrame) -> DataFrame:
    """On hand (null as 0) minus cases shipped; may go negative; unknown skus change nothing."""
    j = stock.select("row_no", "sku", "on_hand").join(
        shipped.select("sku", F.col("cases").alias("shipped")), "sku", "left"
    )
    return j.select(
        "row_no", "sku",
        (F.coalesce("on_hand", F.lit(0)) - F.coalesce("shipped", F.lit(0))).cast("decimal(18,4)").alias("on_hand"),
    )


def mark_processed(queue: DataFrame) -> DataFrame:
    """Every queue row marked processed, whatever its type, status or lines."""
    return queue.select("row_no", "shipment_id", "type", F.lit(PROCESSED).alias("status"))


def product_catalog(inventory: DataFrame) -> DataFrame:
    """Ids, sizes and weights with blanks as empty text; no de-duplication."""
    text = ["sid", "asin", "sku", "fid", "length", "width", "height", "case_weight"]
    return inventory.select("row_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text])
