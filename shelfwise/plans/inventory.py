"""Stock and shipment-queue reports from the hand-kept inventory sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import inventory as inv
from shelfwise.session import work_path
from shelfwise.sinks.versions import VersionedTable
from shelfwise.sources import read_table


def _queue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipment_queue", ["row_no", "shipment_id", "type", "status"])


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipment_lines", ["shipment_id", "sku", "cases"])


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids, sizes and weights with blanks as empty text."""
    return inv.product_catalog(read_table(spark, root, "inventory_sheet"))


def pending_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Outbound shipments still waiting to be deducted."""
    return inv.pending_shipments(_queue(spark, root)).select("row_no", "shipment_id")


def pending_shipment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Pending shipments expanded to their sku and case lines."""
    return inv.pending_lines(_queue(spark, root), _lines(spark, root))


def shipped_cases_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Cases per sku across pending shipments."""
    return inv.shipped_cases(inv.pending_lines(_queue(spark, root), _lines(spark, root)))


def stock_after_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand per catalog row after deducting pending shipments."""
    stock = read_table(spark, root, "inventory_sheet", ["row_no", "sku", "on_hand"])
    return inv.deduct_stock(stock, inv.shipped_cases(inv.pending_lines(_queue(spark, root), _lines(spark, root))))


def shipment_queue_update(spark: SparkSession, root: str) -> DataFrame:
    """The queue with every row marked processed."""
    return inv.mark_processed(_queue(spark, root))


def commit_inventory_update(spark: SparkSession, root: str, target: str) -> int:
    """Writes the new stock and the processed queue together as one version of `target`.

    Running it again on the committed queue deducts nothing more, since no row is pending.
    """
    stock = stock_after_shipments(spark, root)
    queue = shipment_queue_update(spark, root)
    return VersionedTable(spark, target).commit({"stock": stock, "queue": queue}, {"job": "inventory_update"})


def committed_stock(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Commits the new stock together with the processed queue and returns the stock."""
    target = target or work_path(spark, "inventory")
    return VersionedTable(spark, target).read("stock", commit_inventory_update(spark, root, target))


def committed_queue(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Commits the processed queue together with the new stock and returns the queue."""
    target = target or work_path(spark, "inventory")
    return VersionedTable(spark, target).read("queue", commit_inventory_update(spark, root, target))
