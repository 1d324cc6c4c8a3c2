"""Units per asin and day kept current while order lines stream in.

A streaming aggregation keeps the running units per (asin, day) in the
checkpoint's state store, so a late line for an old day updates that day
whatever its lateness (no watermark: order reports are re-downloaded and
old days do change). Each batch writes only its changed rows, and from time
to time they are merged into a new version of the whole table. Readers take the
newest version and the changes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.orders import daily_units
from shelfwise.session import work_path
from shelfwise.sinks.versions import VersionedTable
from shelfwise.sources import stream_table
from shelfwise.streaming.runner import path_exists, previous_version, run_available, write_partitions

# Batches from one merge to the next.
MERGED_EVERY = 32
UNITS_SCHEMA = "asin string, day date, units bigint"


def current_units(spark: SparkSession, base: str, merged: int | None) -> DataFrame:
    """Units per (asin, day): version `merged` of the whole table, which holds the batches before that number, with later changes put in."""
    rows = spark.createDataFrame([], f"{UNITS_SCHEMA}, batch_id bigint")
    if path_exists(spark, f"{base}/changes"):
        rows = spark.read.schema(rows.schema).parquet(f"{base}/changes").where(F.col("batch_id") >= (merged or 0))
    if merged is not None:
        rows = rows.unionByName(VersionedTable(spark, f"{base}/table").read("units", merged).withColumn("batch_id", F.lit(-1).cast("bigint")))
    return rows.groupBy("asin", "day").agg(F.max_by("units", "batch_id").alias("units"))


def upsert(changed: DataFrame, batch_id: int, base: str) -> None:
    """Keeps the batch's changed rows; every MERGED_EVERY batches also a new version of the whole table."""
    spark = changed.sparkSession
    write_partitions(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{base}/changes", ["batch_id"])
    if (batch_id + 1) % MERGED_EVERY == 0:
        store = VersionedTable(spark, f"{base}/table")
        store.commit({"units": current_units(spark, base, previous_version(store, batch_id))}, {"batch_id": batch_id}, version=batch_id + 1)


def daily_units_stream(spark: SparkSession, root: str, target: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams order lines, upserts units per (asin, day), and returns the published table."""
    base = target or work_path(spark, "daily_units_stream")
    lines = stream_table(spark, root, "order_report", max_files_per_trigger)
    run_available(daily_units(lines), lambda batch, batch_id: upsert(batch, batch_id, base), f"{base}/_checkpoint", output_mode="update")
    return current_units(spark, base, VersionedTable(spark, f"{base}/table").latest())
