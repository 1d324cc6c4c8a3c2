"""Small helpers for metadata built on the driver, and for dealing out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows dealt to one partition: a task that groups and sorts them needs a few hundred MB at most.
PARTITION_ROWS = 150_000
# Up to so many partitions, tasks write their rows out as they come. Beyond, Spark first gathers them in memory.
MOST_PARTITIONS = 200


def metadata_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A frame of driver-side metadata, such as one row per file, of which every task gets a copy.

    Spark does not know the size of a frame made from a list. Left to itself, it
    would shuffle the table that the frame is joined to, by a few file names.
    """
    return F.broadcast(spark.createDataFrame(rows, schema))


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Partitions `df`, of about `rows` rows, by the keys: more rows make more partitions, and larger ones only beyond MOST_PARTITIONS."""
    wanted = min(MOST_PARTITIONS, -(-rows // PARTITION_ROWS))
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, wanted), *keys)
