"""Running file streams to completion and keeping their per-batch output idempotent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sinks.versions import VersionedTable


def run_available(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> None:
    """Processes everything that has landed, batch by batch through `step`, then stops.

    The checkpoint records which files each batch read; a restart resumes
    after the last committed batch and replays an unfinished one with the
    same batch id, so `step` must write the same result for the same id.
    """
    writer = stream.writeStream.foreachBatch(step).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def previous_version(store: VersionedTable, batch_id: int) -> int | None:
    """The committed version a batch builds on: the latest one before its own (batch_id + 1)."""
    earlier = [v for v in store.versions() if v <= batch_id]
    return earlier[-1] if earlier else None


def write_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replaces only the partitions present in `df`; others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
