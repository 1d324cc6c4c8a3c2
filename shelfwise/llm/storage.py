"""Intermediate tables on the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import work_path


class Workspace:
    """Tables of one run, written as Parquet below the shared checkpoint folder.

    A stored table is read back from its files, so later steps neither repeat
    its work nor depend on the executors that made it, and Spark knows its size
    when it plans a join.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = work_path(spark, job)
        self.tables = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/{self.tables:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
