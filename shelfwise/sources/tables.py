"""Named tables under a root folder: `<root>/<name>.parquet`, a file or a folder.

Every reader selects columns by name, so Spark prunes the scan to them and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads one table; with `columns`, only those (matched by name)."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a file stream: each Parquet file that lands under it is delivered once."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A single-file table: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
