"""Raw report files as landed: headered TSVs, CSVs behind a preamble, and manifests.

Spark's CSV reader applies one header to every file by position, so files
whose headers differ would be misread silently. Each file's header line is
read on the driver (a few bytes per file), files are grouped by header, and
each group is scanned once with its own column order; groups are unioned by
name. Only file names and header lines reach the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import FEE_MARKER, LATIN_1, STORAGE_MARKER, UTF_8


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the files directly in a folder, in name order."""
    _, p, fs = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isFile())


def head_lines(spark: SparkSession, path: str, n: int = 1, encoding: str = UTF_8) -> list[str]:
    """The first n lines of a file, read through the cluster's file system."""
    jvm, p, fs = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, encoding))
        lines = []
        for _ in range(n):
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return lines
    finally:
        stream.close()


def report_manifest(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Files in a landing folder whose whole base name matches `pattern`."""
    names = [(path, path.rsplit("/", 1)[-1]) for path in list_files(spark, folder)]
    rows = [(path, name) for path, name in names if re.fullmatch(pattern, name)]
    return spark.createDataFrame(rows, "path string, file_name string")


def classify_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Labels each numbered report file by the marker column its header line holds.

    The header is the first line of a file's first block, picked in one Spark
    scan. A file without any line has no kind and one empty column.
    """
    files = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in paths], "file_name string")
    if not paths:
        return files.select("file_name", *[F.lit(None).cast(t).alias(c) for c, t in (("kind", "string"), ("marker", "string"), ("header_columns", "int"))])
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("at"))
    first = lines.where("at = 0").withColumn("line", F.monotonically_increasing_id()).groupBy("file_name").agg(F.min_by("value", "line").alias("header"))
    header = F.split(F.coalesce("header", F.lit("")), "\t")
    marker = F.when(F.array_contains(header, FEE_MARKER), FEE_MARKER).when(F.array_contains(header, STORAGE_MARKER), STORAGE_MARKER)
    kind = F.when(F.col("marker") == FEE_MARKER, "fee_preview").when(F.col("marker") == STORAGE_MARKER, "storage")
    marked = files.join(first, "file_name", "left").select("file_name", marker.alias("marker"), F.size(header).alias("header_columns"))
    return marked.select("file_name", kind.alias("kind"), "marker", "header_columns")


def _cast(column: str, type_name: str) -> F.Column:
    raw = F.col(column)
    if type_name == "date":
        return F.coalesce(F.try_to_date(raw, "M/d/yyyy"), F.try_to_date(raw, "yyyy-MM-dd")).alias(column)
    if type_name.startswith("decimal") or type_name == "bigint":
        cleaned = F.regexp_replace(F.trim(raw), "[,$]", "")
        return F.when(F.trim(raw) != "", cleaned).try_cast(type_name).alias(column)
    return raw.alias(column)


def scan_report_tsv(spark: SparkSession, paths: list[str], headers: dict[str, tuple[str, str]],
                    encoding: str = LATIN_1, sep: str = "\t", required: list[str] | None = None) -> DataFrame:
    """Headered report files, columns matched by header name, typed by the declared mapping.

    Adds `file_name`. A file whose header lacks a required column is rejected with an error.
    """
    required = list(headers) if required is None else required
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        line = (head_lines(spark, path, 1, encoding) or [""])[0]
        header = tuple(h.strip('"') for h in line.split(sep))
        missing = [h for h in required if h not in header]
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}")
        groups.setdefault(header, []).append(path)
    frames = []
    for header, group in groups.items():
        positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        df = (
            spark.read.schema(positional)
            .option("header", "true").option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .csv(group)
        )
        picked = [F.col(f"_c{header.index(h)}").alias(col) for h, (col, _) in headers.items() if h in header]
        typed = df.select(F.col("_metadata.file_name").alias("file_name"), *picked)
        frames.append(typed.select("file_name", *[_cast(col, t) for h, (col, t) in headers.items() if h in header]))
    if not frames:
        fields = ", ".join(f"`{c}` {t}" for c, t in headers.values())
        return spark.createDataFrame([], f"file_name string, {fields}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_preamble_csv(spark: SparkSession, paths: list[str], headers: dict[str, tuple[str, str]],
                      first_header: str = "date/time") -> DataFrame:
    """CSV files whose header follows preamble lines; every column kept as text.

    The header is found by content, however long the preamble is. Preamble
    lines and repeated headers stay in the result (preambles have no `type`;
    repeated headers carry their header names) and are dropped downstream.
    Adds `batch`, the file name.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        wanted = 32
        while True:
            lines = head_lines(spark, path, wanted, UTF_8)
            header_line = next((ln for ln in lines if ln.split(",")[0].strip('"') == first_header), None)
            if header_line is not None or len(lines) < wanted:
                break
            wanted *= 4
        if header_line is None:
            raise ValueError(f"{path} has no header line starting with {first_header!r}")
        header = tuple(h.strip().strip('"') for h in header_line.split(","))
        groups.setdefault(header, []).append(path)
    frames = []
    for header, group in groups.items():
        positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        df = spark.read.schema(positional).option("header", "false").option("quote", '"').option("escape", '"').csv(group)
        picked = [F.col(f"_c{header.index(h)}").alias(col) for h, (col, _) in headers.items() if h in header]
        frames.append(df.select(F.col("_metadata.file_name").alias("batch"), *picked))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_sheet_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A tab exported as headered CSV; a span of columns by header name. Short rows read as nulls."""
    df = spark.read.option("header", "true").option("mode", "PERMISSIVE").option("quote", '"').option("escape", '"').csv(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])
