"""A folder of downloaded report files of mixed kinds, read into one typed table per kind.

Files are recognised by a column that only their kind's header has, so neither
names nor column orders matter, and a preamble above the header may have any
length. All files of a kind are read in a single scan: every file's column order is
a row of a small table that is joined to its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.frames import metadata_frame
from shelfwise.schemas import REPORT_KINDS
from shelfwise.sources.reports import list_files

Fields = dict[str, tuple[str, str]]


@dataclass(frozen=True)
class ReportFile:
    """A recognised file: its kind's table, its header cells, and what makes it unusable, if anything."""

    path: str
    table: str | None
    header: tuple[str, ...]
    problem: str | None

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _cells(line: Column, separator: str) -> Column:
    return F.transform(F.split(line, separator), lambda cell: F.trim(F.regexp_replace(cell, '^"|"$', "")))


def recognise_files(spark: SparkSession, folder: str) -> list[ReportFile]:
    """Every file of the folder with its kind, found in one scan that brings back only header lines."""
    paths = list_files(spark, folder)
    if not paths:
        return []
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("at"))
    # Few lines hold a marker at all; only those are cut into cells.
    marked = [F.col("value").contains(marker) & F.array_contains(_cells(F.col("value"), separator), marker) for _, marker, _, _, separator, _ in REPORT_KINDS]
    kind = F.coalesce(*[F.when(hit, F.lit(i)) for i, hit in enumerate(marked)])
    headers = lines.withColumn("kind", kind).where(F.col("kind").isNotNull()).withColumn("line", F.struct("at", F.monotonically_increasing_id()))
    found = {r.file_name: (r.first.kind, r.first.value) for r in headers.groupBy("file_name").agg(F.min_by(F.struct("kind", "value"), "line").alias("first")).collect()}
    files = []
    for path in paths:
        if path.rsplit("/", 1)[-1] not in found:
            files.append(ReportFile(path, None, (), "no known header"))
            continue
        number, line = found[path.rsplit("/", 1)[-1]]
        table, _, needed, _, separator, _ = REPORT_KINDS[number]
        header = tuple(cell.strip('"').strip() for cell in line.split(separator))
        missing = [name for name in needed if name not in header]
        files.append(ReportFile(path, table, header, f"lacks {', '.join(missing)}" if missing else None))
    return files


def _typed(raw: Column, kind: str) -> Column:
    if kind == "date":
        return F.coalesce(F.try_to_date(raw, "yyyy-MM-dd"), F.try_to_date(raw, "M/d/yyyy"))
    return raw if kind == "string" else F.translate(F.trim(raw), ",$", "").try_cast(kind)


def read_reports(spark: SparkSession, files: list[ReportFile], table: str) -> DataFrame:
    """The lines of a kind's usable files, typed, with their file's name and `reason`, which names the cells that do not parse.

    An optional column that a file lacks is null there. Lines above a header, and
    repeated headers, come along where all columns are text.
    """
    _, _, needed, optional, separator, name_column = next(kind for kind in REPORT_KINDS if kind[0] == table)
    fields: Fields = {**needed, **optional}
    usable = [f for f in files if f.table == table and f.problem is None]
    if not usable:
        return spark.createDataFrame([], ", ".join([f"{name_column} string", *(f"{c} {t}" for c, t in fields.values()), "reason string"]))
    width = max(len(f.header) for f in usable)
    layout = metadata_frame(spark, [(f.name, [f.header.index(h) if h in f.header else width for h in fields], f.header[0]) for f in usable],
                            "name string, places array<int>, opening string")
    positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    lines = (spark.read.schema(positional).option("sep", separator).option("quote", '"').option("escape", '"').csv([f.path for f in usable])
             .select(F.array(*[f"_c{i}" for i in range(width)]).alias("cells"), F.col("_metadata.file_name").alias("name")))
    rows = lines.join(layout, "name").select("name", "opening", "cells", *[F.get("cells", F.get("places", F.lit(i))).alias(c) for i, (c, _) in enumerate(fields.values())])
    if any(kind != "string" for _, kind in fields.values()):
        rows = rows.where(~F.get("cells", F.lit(0)).eqNullSafe(F.col("opening")))  # the header line
    values = {c: _typed(F.col(c), kind) for c, kind in fields.values()}
    failed = [F.when((F.trim(c) != "") & values[c].isNull(), F.lit(f"unparsable {c}")) for c, kind in fields.values() if kind != "string"]
    reason = F.concat_ws(",", *failed) if failed else F.lit("")
    return rows.select(F.col("name").alias(name_column), *[v.alias(c) for c, v in values.items()], F.when(reason != "", reason).alias("reason"))
