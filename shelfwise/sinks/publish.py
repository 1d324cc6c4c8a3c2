"""Publishing report tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_by_recipient(df: DataFrame, target: str, recipient: str = "recipient") -> None:
    """One output per recipient under `target`/recipient=<name>/.

    Only recipients present in `df` are replaced (dynamic partition overwrite):
    a recipient with no rows this time keeps their previous output, and the
    outputs of other recipients stay untouched.
    """
    (
        df.hint("rebalance", F.col(recipient))  # groups rows, and splits a recipient with very many
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(recipient)
        .parquet(target)
    )


def sheet_folder(recipient: str) -> str:
    """The folder name of a recipient's sheet; names that differ only in case or spaces stay apart."""
    return "recipient-" + "".join(c if c.isascii() and c.isalnum() else f"%{c.encode().hex()}" for c in recipient)


def publish_sheets(rows: DataFrame, target: str) -> dict[str, str | None]:
    """Writes each recipient's rows as headered CSV to a new version below their own folder of `target`.

    All sheets are written in one job beside the published ones, and then moved into
    place one by one: a move is all or nothing, and one that fails leaves that
    recipient's earlier sheet in force and the others unharmed. Returns the
    recipients with rows, each with the error that kept their sheet back, or None.
    """
    spark = rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = lambda path: jvm.org.apache.hadoop.fs.Path(path)
    fs = place(target).getFileSystem(conf)
    recipients = sorted(r.recipient for r in rows.select("recipient").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(recipients)), "sheet int, recipient string")
    staging = f"{target}/_staging-{uuid.uuid4().hex[:12]}"
    (rows.join(numbers, "recipient").select(*rows.columns, "sheet").hint("rebalance", F.col("sheet")).write.partitionBy("sheet")
     .option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(staging))
    outcome: dict[str, str | None] = {}
    for number, recipient in enumerate(recipients):
        folder = f"{target}/{sheet_folder(recipient)}"
        try:
            fs.mkdirs(place(folder))
            version = 1 + max((int(s.getPath().getName()[2:]) for s in fs.listStatus(place(folder)) if s.getPath().getName().startswith("v=")), default=0)
            if not fs.rename(place(f"{staging}/sheet={number}"), place(f"{folder}/v={version:06d}")):
                raise OSError(f"cannot move the sheet to {folder}")
            outcome[recipient] = None
        except Exception as error:  # whatever keeps one sheet back must not stop the others
            outcome[recipient] = str(error)
            logging.getLogger(__name__).warning("sheet of %r not published: %s", recipient, error)
    return outcome


def published_sheet(spark: SparkSession, target: str, recipient: str) -> DataFrame | None:
    """The recipient's newest sheet as text columns, or None."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{sheet_folder(recipient)}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().toString() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    return spark.read.option("header", "true").option("escape", '"').csv(versions[-1]) if versions else None


def export_csv(df: DataFrame, path: str, key: str | None = None, single_file: bool = False) -> None:
    """Headered CSV with the key column first and numbers written as whole numbers."""
    cols = ([key] if key else []) + [c for c in df.columns if c != key]
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(
        *[
            F.rint(F.col(f"`{c}`").cast("double")).cast("long").alias(c) if isinstance(types[c], numeric) else F.col(f"`{c}`")
            for c in cols
        ]
    )
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", "true").csv(path)


def update_column(table: DataFrame, changes: DataFrame, key: str, column: str) -> DataFrame:
    """The table with `column` replaced by the changes' value where the key matches; other rows kept."""
    new = changes.select(F.col(key), F.col(column).alias("_new"), F.lit(True).alias("_matched"))
    joined = table.join(new, key, "left")
    replaced = F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(column))
    return joined.select(*[replaced.alias(c) if c == column else F.col(c) for c in table.columns])
