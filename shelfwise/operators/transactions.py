"""Settlement transactions of overlapping files, each day taken from one file.

The files' periods overlap, and a transaction carries no id of its own, so
equal lines cannot be told from repeated ones. A day is therefore read from a
single file: the one with the longest period around it. Which file serves which
day follows from the file names, a few rows that Spark joins to the lines
without moving them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import blank_to_null, parse_amount, parse_whole_number
from shelfwise.operators.frames import metadata_frame
from shelfwise.operators.gates import TransactionBatch

SETTLEMENT_AMOUNTS = ["product_sales", "selling_fees", "fba_fees", "other", "total"]
TRANSACTION_COLUMNS = ["batch", "day", "date_time", "type", "order_id", "sku", "fulfillment", "quantity", *SETTLEMENT_AMOUNTS]


def settlement_checks(rows: DataFrame) -> DataFrame:
    """Typed settlement lines with `reason` naming every non-blank field that does not parse."""
    stamp = blank_to_null("date_time")
    parsed = rows.where(F.col("type").isNotNull() & (F.col("type") != "type")).select(
        "*",
        F.try_to_timestamp(F.regexp_replace(F.trim(stamp), " UTC$", "+00:00"), F.lit("yyyy-MM-dd HH:mm:ssXXX")).alias("_ts"),
        parse_whole_number("quantity").alias("_quantity"),
        *[parse_amount(c).alias(f"_{c}") for c in SETTLEMENT_AMOUNTS],
    )
    checks = [(stamp.isNotNull() & F.col("_ts").isNull(), "date_time"),
              (blank_to_null("quantity").isNotNull() & F.col("_quantity").isNull(), "quantity")]
    checks += [(blank_to_null(c).isNotNull() & F.col(f"_{c}").isNull(), c) for c in SETTLEMENT_AMOUNTS]
    reason = F.concat_ws(",", *[F.when(failed, F.lit(f"unparsable {name}")) for failed, name in checks])
    return parsed.withColumn("reason", F.when(reason != "", reason))


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def file_periods(spark: SparkSession, batches: list[TransactionBatch]) -> DataFrame:
    """The files whose name gives a period that does not end before it starts: batch, period_start, period_end."""
    dated = [(b.batch, b.period_start, b.period_end) for b in batches if b.period_start and b.period_end and b.period_start <= b.period_end]
    return metadata_frame(spark, dated, "batch string, period_start date, period_end date")


def file_of_each_day(periods: DataFrame) -> DataFrame:
    """day and its file: of the periods around the day the longest, on a tie the greatest name."""
    days = periods.select("batch", F.date_diff("period_end", "period_start").alias("length"), F.explode(F.sequence("period_start", "period_end")).alias("day"))
    return days.groupBy("day").agg(F.max(F.struct("length", "batch"))["batch"].alias("source"))


def judged_lines(spark: SparkSession, rows: DataFrame, batches: list[TransactionBatch]) -> DataFrame:
    """Checked lines with their `day`, whether they are `counted`, and the `reason` why a line never can be.

    A line counts when it parses and its day is read from its own file. Reasons
    are fields that do not parse, no date, a file name without a period, and a
    date outside the file's period. A line with neither is served by another file.
    """
    checked = settlement_checks(rows).withColumn("day", utc_day(F.col("_ts")))
    periods = file_periods(spark, batches)
    lines = checked.join(periods, "batch", "left").join(file_of_each_day(periods), "day", "left")
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("_ts").isNull(), "no date_time")
              .when(F.col("period_start").isNull(), "file without a period")
              .when(~F.col("day").between(F.col("period_start"), F.col("period_end")), "outside the file's period"))
    return lines.withColumn("reason", reason).withColumn("counted", F.col("reason").isNull() & (F.col("batch") == F.col("source")))


def typed_lines(checked: DataFrame) -> DataFrame:
    """Checked lines with a `day` as typed TRANSACTION_COLUMNS."""
    return checked.select(
        "batch", "day", F.col("_ts").alias("date_time"), "type", "order_id", "sku", "fulfillment", F.col("_quantity").alias("quantity"),
        *[F.col(f"_{c}").alias(c) for c in SETTLEMENT_AMOUNTS])


def counted_lines(judged: DataFrame) -> DataFrame:
    """The lines that count, as typed TRANSACTION_COLUMNS."""
    return typed_lines(judged.where("counted"))
