"""Search-term snapshots to daily and weekly activity.

A search-term file is a snapshot of counters that are cumulative since each
term's first day of impression. A file's snapshot date is its newest
last-impression day, and its slice is the rows on that day. Activity between
two adjacent files (by file name) is the newer slice minus the older one.

Plan shape: file-level metadata (names, snapshot dates) is tiny and goes
through the driver; the term rows are shuffled once, on the five term keys,
and every later step (de-duplication, per-key sums, the adjacent-file window,
the weekly rollup) reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import ad_cost_of_sales, cost_per_click, null_safe_sum
from shelfwise.operators.frames import deal_out, metadata_frame

TERM_KEYS = ["campaign", "ad_group", "keyword", "match_type", "search_term"]
SLICE_KEYS = TERM_KEYS + ["first_day"]
MONEY_COLUMNS = ["ads_cost", "same_sales", "other_sales"]
COUNTERS = ["impressions", "clicks", "ads_cost", "same_transactions", "same_sales", "other_transactions", "other_sales"]
# Whole lines, so exact repeats are recognised on every column the file carries.
SNAPSHOT_COLUMNS = ["file_name"] + SLICE_KEYS + ["last_day"] + COUNTERS + ["currency", "portfolio"]

DAILY_COLUMNS = TERM_KEYS + [
    "first_day", "from_date", "to_date", "impressions", "clicks", "ads_cost", "cpc", "acos",
    "same_transactions", "same_sales", "other_transactions", "other_sales",
]
WEEKLY_COLUMNS = TERM_KEYS + [
    "from_date", "to_date", "impressions", "clicks", "ads_cost", "cpc", "acos",
    "same_transactions", "same_sales", "other_transactions", "other_sales",
]
DELTA_COLUMNS = ["newer_file"] + SLICE_KEYS + ["from_date", "to_date"] + COUNTERS


def counter_type(name: str) -> str:
    return "decimal(18,2)" if name in MONEY_COLUMNS else "bigint"


def typed_counter(expr: Column, name: str) -> Column:
    return expr.cast(counter_type(name)).alias(name)


def with_ratios(df: DataFrame) -> DataFrame:
    """Adds cpc and acos from the counters on each row."""
    return df.withColumn("cpc", cost_per_click()).withColumn("acos", ad_cost_of_sales())


# --- file metadata (one row per file; small) --------------------------------


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Per file: snapshot date (newest last_day), all rows, and rows on that date."""
    per_day = snapshots.groupBy("file_name", "last_day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("file_name").agg(
        F.max("last_day").alias("snapshot_date"),
        F.sum("n").cast("bigint").alias("file_rows"),
        F.max_by("n", "last_day").cast("bigint").alias("slice_rows"),
    )


def file_order(spark: SparkSession, snapshots: DataFrame, names: list[str] | None = None) -> list[tuple]:
    """Driver-side list of (file_name, rank ascending by name, snapshot_date, lines).

    With `names`, only those files are scanned (the filter reaches the Parquet reader).
    """
    source = snapshots if names is None else snapshots.where(F.col("file_name").isin(names))
    rows = source.groupBy("file_name").agg(F.max("last_day").alias("snapshot_date"), F.count("*").alias("lines")).collect()
    ordered = sorted((r.file_name, r.snapshot_date, r.lines) for r in rows)
    return [(name, rank, day, lines) for rank, (name, day, lines) in enumerate(ordered, start=1)]


def latest_file_names(snapshots: DataFrame, n: int = 7) -> list[str]:
    """The n greatest distinct file names, newest (greatest) first."""
    rows = snapshots.select("file_name").distinct().orderBy(F.desc("file_name")).limit(n).collect()
    return [r.file_name for r in rows]


def files_frame(spark: SparkSession, order: list[tuple]) -> DataFrame:
    return metadata_frame(spark, [file[:3] for file in order], "file_name string, file_rank bigint, snapshot_date date")


# --- slices and deltas -------------------------------------------------------


def term_slices(spark: SparkSession, snapshots: DataFrame, order: list[tuple]) -> DataFrame:
    """Each file's slice: rows on its snapshot date, exact repeats once, rows sharing
    the six slice keys added counter by counter (a null makes that sum null).

    The result is hash-partitioned on the term keys; later steps reuse it.
    """
    files = files_frame(spark, order)
    rows = deal_out(
        snapshots.join(files, "file_name").where(F.col("last_day") == F.col("snapshot_date")),
        sum(lines for *_, lines in order), *TERM_KEYS,
    )
    distinct_lines = rows.dropDuplicates()
    return distinct_lines.groupBy("file_name", "file_rank", "snapshot_date", *SLICE_KEYS).agg(
        *[typed_counter(null_safe_sum(F.col(c)), c) for c in COUNTERS]
    )


def adjacent_deltas(slices: DataFrame) -> DataFrame:
    """Newer minus older slice for every key present in two adjacent files.

    Files are adjacent when their ranks differ by one. A key must be in both
    slices with all seven counters non-null, and its impressions must rise.
    """
    w = Window.partitionBy(*SLICE_KEYS).orderBy("file_rank")
    prev = {c: F.lag(c).over(w) for c in ["file_rank", "snapshot_date"] + COUNTERS}
    paired = slices.select(
        "*", *[expr.alias(f"older_{c}") for c, expr in prev.items()]
    ).where(F.col("older_file_rank") == F.col("file_rank") - 1)
    all_present = None
    for c in COUNTERS:
        cond = F.col(c).isNotNull() & F.col(f"older_{c}").isNotNull()
        all_present = cond if all_present is None else all_present & cond
    deltas = paired.where(all_present).select(
        F.col("file_name").alias("newer_file"),
        *SLICE_KEYS,
        F.col("older_snapshot_date").alias("from_date"),
        F.col("snapshot_date").alias("to_date"),
        *[typed_counter(F.col(c) - F.col(f"older_{c}"), c) for c in COUNTERS],
    )
    return deltas.where(F.col("impressions") > 0)


def first_day_rows(slices: DataFrame, newest_rank: int) -> DataFrame:
    """Slice rows of the newest file whose first impression is on its snapshot date."""
    return slices.where(
        (F.col("file_rank") == newest_rank) & (F.col("first_day") == F.col("snapshot_date"))
    )


def snapshot_deltas(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """Deltas of every adjacent pair of files over the whole history."""
    order = file_order(spark, snapshots)
    return adjacent_deltas(term_slices(spark, snapshots, order))


# --- the reporting week --------------------------------------------------------


class Week:
    """The n newest files: their order, snapshot dates and slices."""

    def __init__(self, spark: SparkSession, snapshots: DataFrame, n: int = 7):
        # File names alone pick the week (a partition listing on a table
        # partitioned by file); snapshot dates are then read from those files
        # only, with the names pushed to the scan.
        self.names = latest_file_names(snapshots, n) if n > 0 else []
        self.order = file_order(spark, snapshots, self.names) if self.names else []
        self.rows = snapshots.where(F.col("file_name").isin(self.names))
        self.spark = spark

    @property
    def from_date(self):
        return self.order[0][2] if self.order else None

    @property
    def to_date(self):
        return self.order[-1][2] if self.order else None

    def slices(self) -> DataFrame:
        return term_slices(self.spark, self.rows, self.order)


def daily_activity(week: Week) -> DataFrame:
    """Delta rows of the week's adjacent files plus the newest file's first-day rows."""
    if not week.order:
        return week.rows.sparkSession.createDataFrame([], daily_schema())
    slices = week.slices()
    deltas = adjacent_deltas(slices).drop("newer_file")
    first = first_day_rows(slices, len(week.order)).select(
        *SLICE_KEYS,
        F.col("snapshot_date").alias("from_date"),
        F.col("snapshot_date").alias("to_date"),
        *COUNTERS,
    )
    return with_ratios(deltas.unionByName(first)).select(*DAILY_COLUMNS)


def weekly_rollup(daily: DataFrame, from_date, to_date) -> DataFrame:
    """Sums the seven counters per term (nulls as 0) and recomputes cpc and acos.

    from_date and to_date are the oldest and newest snapshot dates of the week,
    the same on every row.
    """
    sums = daily.groupBy(*TERM_KEYS).agg(
        *[typed_counter(F.coalesce(F.sum(c), F.lit(0)), c) for c in COUNTERS]
    )
    framed = sums.select(
        *TERM_KEYS,
        F.lit(from_date).cast("date").alias("from_date"),
        F.lit(to_date).cast("date").alias("to_date"),
        *COUNTERS,
    )
    return with_ratios(framed).select(*WEEKLY_COLUMNS)


def daily_schema() -> str:
    types = {
        "first_day": "date", "from_date": "date", "to_date": "date", "cpc": "double", "acos": "double",
    }
    parts = []
    for c in DAILY_COLUMNS:
        t = types.get(c) or (counter_type(c) if c in COUNTERS else "string")
        parts.append(f"{c} {t}")
    return ", ".join(parts)


def summarize(weekly: DataFrame, by: list[str]) -> DataFrame:
    """Weekly totals per grouping, with row count and ratios recomputed from the sums."""
    sums = weekly.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("terms"),
        *[typed_counter(F.coalesce(F.sum(c), F.lit(0)), c) for c in COUNTERS],
    )
    return with_ratios(sums).select(
        *by, "terms", "impressions", "clicks", "ads_cost", "same_transactions", "same_sales",
        "other_transactions", "other_sales", "cpc", "acos",
    )


def assigned_campaigns(assignments: DataFrame) -> DataFrame:
    """Distinct (recipient, campaign) pairs with a campaign; repeats collapse."""
    return assignments.where(F.col("campaign").isNotNull()).select("recipient", "campaign").distinct()


def rows_for_recipients(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each recipient's rows: those whose campaign equals one of theirs exactly."""
    pairs = assigned_campaigns(assignments)
    return pairs.join(df, "campaign").select("recipient", *df.columns)
