"""From a folder of downloaded report files to finished reports.

The files are read into typed tables once, and every report runs on those tables
like on any others. All of it stays below one folder:

    tables/<name>.parquet       the typed tables
    quarantine/<name>           lines that do not parse, with the reason
    rejected_files              files that are no known report, or lack a needed column
    reports/<name>              the reports
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import advertising, ledgers, orders
from shelfwise.schemas import REPORT_KINDS
from shelfwise.sources import table_path
from shelfwise.sources.downloads import read_reports, recognise_files

# Report -> the job that builds it and the column whose sum describes it.
REPORTS = {
    "search_term_daily": (advertising.search_term_daily, "ads_cost"),
    "search_term_weekly": (advertising.search_term_weekly, "ads_cost"),
    "transaction_ledger": (ledgers.transaction_ledger, "total_revenue"),
    "storage_ledger": (ledgers.storage_ledger, "storage_fee"),
    "ad_spend_ledger": (ledgers.ad_spend_ledger, "ad_spend"),
    "fee_refresh": (ledgers.fee_refresh, "current_price"),
    "daily_units": (orders.daily_units, "units"),
}


def load_downloads(spark: SparkSession, landing: str, target: str) -> str:
    """Loads every file of the folder `landing` into the typed tables below `target`; returns the tables' folder.

    A file that cannot be used is listed with its problem and stops no other.
    Writing a table also tells which files hold lines that do not parse; only those are read again, for the quarantine.
    """
    files = recognise_files(spark, landing)
    rejected = [(f.name, f.table, f.problem) for f in files if f.problem]
    spark.createDataFrame(rejected, "file_name string, kind string, problem string").write.parquet(f"{target}/rejected_files")
    tables = f"{target}/tables"
    for table, *_, name_column in REPORT_KINDS:
        unparsed = Observation()
        lines = read_reports(spark, files, table).observe(unparsed, F.collect_set(F.when(F.col("reason").isNotNull(), F.col(name_column))).alias("files"))
        lines.where("reason IS NULL").drop("reason").write.parquet(table_path(tables, table))
        mixed = [f for f in files if f.name in unparsed.get["files"]]
        read_reports(spark, mixed, table).where("reason IS NOT NULL").write.parquet(f"{target}/quarantine/{table}")
    return tables


def reports_from_files(spark: SparkSession, landing: str, catalog: DataFrame, target: str) -> DataFrame:
    """Builds all REPORTS from the files in `landing` and the product catalog; one row per report: its rows and the sum of its main column."""
    tables = load_downloads(spark, landing, target)
    catalog.write.parquet(table_path(tables, ledgers.CATALOG))
    summaries = []
    for name, (job, measure) in REPORTS.items():
        path = f"{target}/reports/{name}"
        job(spark, tables).write.parquet(path)
        summaries.append(spark.read.parquet(path).agg(
            F.lit(name).alias("report"), F.count("*").alias("rows"), F.coalesce(F.sum(measure), F.lit(0)).cast("decimal(28,4)").alias("total")))
    return reduce(DataFrame.unionAll, summaries)
