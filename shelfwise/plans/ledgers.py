"""Ledger reports: transactions, storage fees, fee refresh, ad spend, load gates and runs.

The gates and the catch-up loop work on file metadata on the driver; each
fold (one admitted file, or every file a catch-up admits) is one Spark
aggregation written as a new ledger version, totals and mark together, under
the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import ratio_2dp
from shelfwise.operators import gates
from shelfwise.operators import ledgers as lg
from shelfwise.operators.incremental import FeeLedger, StorageLedger, TransactionLedger, catch_up
from shelfwise.operators import orders as od
from shelfwise.operators.tables import union_batches
from shelfwise.session import work_path
from shelfwise.sinks import VersionedTable
from shelfwise.sources import read_table

# Defaults of a scheduled run: the day after the report window, and the
# marks the ledgers were seeded with.
DEFAULT_AS_OF = dt.date(2026, 7, 28)
DEFAULT_STORAGE_MARK = dt.date(2026, 1, 1)
DEFAULT_TRANSACTION_MARK = dt.date(2026, 5, 31)
DEFAULT_FEE_MARK = None

SETTLEMENTS = "settlement_rows"
STORAGE = "storage_fees"
FEES = "fee_previews"
ADS = "sku_ad_spend"
CATALOG = "inventory_sheet"


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG, lg.CATALOG_KEYS)


def batch_sku_net(spark: SparkSession, root: str) -> DataFrame:
    """Per (batch, sku) with an order: sales and revenue with refunds netted, units sold and returned."""
    return lg.batch_sku_net(read_table(spark, root, SETTLEMENTS))


def transaction_totals_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, product sales and total per (batch, sku, type) for order and refund rows."""
    return lg.totals_by_type(read_table(spark, root, SETTLEMENTS))


def transaction_ledger(spark: SparkSession, root: str, batches: list[str] | None = None) -> DataFrame:
    """Running totals per catalog row over the loaded batches (default all)."""
    rows = read_table(spark, root, SETTLEMENTS)
    if batches is not None:
        rows = rows.where(F.col("batch").isin(batches))
    return lg.transaction_view(_catalog(spark, root), lg.sku_totals(lg.batch_sku_net(rows)))


def settlement_batch_periods(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and length of the period each transaction file name carries."""
    return lg.batch_periods(read_table(spark, root, SETTLEMENTS, ["batch"]))


def storage_fee_by_asin(spark: SparkSession, root: str) -> DataFrame:
    """Storage fee per (file, asin) over all fulfilment centres."""
    return lg.storage_by_file_asin(read_table(spark, root, STORAGE))


def storage_file_months(spark: SparkSession, root: str) -> DataFrame:
    """The charge month each storage file covers, with files that mix months flagged."""
    return lg.storage_file_months(read_table(spark, root, STORAGE, ["file_name", "month_of_charge"]))


def storage_fee_trend(spark: SparkSession, root: str) -> DataFrame:
    """Fee and charged asins per month, each month taken from the greatest file holding it."""
    rows = read_table(spark, root, STORAGE, ["file_name", "asin", "month_of_charge", "estimated_monthly_storage_fee"])
    dated = rows.withColumn("month", lg.month_start("month_of_charge")).where(F.col("month").isNotNull())
    source = dated.groupBy("month").agg(F.max("file_name").alias("file_name"))
    chosen = dated.join(source, ["month", "file_name"], "left_semi")
    return chosen.groupBy("month").agg(
        F.coalesce(F.sum("estimated_monthly_storage_fee"), F.lit(0)).cast("decimal(18,4)").alias("storage_fee"),
        F.countDistinct("asin").cast("bigint").alias("asins"),
    )


def storage_ledger(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Running storage fee per catalog row over the loaded files (default all); mixed-month files add nothing."""
    rows = read_table(spark, root, STORAGE)
    if files is not None:
        rows = rows.where(F.col("file_name").isin(files))
    totals = lg.asin_storage_totals(lg.accepted_storage_rows(rows))
    return lg.storage_view(read_table(spark, root, CATALOG, ["row_no", "sid", "asin"]), totals)


def fee_refresh(spark: SparkSession, root: str, file: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each catalog row's price, fulfilment fee and referral rate from one fee file (default the greatest)."""
    fees = lg.fee_report_rows(read_table(spark, root, FEES))
    file = file or gates.fee_gate(gates.fee_files(fees), None, as_of)
    report = fees.where(F.col("file_name") == F.lit(file))
    return lg.fee_view(read_table(spark, root, CATALOG, ["row_no", "sid", "asin"]), lg.merge_fees(None, report, as_of))


def loaded_transaction_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads all transaction files into a new ledger, totals per sku and load mark as one version, and returns its catalog view."""
    rows = read_table(spark, root, SETTLEMENTS)
    ledger = TransactionLedger(spark, target or work_path(spark, "transaction-ledger"))
    batches = [b for b in gates.transaction_batches(rows.select("batch")) if b.batch is not None]
    ledger.load_all(lg.sku_totals(lg.batch_sku_net(rows)), [b.batch for b in batches], max((b.period_end for b in batches if b.period_end), default=None))
    return lg.transaction_view(_catalog(spark, root), ledger.totals())


def loaded_storage_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads all storage files of one readable month into a new ledger, totals per asin and month mark as one version, and returns its catalog view.

    The version's record names the files left out.
    """
    rows = read_table(spark, root, STORAGE)
    ledger = StorageLedger(spark, target or work_path(spark, "storage-ledger"))
    files = [f for f in gates.storage_files(rows.select("file_name", "month_of_charge")) if f.file_name is not None]
    good = [f for f in files if not f.mixed]
    ledger.load_all(lg.asin_storage_totals(lg.accepted_storage_rows(rows)), [f.file_name for f in good], max((f.month for f in good if f.month), default=None),
                    rejected=[f.file_name for f in files if f.mixed])
    return lg.storage_view(read_table(spark, root, CATALOG, ["row_no", "sid", "asin"]), ledger.totals())


def committed_fee_refresh(spark: SparkSession, root: str, target: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refreshes the product fees from the newest file, commits them with the refresh date, and returns their catalog view."""
    fees = lg.fee_report_rows(read_table(spark, root, FEES))
    ledger = FeeLedger(spark, target or work_path(spark, "fees"))
    if ledger.daily_step(fees, gates.fee_files(fees), as_of) is None:
        return fee_refresh(spark, root, as_of=as_of)
    return lg.fee_view(read_table(spark, root, CATALOG, ["row_no", "sid", "asin"]), ledger.fees())


def fee_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per asin, each file (in name order) whose price differs from the latest earlier non-null price."""
    per_file = lg.one_row_per_asin(lg.fee_report_rows(read_table(spark, root, FEES)), by=["file_name"])
    priced = per_file.where(F.col("sales_price").isNotNull())
    w = Window.partitionBy("asin").orderBy("file_name")
    walked = priced.withColumn("old_price", F.lag("sales_price").over(w))
    return walked.where(F.col("old_price").isNull() | (F.col("old_price") != F.col("sales_price"))).select(
        "asin", "file_name", F.col("old_price").cast("decimal(18,2)"), F.col("sales_price").cast("decimal(18,2)").alias("new_price")
    )


def ad_spend_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ad spend per catalog row over all advertised-product files, matched on sku."""
    ads = read_table(spark, root, ADS, ["advertised_sku", "total_spend"])
    return lg.ad_spend_view(_catalog(spark, root), ads)


def sku_ad_spend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Spend, clicks, impressions and file count per advertised sku."""
    return lg.sku_spend(read_table(spark, root, ADS, ["file_name", "advertised_sku", "total_spend", "clicks", "impressions"]))


# --- gates ---------------------------------------------------------------------


def fee_report_gate(spark: SparkSession, root: str, mark: dt.date | None = DEFAULT_FEE_MARK,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The fee file today's refresh uses, or no row when fees were refreshed today."""
    admitted = gates.fee_gate(gates.fee_files(read_table(spark, root, FEES, ["file_name"])), mark, as_of)
    return spark.createDataFrame([(admitted,)] if admitted else [], "file_name string")


def storage_month_gate(spark: SparkSession, root: str, mark: dt.date = DEFAULT_STORAGE_MARK,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The storage file for the month after the mark, if it exists and months are not up to date."""
    files = gates.storage_files(read_table(spark, root, STORAGE, ["file_name", "month_of_charge"]))
    admitted = gates.storage_gate(files, mark, as_of)
    rows = [(admitted.file_name, admitted.month)] if admitted else []
    return spark.createDataFrame(rows, "file_name string, month date")


def transaction_period_gate(spark: SparkSession, root: str, mark: dt.date = DEFAULT_TRANSACTION_MARK,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The batch starting the day after the mark, preferring the longest period."""
    batches = gates.transaction_batches(read_table(spark, root, SETTLEMENTS, ["batch"]))
    admitted = gates.transaction_gate(batches, mark, as_of)
    rows = [(admitted.batch, admitted.period_start, admitted.period_end)] if admitted else []
    return spark.createDataFrame(rows, "batch string, period_start date, period_end date")


def latest_report_per_kind(spark: SparkSession, root: str) -> DataFrame:
    """The greatest file name of each numbered report kind."""
    fee = read_table(spark, root, FEES, ["file_name"]).select(F.lit("fee_preview").alias("kind"), "file_name")
    storage = read_table(spark, root, STORAGE, ["file_name"]).select(F.lit("storage").alias("kind"), "file_name")
    return fee.unionByName(storage).groupBy("kind").agg(F.max("file_name").alias("file_name"))


# --- runs ----------------------------------------------------------------------------


class LedgerSet:
    """The three ledgers of one seller, kept under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.transactions = TransactionLedger(spark, f"{path}/transactions")
        self.storage = StorageLedger(spark, f"{path}/storage")
        self.fees = FeeLedger(spark, f"{path}/fees")

    def seed(self, storage_mark: dt.date, transaction_mark: dt.date) -> None:
        self.storage.seed(storage_mark)
        self.transactions.seed(transaction_mark)


def run_catchup(spark: SparkSession, root: str, ledgers: LedgerSet, as_of: dt.date = DEFAULT_AS_OF) -> list[tuple]:
    """Catches the storage and transaction ledgers up; returns (feed, step, file, mark) rows."""
    storage = read_table(spark, root, STORAGE)
    settlements = read_table(spark, root, SETTLEMENTS)
    out = []
    for step, file, mark in catch_up(ledgers.storage, storage, gates.storage_files(storage), as_of):
        out.append(("storage", step, file, mark))
    for step, file, mark in catch_up(ledgers.transactions, settlements, gates.transaction_batches(settlements), as_of):
        out.append(("transaction", step, file, mark))
    return out


def ledger_catchup(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                   storage_mark: dt.date = DEFAULT_STORAGE_MARK,
                   transaction_mark: dt.date = DEFAULT_TRANSACTION_MARK,
                   ledger_path: str | None = None) -> DataFrame:
    """Repeats the storage and transaction gates from seeded marks until nothing is admitted."""
    ledgers = LedgerSet(spark, ledger_path or work_path(spark, "ledgers"))
    ledgers.seed(storage_mark, transaction_mark)
    rows = run_catchup(spark, root, ledgers, as_of)
    return spark.createDataFrame(rows, "feed string, step bigint, file string, loaded_through date")


def caught_up_ledgers(spark: SparkSession, root: str) -> LedgerSet:
    ledgers = LedgerSet(spark, work_path(spark, "ledgers"))
    ledgers.seed(DEFAULT_STORAGE_MARK, DEFAULT_TRANSACTION_MARK)
    run_catchup(spark, root, ledgers, DEFAULT_AS_OF)
    return ledgers


def ledger_refresh_run(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                       fee_mark: dt.date | None = DEFAULT_FEE_MARK,
                       storage_mark: dt.date = DEFAULT_STORAGE_MARK,
                       transaction_mark: dt.date = DEFAULT_TRANSACTION_MARK,
                       ledger_path: str | None = None) -> DataFrame:
    """One scheduled run: each gate once, each admitted file folded into its ledger as a new version."""
    ledgers = LedgerSet(spark, ledger_path or work_path(spark, "ledgers"))
    ledgers.seed(storage_mark, transaction_mark)
    fees = lg.fee_report_rows(read_table(spark, root, FEES))
    storage = read_table(spark, root, STORAGE)
    settlements = read_table(spark, root, SETTLEMENTS)

    fee_file = ledgers.fees.step(fees, gates.fee_files(fees), as_of, fee_mark)
    fee_through = ledgers.fees.mark() if ledgers.fees.store.latest() is not None else fee_mark
    stored = ledgers.storage.step(storage, gates.storage_files(storage), as_of)
    batch = ledgers.transactions.step(settlements, gates.transaction_batches(settlements), as_of)
    rows = [
        ("fee", fee_file, fee_through),
        ("storage", stored.file_name if stored else None, ledgers.storage.mark()),
        ("transaction", batch.batch if batch else None, ledgers.transactions.mark()),
    ]
    return spark.createDataFrame(rows, "feed string, admitted_file string, loaded_through date")


def _stored_runs(log: VersionedTable) -> list[tuple]:
    """(day, feed, file, mark) of all finished runs."""
    runs = [row for version in log.versions() for row in log.meta(version)["feeds"]]
    return [(dt.date.fromisoformat(day), feed, file, dt.date.fromisoformat(mark) if mark else None) for day, feed, file, mark in runs]


def scheduled_ledger_runs(spark: SparkSession, root: str, first_day: dt.date = DEFAULT_AS_OF, storage_mark: dt.date = DEFAULT_STORAGE_MARK,
                          transaction_mark: dt.date = DEFAULT_TRANSACTION_MARK, ledger_path: str | None = None) -> DataFrame:
    """The log of daily refreshes that work off the backlog of files, one file a feed and day, until a run finds nothing to load.

    Every run opens the ledgers afresh and goes on from what they stored. A ledger,
    its mark and the day of the run are one version, so a run that broke off is
    repeated without loading a file twice, and finished runs stay in the log. Called
    again with the same `ledger_path`, it continues once there is something to load.
    At the end the ledgers' catalog views are written as a version of `views`.
    """
    path = ledger_path or work_path(spark, "ledgers")
    log = VersionedTable(spark, f"{path}/runs")
    LedgerSet(spark, path).seed(storage_mark, transaction_mark)
    fees, storage, settlements = lg.fee_report_rows(read_table(spark, root, FEES)), read_table(spark, root, STORAGE), read_table(spark, root, SETTLEMENTS)
    fee_files, months, batches = gates.fee_files(fees), gates.storage_files(storage), gates.transaction_batches(settlements)
    done = _stored_runs(log)
    day = done[-1][0] + dt.timedelta(days=1) if done else first_day
    idle = bool(done) and not any(file for _, feed, file, _ in done[-3:] if feed != "fee")
    while True:
        ledgers = LedgerSet(spark, path)
        if idle and not ledgers.storage.plan(months, day, limit=1) and not ledgers.transactions.plan(batches, day, limit=1):
            break
        loaded = {"fee": ledgers.fees.daily_step(fees, fee_files, day), "storage": ledgers.storage.daily_step(storage, months, day),
                  "transaction": ledgers.transactions.daily_step(settlements, batches, day)}
        marks = {"fee": ledgers.fees.mark(), "storage": ledgers.storage.mark(), "transaction": ledgers.transactions.mark()}
        log.commit({}, {"feeds": [(day, feed, file, marks[feed]) for feed, file in loaded.items()]})
        idle = loaded["storage"] is None and loaded["transaction"] is None
        day += dt.timedelta(days=1)
    ledgers, catalog = LedgerSet(spark, path), _catalog(spark, root)
    views = {"transactions": lg.transaction_view(catalog, ledgers.transactions.totals()), "storage": lg.storage_view(catalog, ledgers.storage.totals())}
    if ledgers.fees.fees() is not None:
        views["fees"] = lg.fee_view(catalog, ledgers.fees.fees())
    VersionedTable(spark, f"{path}/views").commit(views, {"run_day": day - dt.timedelta(days=1)})
    return spark.createDataFrame(_stored_runs(log), "run_day date, feed string, admitted_file string, loaded_through date")


def product_profit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue after storage and ad spend per catalog row, from the caught-up ledgers."""
    ledgers = caught_up_ledgers(spark, root)
    catalog = _catalog(spark, root)
    revenue = ledgers.transactions.totals().select("sku", "total_revenue")
    storage = ledgers.storage.totals().select("asin", "storage_fee")
    ads = read_table(spark, root, ADS, ["advertised_sku", "total_spend"])
    spend = ads.groupBy(F.col("advertised_sku").alias("sku")).agg(F.sum("total_spend").alias("ad_spend"))
    j = catalog.join(revenue, "sku", "left").join(storage, "asin", "left").join(spend, "sku", "left")
    zero = {"total_revenue": "decimal(18,2)", "storage_fee": "decimal(18,4)", "ad_spend": "decimal(18,2)"}
    out = j.select(*lg.CATALOG_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in zero.items()])
    return out.withColumn(
        "contribution", (F.col("total_revenue") - F.col("storage_fee") - F.col("ad_spend")).cast("decimal(18,4)")
    )


def refund_rate_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Units returned over units sold per sku, over the batches the caught-up ledger admitted."""
    ledgers = caught_up_ledgers(spark, root)
    rows = read_table(spark, root, SETTLEMENTS).where(F.col("batch").isin(ledgers.transactions.files()))
    per = lg.batch_sku_net(rows).groupBy("sku").agg(
        F.sum("sold").cast("bigint").alias("sold"), F.sum("returned").cast("bigint").alias("returned")
    )
    return per.withColumn(
        "refund_rate", F.when(F.col("sold") != 0, F.col("returned").cast("double") / F.col("sold").cast("double"))
    )


def asin_weekly_ad_share(spark: SparkSession, root: str) -> DataFrame:
    """Per ASIN and Monday-start week: ad spend, valid order sales and their ratio (total cost of sales).

    Spend comes from the advertised-product reports by their start date,
    sales from valid order lines by purchase day; both are summed per
    (asin, week) before they meet, so the join is between small aggregates.
    """
    ads = read_table(spark, root, ADS, ["advertised_asin", "start_date", "total_spend"])
    spend = ads.groupBy(
        F.col("advertised_asin").alias("asin"), F.date_trunc("week", "start_date").cast("date").alias("week_start")
    ).agg(F.sum("total_spend").alias("ad_spend"))
    lines = od.valid_orders(read_table(spark, root, "order_report", ["asin", "purchase_date", "order_status", "sales_channel", "item_price"]))
    sales = lines.where(F.col("asin").isNotNull() & F.col("purchase_day").isNotNull()).groupBy(
        "asin", F.date_trunc("week", "purchase_day").cast("date").alias("week_start")
    ).agg(F.sum("item_price").alias("sales"))
    j = spend.join(sales, ["asin", "week_start"], "full")
    out = j.select(
        "asin", "week_start",
        F.coalesce("ad_spend", F.lit(0)).cast("decimal(18,2)").alias("ad_spend"),
        F.coalesce("sales", F.lit(0)).cast("decimal(18,2)").alias("sales"),
    )
    # Spend without sales has no share; a 0 would make the worst products look best.
    return out.withColumn("ad_share", F.when(F.col("sales") > 0, ratio_2dp("ad_spend", "sales")))


def storage_fee_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per ASIN and charge month: storage fee, average units on hand and fee per unit, to flag slow movers.

    A re-downloaded month is counted once, from the greatest file that holds it and no other month,
    or from the greatest one at all when every file with the month mixes months.
    """
    rows = read_table(spark, root, STORAGE, ["file_name", "asin", "month_of_charge", "average_quantity_on_hand",
                                              "estimated_monthly_storage_fee"])
    dated = rows.withColumn("month", lg.month_start("month_of_charge")).where(F.col("month").isNotNull() & F.col("asin").isNotNull())
    files = dated.groupBy("file_name").agg(F.collect_set("month").alias("months"))
    choice = F.max(F.struct(F.size("months") == 1, "file_name"))["file_name"]
    source = files.withColumn("month", F.explode("months")).groupBy("month").agg(choice.alias("file_name"))
    chosen = dated.join(source, ["month", "file_name"], "left_semi")
    per = chosen.groupBy("asin", "month").agg(
        F.coalesce(F.sum("estimated_monthly_storage_fee"), F.lit(0)).cast("decimal(18,4)").alias("storage_fee"),
        F.sum("average_quantity_on_hand").alias("units_on_hand"),
    )
    return per.withColumn(
        "fee_per_unit",
        F.when(F.col("units_on_hand") > 0, F.col("storage_fee").cast("double") / F.col("units_on_hand")),
    )


def missing_downloads(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per kind of report, the unbroken runs of days that no file covers, from its first covered day to the day before as_of.

    Storage files cover whole months and are due up to the last full month. The
    runs are the gaps between the periods in order: one row per different period.
    """
    terms = read_table(spark, root, "term_snapshots", ["file_name", "last_day"]).groupBy("file_name").agg(F.max("last_day").alias("low"))
    batches = lg.batch_periods(read_table(spark, root, SETTLEMENTS, ["batch"]))
    months = lg.storage_file_months(read_table(spark, root, STORAGE, ["file_name", "month_of_charge"])).where("NOT mixed AND bad_rows = 0")
    ads = read_table(spark, root, ADS, ["start_date", "end_date"])
    yesterday = as_of - dt.timedelta(days=1)
    kinds = [("search_terms", terms, "low", F.col("low"), yesterday), ("transactions", batches, "period_start", F.col("period_end"), yesterday),
             ("storage", months, "first_month", F.last_day("first_month"), as_of.replace(day=1) - dt.timedelta(days=1)), ("advertising", ads, "start_date", F.col("end_date"), yesterday)]
    periods = union_batches([rows.select(F.lit(kind).alias("kind"), F.col(low).alias("low"), high.alias("high"), F.lit(due).alias("due")).where("low <= high").distinct()
                             for kind, rows, low, high, due in kinds])
    order = Window.partitionBy("kind").orderBy("low", "high")
    covered = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))  # up to this period
    gaps = periods.select("kind", F.date_add(covered, 1).alias("from_day"), F.least(F.date_sub(F.lead("low").over(order), 1), "due").alias("to_day"))
    return gaps.where("from_day <= to_day").withColumn("days", (F.date_diff("to_day", "from_day") + 1).cast("bigint"))
