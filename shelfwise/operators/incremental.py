"""Ledgers loaded file by file behind their gates, each load one committed version.

A ledger version holds the running totals per key and the load mark, so the
mark can never run ahead of, or behind, the totals. Rerunning after a crash
starts from the last committed version: a file whose load was committed is
behind the mark and is never admitted again.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import gates
from shelfwise.operators.ledgers import (
    STORAGE_MEASURES,
    TRANSACTION_MEASURES,
    accumulate,
    asin_storage_totals,
    batch_sku_net,
    merge_fees,
    sku_totals,
)
from shelfwise.sinks.versions import VersionedTable


def _date(text) -> dt.date | None:
    return None if text in (None, "") else dt.date.fromisoformat(str(text))


class _Ledger:
    feed = ""
    keys: list[str] = []
    measures: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = VersionedTable(spark, path)
        self._meta = self.store.meta()

    def _schema(self) -> str:
        return ", ".join([f"{k} string" for k in self.keys] + [f"{c} {t}" for c, t in self.measures.items()])

    def seed(self, mark: dt.date | None) -> None:
        """Starts an empty ledger at a mark, unless it already has versions."""
        if self.store.latest() is None:
            empty = self.spark.createDataFrame([], self._schema())
            self._meta = {"feed": self.feed, "loaded_through": mark, "files": []}
            self.store.commit({"totals": empty}, self._meta)

    def mark(self) -> dt.date | None:
        return None if self._meta is None else _date(self._meta["loaded_through"])

    def files(self) -> list[str]:
        return [] if self._meta is None else list(self._meta["files"])

    def totals(self) -> DataFrame:
        return self.store.read("totals")

    def _commit(self, batch_totals: DataFrame, file_names: list[str], mark: dt.date, run_day: dt.date | None) -> None:
        new = accumulate(self.totals(), batch_totals, self.keys, self.measures)
        meta = {"feed": self.feed, "loaded_through": mark, "files": self.files() + file_names, "run_day": run_day}
        self.store.commit({"totals": new}, meta)
        self._meta = json.loads(json.dumps(meta, default=str))

    def load_all(self, totals: DataFrame, file_names: list[str], mark: dt.date | None, **notes) -> None:
        """Replaces the totals by those of all files so far, as one version with their names, the mark and further notes."""
        meta = {"feed": self.feed, "loaded_through": mark, "files": sorted(file_names), "run_day": None, **notes}
        self.store.commit({"totals": totals}, meta)
        self._meta = json.loads(json.dumps(meta, default=str))

    def _gate(self, metadata: list, mark: dt.date, as_of: dt.date):
        raise NotImplementedError

    def _totals(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _name(self, admitted) -> str:
        raise NotImplementedError

    def _mark_after(self, admitted) -> dt.date:
        raise NotImplementedError

    def plan(self, metadata: list, as_of: dt.date, limit: int | None = None) -> list:
        """The files the gate admits in turn from the current mark (metadata only, no data read)."""
        admitted, mark = [], self.mark()
        while limit is None or len(admitted) < limit:
            nxt = self._gate(metadata, mark, as_of)
            if nxt is None:
                break
            admitted.append(nxt)
            mark = self._mark_after(nxt)
        return admitted

    def fold(self, rows: DataFrame, admitted: list, run_day: dt.date | None = None) -> None:
        """Adds the admitted files' rows to the totals as one version, with the last file's mark and the day of the run."""
        if admitted:
            names = [self._name(a) for a in admitted]
            self._commit(self._totals(rows.where(F.col(self.file_column).isin(names))), names, self._mark_after(admitted[-1]), run_day)

    def step(self, rows: DataFrame, metadata: list, as_of: dt.date):
        """Admits and folds at most one file; returns it, or None."""
        admitted = self.plan(metadata, as_of, limit=1)
        self.fold(rows, admitted)
        return admitted[0] if admitted else None

    def daily_step(self, rows: DataFrame, metadata: list, day: dt.date) -> str | None:
        """The name of the file loaded by the run of `day`; a repeated run finds it stored and loads nothing more."""
        if self._meta is not None and _date(self._meta.get("run_day")) == day:
            return self.files()[-1]
        admitted = self.plan(metadata, day, limit=1)
        self.fold(rows, admitted, day)
        return self._name(admitted[0]) if admitted else None


class TransactionLedger(_Ledger):
    """Running sales, revenue, units sold and returned per sku."""

    feed = "transaction"
    keys = ["sku"]
    measures = TRANSACTION_MEASURES
    file_column = "batch"

    def _gate(self, metadata, mark, as_of):
        return gates.transaction_gate(metadata, mark, as_of)

    def _totals(self, rows):
        # Refunds net against orders per (batch, sku) before batches are added up.
        return sku_totals(batch_sku_net(rows))

    def _name(self, admitted):
        return admitted.batch

    def _mark_after(self, admitted):
        return admitted.period_end


class StorageLedger(_Ledger):
    """Running monthly storage fees per asin."""

    feed = "storage"
    keys = ["asin"]
    measures = STORAGE_MEASURES
    file_column = "file_name"

    def _gate(self, metadata, mark, as_of):
        return gates.storage_gate(metadata, mark, as_of)

    def _totals(self, rows):
        return asin_storage_totals(rows)

    def _name(self, admitted):
        return admitted.file_name

    def _mark_after(self, admitted):
        return admitted.month


class FeeLedger:
    """Price, fulfilment fee and referral rate per asin, with the refresh date."""

    feed = "fee"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = VersionedTable(spark, path)

    def mark(self) -> dt.date | None:
        meta = self.store.meta()
        return None if meta is None else _date(meta["loaded_through"])

    def fees(self) -> DataFrame | None:
        return self.store.read("fees")

    def daily_step(self, report: DataFrame, files: list[str], day: dt.date) -> str | None:
        """The name of the file that the run of `day` refreshed the fees from, also when the run is repeated."""
        meta = self.store.meta()
        if meta is not None and _date(meta["loaded_through"]) == day:
            return meta["files"][-1]
        return self.step(report, files, day, None)

    def step(self, report: DataFrame, files: list[str], as_of: dt.date, mark: dt.date | None):
        current = self.mark() if self.store.latest() is not None else mark
        admitted = gates.fee_gate(files, current, as_of)
        if admitted is not None:
            rows = report.where(F.col("file_name") == admitted)
            fees = merge_fees(self.fees(), rows, as_of)
            self.store.commit({"fees": fees}, {"feed": self.feed, "loaded_through": as_of, "files": [admitted]})
        return admitted


def catch_up(ledger: _Ledger, rows: DataFrame, metadata: list, as_of: dt.date) -> list[tuple]:
    """Repeats the ledger's gate until nothing is admitted and folds the admitted files.

    The gate sequence depends on file metadata only, so it is worked out first;
    the admitted files are then added in one aggregation and committed as one
    version with the final mark. Returns (step, file, mark after it) per file.
    """
    admitted = ledger.plan(metadata, as_of)
    ledger.fold(rows, admitted)
    return [(i, ledger._name(a), ledger._mark_after(a)) for i, a in enumerate(admitted, start=1)]
