"""Load gates: which landed file each ledger loads next.

Gates decide on file metadata only (names, the periods or months they
carry), so they run on the driver over a few rows per file. A load mark is
the last date or month a ledger holds. Gates admit at most one file per
call; repeating a gate after each load catches a ledger up, and a missing
period stops it until the gap is filled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwise.operators.ledgers import batch_periods, storage_file_months


@dataclass(frozen=True)
class StorageFile:
    file_name: str
    month: dt.date | None
    mixed: bool


@dataclass(frozen=True)
class TransactionBatch:
    batch: str
    period_start: dt.date | None
    period_end: dt.date | None


def _add_month(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, 1)


def fee_gate(files: list[str], mark: dt.date | None, as_of: dt.date) -> str | None:
    """The greatest fee file name (text order) unless the fees were already refreshed today."""
    if mark is not None and mark == as_of:
        return None
    return max(files) if files else None


def storage_gate(files: list[StorageFile], mark: dt.date, as_of: dt.date) -> StorageFile | None:
    """The file for the month after the mark; nothing when up to date or when that month is missing."""
    if mark == _add_month(as_of.replace(day=1), -1):
        return None
    wanted = _add_month(mark.replace(day=1), 1)
    candidates = [f for f in files if not f.mixed and f.month == wanted]
    return max(candidates, key=lambda f: f.file_name) if candidates else None


def transaction_gate(batches: list[TransactionBatch], mark: dt.date, as_of: dt.date) -> TransactionBatch | None:
    """The batch starting the day after the mark with the latest end (greatest name on a tie)."""
    if mark >= as_of - dt.timedelta(days=1):
        return None
    start = mark + dt.timedelta(days=1)
    # A name whose end precedes its start carries no period and is never admitted.
    candidates = [b for b in batches if b.period_start == start and b.period_end is not None and b.period_end >= start]
    return max(candidates, key=lambda b: (b.period_end, b.batch)) if candidates else None


# --- metadata from the tables ---------------------------------------------------


def fee_files(fees: DataFrame) -> list[str]:
    return [r.file_name for r in fees.select("file_name").distinct().collect()]


def storage_files(storage: DataFrame) -> list[StorageFile]:
    months = storage_file_months(storage)
    rows = months.collect()
    return [StorageFile(r.file_name, r.first_month, bool(r.mixed) or r.bad_rows > 0) for r in rows]


def transaction_batches(rows: DataFrame) -> list[TransactionBatch]:
    periods = batch_periods(rows.select("batch"))
    return [
        TransactionBatch(r.batch, r.period_start, r.period_end)
        for r in periods.collect()
    ]
