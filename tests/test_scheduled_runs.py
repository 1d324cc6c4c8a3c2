"""Daily ledger runs over a backlog, a run that breaks off, and sheets that cannot be written."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from compare import normalized
from shelfwise.operators.incremental import TransactionLedger
from shelfwise.plans import ledgers
from shelfwise.sinks import publish_sheets, published_sheet


def log_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backlog_crash_and_repeat(spark, sf0001, tmp_path, monkeypatch):
    path = str(tmp_path / "ledgers")
    monkeypatch.setattr(TransactionLedger, "daily_step", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # the storage file of the first day is already stored
        ledgers.scheduled_ledger_runs(spark, sf0001, ledger_path=path)
    monkeypatch.undo()
    log = log_rows(ledgers.scheduled_ledger_runs(spark, sf0001, ledger_path=path))
    assert log_rows(ledgers.scheduled_ledger_runs(spark, sf0001, ledger_path=path)) == log

    one_by_one = {"storage": [], "transaction": []}
    for feed, _, file, _ in log_rows(ledgers.ledger_catchup(spark, sf0001)):
        one_by_one[feed].append(file)
    for feed, files in one_by_one.items():
        assert [file for _, name, file, _ in log if name == feed and file] == files
    days = sorted({day for day, *_ in log})
    assert days == [ledgers.DEFAULT_AS_OF + dt.timedelta(days=i) for i in range(1 + max(map(len, one_by_one.values())))]

    newest = sorted((tmp_path / "ledgers" / "views").iterdir())[-1]
    same = lambda part, want: normalized(tuple(r) for r in spark.read.parquet(f"{newest}/{part}").collect()) == normalized(tuple(r) for r in want.collect())
    assert same("storage", ledgers.storage_ledger(spark, sf0001, one_by_one["storage"]))
    assert same("transactions", ledgers.transaction_ledger(spark, sf0001, one_by_one["transaction"]))
    assert same("fees", ledgers.fee_refresh(spark, sf0001, as_of=days[-1]))


def test_a_sheet_that_fails_stops_no_other(spark, tmp_path):
    schema = "recipient string, term string, cost int"
    first = [("Ana", "a", 1), ("ana", " b\t\"x\" ", 2), ("Ana ", "c", 3), ("Bo", "d", 4)]
    assert publish_sheets(spark.createDataFrame(first, schema), str(tmp_path)) == dict.fromkeys(["Ana", "Ana ", "ana", "Bo"])
    assert [tuple(r) for r in published_sheet(spark, str(tmp_path), "ana").collect()] == [("ana", " b\t\"x\" ", "2")]

    (tmp_path / "recipient-Cy").write_text("a file where the sheet's folder should be")
    outcome = publish_sheets(spark.createDataFrame([("Ana", "new", 9), ("Cy", "e", 5), ("Di", "f", 6)], schema), str(tmp_path))
    assert outcome["Cy"] and outcome["Ana"] is None and outcome["Di"] is None
    terms = {name: [r.term for r in published_sheet(spark, str(tmp_path), name).collect()] for name in ("Ana", "Bo", "Di")}
    assert terms == {"Ana": ["new"], "Bo": ["d"], "Di": ["f"]}
    assert Path(tmp_path / "recipient-Cy").is_file()
