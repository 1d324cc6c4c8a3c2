"""Load gates on the landed tables, checked against a plain-Python reading of the file list."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.plans import ledgers

AS_OF = dt.date(2026, 7, 28)


def add_month(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def storage_months(spark, root):
    return {r.file_name: (r.first_month, r.mixed or r.bad_rows > 0) for r in ledgers.storage_file_months(spark, root).collect()}


def expected_storage(files, mark):
    if mark == add_month(AS_OF.replace(day=1), -1):
        return None
    wanted = add_month(mark, 1)
    names = [f for f, (m, bad) in files.items() if m == wanted and not bad]
    return max(names) if names else None


def periods(spark, root):
    return [(r.batch, r.period_start, r.period_end) for r in ledgers.settlement_batch_periods(spark, root).collect()
            if r.period_start is not None and r.period_end is not None and r.period_end >= r.period_start]


def expected_batch(batches, mark):
    if mark >= AS_OF - dt.timedelta(days=1):
        return None
    starting = [b for b in batches if b[1] == mark + dt.timedelta(days=1)]
    return max(starting, key=lambda b: (b[2], b[0]))[0] if starting else None


def test_fee_gate_skips_a_second_refresh_the_same_day(spark, sf001):
    assert ledgers.fee_report_gate(spark, sf001, mark=AS_OF, as_of=AS_OF).count() == 0
    names = {r.file_name for r in spark.read.parquet(f"{sf001}/fee_previews.parquet").select("file_name").collect()}
    assert [r.file_name for r in ledgers.fee_report_gate(spark, sf001, mark=AS_OF - dt.timedelta(days=1), as_of=AS_OF).collect()] == [max(names)]


@pytest.mark.parametrize("months_back", range(0, 8))
def test_storage_gate_follows_the_month_rule(spark, sf001, months_back):
    mark = add_month(AS_OF.replace(day=1), -1 - months_back)
    got = [r.file_name for r in ledgers.storage_month_gate(spark, sf001, mark=mark, as_of=AS_OF).collect()]
    want = expected_storage(storage_months(spark, sf001), mark)
    assert got == ([want] if want else [])


def test_transaction_gate_follows_the_period_rule(spark, sf001):
    batches = periods(spark, sf001)
    for mark in sorted({b[1] - dt.timedelta(days=1) for b in batches}) + [AS_OF - dt.timedelta(days=1)]:
        got = [r.batch for r in ledgers.transaction_period_gate(spark, sf001, mark=mark, as_of=AS_OF).collect()]
        want = expected_batch(batches, mark)
        assert got == ([want] if want else []), mark


def test_catchup_repeats_the_gates_until_nothing_is_admitted(spark, sf001):
    steps = ledgers.ledger_catchup(spark, sf001).collect()
    files, mark, want = storage_months(spark, sf001), dt.date(2026, 1, 1), []
    while (nxt := expected_storage(files, mark)) is not None:
        mark = files[nxt][0]
        want.append(("storage", nxt, mark))
    batches, day = periods(spark, sf001), dt.date(2026, 5, 31)
    while (nxt := expected_batch(batches, day)) is not None:
        day = next(b[2] for b in batches if b[0] == nxt)
        want.append(("transaction", nxt, day))
    assert sorted((r.feed, r.file, r.loaded_through) for r in steps) == sorted(want)
