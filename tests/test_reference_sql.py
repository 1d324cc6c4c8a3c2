"""Every report with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same_rows
from shelfwise.plans import reference_sql, reference_sql_names

MODULES = [
    "shelfwise.plans.advertising",
    "shelfwise.plans.ledgers",
    "shelfwise.plans.orders",
    "shelfwise.plans.inventory",
    "shelfwise.plans.keywords",
    "shelfwise.plans.ingest",
    "shelfwise.plans.transactions",
    "shelfwise.streaming.daily_units",
    "shelfwise.streaming.rules",
    "shelfwise.streaming.term_deltas",
    "shelfwise.streaming.ledgers",
]


def job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if callable(fn) and fn.__module__ == module:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert_same_rows(job(name)(spark, root), root, reference_sql(name))
