"""Builders of small search-term inputs for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

SNAPSHOT_SCHEMA = (
    "file_name string, campaign string, ad_group string, keyword string, match_type string, search_term string, "
    "first_day date, last_day date, impressions bigint, clicks bigint, ads_cost decimal(18,2), "
    "same_transactions bigint, same_sales decimal(18,2), other_transactions bigint, other_sales decimal(18,2), "
    "currency string, portfolio string"
)


def growing_snapshots(spark, impressions: list[int]):
    """One term whose cumulative impressions are the given values in consecutive daily files."""
    first = dt.date(2026, 6, 1)
    rows = []
    for i, imp in enumerate(impressions):
        last = first + dt.timedelta(days=i)
        rows.append((f"search-term-report-{last.isoformat()}-1.txt", "C", "G", "k", "EXACT", "mug", first, last,
                     imp, i, D(i), 0, D(0), 0, D(0), "USD", None))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
