"""Properties checked on generated inputs against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from tests_support import growing_snapshots

from shelfwise.functions import ratio_2dp
from shelfwise.operators import advertising as ad
from shelfwise.operators import keywords as kw
from shelfwise.operators import ledgers as lg
from shelfwise.operators.asof import carry_forward

LA = ZoneInfo("America/Los_Angeles")
BASE = dt.datetime(2026, 7, 27, 6, 0, 0)
SPARK_SETTINGS = settings(max_examples=12, deadline=None)

edit = st.tuples(
    st.sampled_from(["r1", "r2"]),
    st.sampled_from([kw.RULES_TAB, kw.RULES_TAB, kw.SELECTION_TAB, "Weekly"]),
    st.integers(1, 3),
    st.integers(2, 5),
    st.sampled_from([None, "", " ", "mug", "C1", "G1", "AM EXACT", "PHRASE", "am phrase"]),
    st.integers(-600, 600),
)


def python_replay(edits):
    """The rule log by replaying edits one by one, as the workbook does."""
    cells, dates, out = {}, {}, []
    for seq, (recipient, sheet, row, col, value, minutes) in sorted(edits.items()):
        ts = BASE + dt.timedelta(minutes=minutes)
        rule_row = sheet == kw.RULES_TAB and row > 1 and value not in (None, "")
        if rule_row and col == kw.TEXT_COLUMN:
            cells[(recipient, sheet, row, 2)] = cells.get((recipient, kw.SELECTION_TAB, 1, 3))
            cells[(recipient, sheet, row, 3)] = cells.get((recipient, kw.SELECTION_TAB, 2, 3))
            dates[(recipient, row)] = ts.replace(tzinfo=dt.timezone.utc).astimezone(LA).date()
        elif rule_row and col == kw.TYPE_COLUMN:
            out.append((
                seq, recipient, row, dates.get((recipient, row)), cells.get((recipient, sheet, row, 2)),
                cells.get((recipient, sheet, row, 3)), cells.get((recipient, sheet, row, 4)) or "", value,
                "AM" if "AM" in value else "Negative", "EXACT" in value,
            ))
        cells[(recipient, sheet, row, col)] = value
    return sorted(out)


@SPARK_SETTINGS
@given(st.lists(edit, min_size=1, max_size=40), st.sampled_from([1, 3, 1 << 16]))
def test_rule_log_equals_sequential_replay(spark, edits, width):
    by_seq = {i * 2 + 1: e for i, e in enumerate(edits)}
    rows = [(seq, BASE + dt.timedelta(minutes=m), r, s, row, col, v) for seq, (r, s, row, col, v, m) in by_seq.items()]
    df = spark.createDataFrame(list(reversed(rows)),
                               "edit_seq bigint, ts timestamp_ntz, recipient string, sheet string, row_no bigint, col_no int, value string")
    got = sorted(tuple(r) for r in kw.rule_log(df, bucket_width=width).collect())
    assert got == python_replay(by_seq)


@SPARK_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=30),
       st.integers(1, 4))
def test_carry_forward_takes_latest_write(spark, events, width):
    rows = [(k, seq, None if v is None else (v,)) for seq, (k, _, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "k int, seq bigint, f struct<v:int>")
    got = {(r.k, r.seq): (None if r.f is None else r.f.v) for r in carry_forward(df, ["k"], "seq", ["f"], width).collect()}
    latest, want = {}, {}
    for k, seq, f in rows:
        if f is not None:
            latest[k] = f[0]
        want[(k, seq)] = latest.get(k)
    assert got == want


@SPARK_SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(-5, 5)), min_size=1, max_size=20), st.integers(1, 5))
def test_accumulate_is_associative_and_ignores_partitioning(spark, facts, parts):
    schema = "asin string, estimated_monthly_storage_fee decimal(18,4)"
    half = len(facts) // 2
    first = spark.createDataFrame([(k, D(v)) for k, v in facts[:half]], schema)
    second = spark.createDataFrame([(k, D(v)) for k, v in facts[half:]], schema)
    stepwise = lg.accumulate(lg.asin_storage_totals(first), lg.asin_storage_totals(second), ["asin"], lg.STORAGE_MEASURES)
    whole = lg.asin_storage_totals(first.unionByName(second).repartition(parts))
    want = {}
    for k, v in facts:
        want[k] = want.get(k, 0) + v
    assert {r.asin: r.storage_fee for r in whole.collect()} == {k: D(v) for k, v in want.items()}
    assert {r.asin: r.storage_fee for r in stepwise.collect()} == {k: D(v) for k, v in want.items()}


@SPARK_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 100_000), st.integers(-2, 500)), min_size=1, max_size=30))
def test_ratio_rounds_half_to_even_like_float_rounding(spark, pairs):
    df = spark.createDataFrame([(D(c) / 100, n) for c, n in pairs], "cost decimal(18,2), clicks bigint")
    got = [r.r for r in df.select(ratio_2dp("cost", "clicks").alias("r")).collect()]
    want = []
    for c, n in pairs:
        if n <= 0:
            want.append(0.0)
        else:
            x = float(D(c) / 100) / float(n) * 100.0
            want.append(float(round(x)) / 100.0 if not math.isinf(x) else x)
    assert got == want


def test_deltas_of_a_steadily_growing_term_add_up(spark):
    snaps = growing_snapshots(spark, [10, 15, 40, 41, 90])
    deltas = ad.snapshot_deltas(spark, snaps)
    assert sum(r.impressions for r in deltas.collect()) == 90 - 10


@SPARK_SETTINGS
@given(st.lists(st.text(alphabet="ab é", max_size=9), min_size=1, max_size=8),
       st.lists(st.text(alphabet="ab é", max_size=6), min_size=1, max_size=6))
def test_phrase_matching_equals_substring_test(spark, terms, texts):
    weekly = spark.createDataFrame([("r", "C", "G", "k", "BROAD", t) for t in dict.fromkeys(terms)],
                                   "recipient string, campaign string, ad_group string, keyword string, match_type string, search_term string")
    rules = spark.createDataFrame([(i, "r", "C", "G", t, "Negative", False) for i, t in enumerate(texts)],
                                  "edit_seq bigint, recipient string, campaign string, ad_group string, rule_text string, note string, exact boolean")
    got = sorted((r.search_term, r.edit_seq) for r in kw.phrase_matches(weekly, rules).collect())
    want = sorted((t, i) for t in dict.fromkeys(terms) for i, x in enumerate(texts) if x in t)
    assert got == want
