"""Negative-keyword rules from sheet edits, and the notes they put on weekly search terms.

Each rep keeps a workbook. On the 'Negative Kewords' tab (spelled so), typing
a rule text in column 4 stamps the row with the date and the campaign and ad
group currently selected on 'Weekly_View' (cells C1 and C2); typing a rule
type in column 5 then labels the rep's weekly search terms in that campaign
and ad group: 'AM' when the type contains AM, else 'Negative'; exact match
when it contains EXACT, else phrase (substring) match. Replaying the edit log
in edit order reproduces the rules, so the edit log is the source of truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import rule_is_exact, rule_note, stamp_date
from shelfwise.operators.asof import DEFAULT_BUCKET_WIDTH, carry_forward

RULES_TAB = "Negative Kewords"
SELECTION_TAB = "Weekly_View"
TEXT_COLUMN, TYPE_COLUMN = 4, 5
CAMPAIGN_COLUMN, AD_GROUP_COLUMN = 2, 3
RULE_ZONE = "America/Los_Angeles"
EDIT_COLUMNS = ["edit_seq", "ts", "recipient", "sheet", "row_no", "col_no", "value"]
RULE_COLUMNS = ["edit_seq", "recipient", "row_no", "rule_date", "campaign", "ad_group", "rule_text", "rule_type", "note", "exact"]
WEEKLY_KEYS = ["recipient", "campaign", "ad_group", "keyword", "match_type", "search_term"]


def _non_empty(value: Column) -> Column:
    return value.isNotNull() & (value != "")


def _on_rule_row(col_no: int) -> Column:
    return (F.col("sheet") == RULES_TAB) & (F.col("row_no") > 1) & (F.col("col_no") == col_no)


def is_text_edit() -> Column:
    return _on_rule_row(TEXT_COLUMN) & _non_empty(F.col("value"))


def is_type_edit() -> Column:
    return _on_rule_row(TYPE_COLUMN) & _non_empty(F.col("value"))


def route_edits(edits: DataFrame) -> DataFrame:
    """Labels each edit 'text', 'type' or 'ignored', as the workbook's edit trigger routes them.

    The trigger skips only the header row (row 1) of the rules tab.
    """
    on_tab = (F.col("sheet") == RULES_TAB) & (F.col("row_no") != 1) & _non_empty(F.col("value"))
    route = (
        F.when(on_tab & (F.col("col_no") == TEXT_COLUMN), "text")
        .when(on_tab & (F.col("col_no") == TYPE_COLUMN), "type")
        .otherwise("ignored")
    )
    return edits.select("edit_seq", "recipient", "sheet", "row_no", "col_no", "value", route.alias("route"))


def _written(value: Column) -> Column:
    return F.struct(value.alias("v"))


SELECTION_FIELDS = ["sel_campaign", "sel_ad_group"]
CELL_FIELDS = ["w_campaign", "w_ad_group", "w_text", "w_date"]


def rule_edits(edits: DataFrame) -> DataFrame:
    """The edits that can bear on a rule: those of the rules tab and of the selection tab."""
    return edits.where(F.col("sheet").isin(RULES_TAB, SELECTION_TAB)).select(*EDIT_COLUMNS)


def rule_log(edits: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One rule per rule-type edit, with the row's campaign, ad group, text and date just before it."""
    e = edits.select(*EDIT_COLUMNS)

    # The Weekly_View selection at each rule-text edit.
    selecting = (F.col("sheet") == SELECTION_TAB) & (F.col("col_no") == 3)
    sel = e.where((selecting & F.col("row_no").isin(1, 2)) | is_text_edit()).select(
        *EDIT_COLUMNS,
        F.when(selecting & (F.col("row_no") == 1), _written(F.col("value"))).alias("sel_campaign"),
        F.when(selecting & (F.col("row_no") == 2), _written(F.col("value"))).alias("sel_ad_group"),
    )
    texts = carry_forward(sel, ["recipient"], "edit_seq", SELECTION_FIELDS, bucket_width).where(is_text_edit())

    # Writes to each rule row's cells, from text edits and from direct cell edits.
    stamped = texts.select(
        "edit_seq", "recipient", "row_no", F.lit(None).cast("string").alias("rule_type"),
        F.coalesce(F.col("sel_campaign"), _written(F.lit(None).cast("string"))).alias("w_campaign"),
        F.coalesce(F.col("sel_ad_group"), _written(F.lit(None).cast("string"))).alias("w_ad_group"),
        _written(F.col("value")).alias("w_text"),
        _written(stamp_date(F.col("ts"), RULE_ZONE)).alias("w_date"),
    )
    direct = e.where(
        (F.col("sheet") == RULES_TAB) & (F.col("row_no") > 1)
        & (F.col("col_no").isin(CAMPAIGN_COLUMN, AD_GROUP_COLUMN) | (F.col("col_no") == TEXT_COLUMN) & ~is_text_edit())
    ).select(
        "edit_seq", "recipient", "row_no", F.lit(None).cast("string").alias("rule_type"),
        F.when(F.col("col_no") == CAMPAIGN_COLUMN, _written(F.col("value"))).alias("w_campaign"),
        F.when(F.col("col_no") == AD_GROUP_COLUMN, _written(F.col("value"))).alias("w_ad_group"),
        F.when(F.col("col_no") == TEXT_COLUMN, _written(F.col("value"))).alias("w_text"),
        F.lit(None).cast("struct<v:date>").alias("w_date"),
    )
    types = e.where(is_type_edit()).select(
        "edit_seq", "recipient", "row_no", F.col("value").alias("rule_type"),
        *[F.lit(None).cast("struct<v:string>").alias(c) for c in ["w_campaign", "w_ad_group", "w_text"]],
        F.lit(None).cast("struct<v:date>").alias("w_date"),
    )
    events = stamped.unionByName(direct).unionByName(types)
    state = carry_forward(events, ["recipient", "row_no"], "edit_seq", CELL_FIELDS, bucket_width)
    return state.where(F.col("rule_type").isNotNull()).select(
        "edit_seq", "recipient", "row_no",
        F.col("w_date.v").alias("rule_date"),
        F.col("w_campaign.v").alias("campaign"),
        F.col("w_ad_group.v").alias("ad_group"),
        F.coalesce(F.col("w_text.v"), F.lit("")).alias("rule_text"),
        "rule_type",
        rule_note("rule_type").alias("note"),
        rule_is_exact("rule_type").alias("exact"),
    )


def _dealt_by_key(rows: DataFrame) -> DataFrame:
    """Rows that are dealt out by key wherever they are joined, never copied to every task.

    Spark judges their size by that of the compressed files they come from, which
    may be a hundredth of what they take in memory.
    """
    return rows.hint("merge")


def exact_matches(weekly: DataFrame, rules: DataFrame) -> DataFrame:
    """Weekly rows whose search term equals an exact rule's text in the same recipient, campaign, ad group."""
    r = rules.where(F.col("exact")).select(
        "recipient", "campaign", "ad_group", F.col("rule_text").alias("search_term"), "edit_seq", "note"
    )
    w = _dealt_by_key(weekly.select(*WEEKLY_KEYS))
    return w.join(r, ["recipient", "campaign", "ad_group", "search_term"]).select(*WEEKLY_KEYS, "edit_seq", "note")


GRAM = 4
GROUP_KEYS = ["recipient", "campaign", "ad_group"]


def _grams(text: Column, k: Column) -> Column:
    """The distinct substrings of length k of a text (the text itself when shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - k + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: text.substr(i, k)))


def _rarest_grams(rules: DataFrame, term_grams: DataFrame) -> DataFrame:
    """Each non-empty rule text keyed by its least frequent GRAM-long substring among its ad group's terms.

    A term containing the text contains every one of its substrings, so any of
    them is a correct key; the rarest gives the fewest candidates. A text
    shorter than GRAM is keyed by itself.
    """
    texts = rules.select(*GROUP_KEYS, "rule_text").distinct()
    short = texts.where(F.length("rule_text") < GRAM).withColumn("gram", F.col("rule_text"))
    long = texts.where(F.length("rule_text") >= GRAM).withColumn("gram", F.explode(_grams(F.col("rule_text"), F.lit(GRAM))))
    freq = term_grams.groupBy(*GROUP_KEYS, "gram").agg(F.count(F.lit(1)).alias("terms"))
    scored = long.join(freq, GROUP_KEYS + ["gram"], "left").withColumn("terms", F.coalesce("terms", F.lit(0)))
    return short.unionByName(scored.groupBy(*GROUP_KEYS, "rule_text").agg(F.min_by("gram", "terms").alias("gram")))


def phrase_matches(weekly: DataFrame, rules: DataFrame) -> DataFrame:
    """Weekly rows whose search term contains a phrase rule's text (case-sensitive substring).

    Blocking on q-grams keeps the join from pairing every term with every rule
    of its ad group. Only ad groups with phrase rules take part: each of their
    distinct terms is expanded into its substrings of the lengths that the ad
    group's rules need (linear in the term's length), each rule text is keyed by
    its rarest one, and only terms holding that key are tested with the exact
    substring check. An empty rule text is contained in every term, so it is
    joined to its whole ad group.
    """
    phrases = rules.where(~F.col("exact")).select(*GROUP_KEYS, "rule_text", "edit_seq", "note")
    spelled = phrases.where(F.length("rule_text") > 0)
    needed = spelled.groupBy(*GROUP_KEYS).agg(F.collect_set(F.least(F.length("rule_text"), F.lit(GRAM))).alias("lengths"))
    rows = _dealt_by_key(weekly.select(*WEEKLY_KEYS))
    terms = rows.select(*GROUP_KEYS, "search_term").distinct().join(needed, GROUP_KEYS)
    grams = _dealt_by_key(terms.select(
        *GROUP_KEYS, "search_term", F.explode(F.array_distinct(F.flatten(F.transform("lengths", lambda k: _grams(F.col("search_term"), k))))).alias("gram")))
    candidates = grams.join(_rarest_grams(spelled, grams), GROUP_KEYS + ["gram"])
    found = candidates.where(F.col("search_term").contains(F.col("rule_text"))).select(*GROUP_KEYS, "search_term", "rule_text")
    matched = rows.join(found.join(spelled, GROUP_KEYS + ["rule_text"]), GROUP_KEYS + ["search_term"])
    whole_group = rows.join(phrases.where(F.col("rule_text") == ""), GROUP_KEYS)
    return matched.select(*WEEKLY_KEYS, "edit_seq", "note").unionByName(whole_group.select(*WEEKLY_KEYS, "edit_seq", "note"))


def latest_rule_per_row(matches: DataFrame) -> DataFrame:
    """The note of the matching rule with the greatest edit_seq, per weekly row."""
    return matches.groupBy(*WEEKLY_KEYS).agg(
        F.max_by("note", "edit_seq").alias("note"), F.max("edit_seq").alias("rule_seq")
    )


def notes(weekly: DataFrame, rules: DataFrame) -> DataFrame:
    """Every weekly row with the note of its latest matching rule, '' when none matches.

    Of rules with the same ad group, text and kind only the latest can win, so only it is matched.
    """
    rules = rules.groupBy(*GROUP_KEYS, "rule_text", "exact").agg(
        F.max_by("note", "edit_seq").alias("note"), F.max("edit_seq").alias("edit_seq"))
    best = latest_rule_per_row(exact_matches(weekly, rules).unionByName(phrase_matches(weekly, rules)))
    joined = weekly.select(*WEEKLY_KEYS).join(best, WEEKLY_KEYS, "left")
    return joined.select(*WEEKLY_KEYS, F.coalesce("note", F.lit("")).alias("note"), "rule_seq")


def rule_activity(rules: DataFrame) -> DataFrame:
    """Rules per recipient, date, note and matching kind."""
    return rules.groupBy("recipient", "rule_date", "note", "exact").agg(F.count(F.lit(1)).cast("bigint").alias("rules"))
