"""Negative-keyword reports: the rule log, edit routing, matches and noted weekly terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import keywords as kw
from shelfwise.plans.advertising import rep_weekly_extract
from shelfwise.session import checkpoint_root
from shelfwise.sources import read_table

EDITS = "sheet_edits"


def _edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EDITS, kw.EDIT_COLUMNS)


def routed_rule_edits(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet edit labelled as a rule-text edit, a rule-type edit or ignored."""
    return kw.route_edits(_edits(spark, root))


def rule_log(spark: SparkSession, root: str) -> DataFrame:
    """Rules replayed from the reps' edits, each with campaign, ad group, text, type and date."""
    return kw.rule_log(_edits(spark, root))


def rep_rule_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rules per rep, day, note and matching kind."""
    return kw.rule_activity(kw.rule_log(_edits(spark, root)))


def exact_rule_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a rep's weekly rows and exact rules whose text equals the search term."""
    return kw.exact_matches(rep_weekly_extract(spark, root), kw.rule_log(_edits(spark, root)))


def phrase_rule_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a rep's weekly rows and phrase rules whose text the search term contains."""
    weekly, rules = _weekly_and_rules(spark, root)
    return kw.phrase_matches(weekly, rules)


def _weekly_and_rules(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The reps' weekly rows and the rule log, each computed once and checkpointed.

    Both are read by the exact and the phrase matching and by the final join;
    checkpointing them to the shared checkpoint folder cuts the lineage so they
    are not recomputed for each reader.
    """
    checkpoint_root(spark)
    return rep_weekly_extract(spark, root).checkpoint(), kw.rule_log(_edits(spark, root)).checkpoint()


def negative_keyword_notes(spark: SparkSession, root: str) -> DataFrame:
    """Each rep's weekly rows with the note of the latest matching rule they entered."""
    weekly, rules = _weekly_and_rules(spark, root)
    return kw.notes(weekly, rules)


def noted_weekly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each rep's whole weekly rows with their note."""
    weekly, rules = _weekly_and_rules(spark, root)
    return weekly.join(kw.notes(weekly, rules).select(*kw.WEEKLY_KEYS, "note"), kw.WEEKLY_KEYS).select(*weekly.columns, "note")


def noted_term_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per rep and note, the weekly terms, spend and sales: what each kind of rule is holding back."""
    return noted_weekly_rows(spark, root).groupBy("recipient", "note").agg(
        F.count(F.lit(1)).cast("bigint").alias("terms"),
        F.sum("ads_cost").cast("decimal(18,2)").alias("ads_cost"),
        F.sum(F.col("same_sales") + F.col("other_sales")).cast("decimal(18,2)").alias("sales"),
    )


def uncovered_zero_sale_terms(spark: SparkSession, root: str, min_cost: str = "5.00") -> DataFrame:
    """Per rep, weekly terms that cost at least min_cost, sold nothing and no rule of theirs covers yet."""
    weekly, rules = _weekly_and_rules(spark, root)
    zero = weekly.where(
        (F.col("ads_cost") >= F.lit(min_cost).cast("decimal(18,2)")) & ((F.col("same_sales") + F.col("other_sales")) == 0)
    )
    noted = kw.notes(zero, rules).where(F.col("note") == "")
    return zero.join(noted.select(*kw.WEEKLY_KEYS), kw.WEEKLY_KEYS, "left_semi").select(*kw.WEEKLY_KEYS, "clicks", "ads_cost")
