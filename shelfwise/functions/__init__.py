"""Scalar column expressions shared by the reports."""

from shelfwise.functions.columns import (
    ad_cost_of_sales,
    blank_to_null,
    cost_per_click,
    filename_period,
    is_previous_period,
    month_start,
    null_safe_sum,
    parse_amount,
    parse_whole_number,
    plain_text,
    purchase_day,
    ratio_2dp,
    referral_rate,
    round_half_even_2dp,
    rule_is_exact,
    rule_note,
    stamp_date,
    strip_text,
)

__all__ = [
    "ad_cost_of_sales",
    "blank_to_null",
    "cost_per_click",
    "filename_period",
    "is_previous_period",
    "month_start",
    "null_safe_sum",
    "parse_amount",
    "parse_whole_number",
    "plain_text",
    "purchase_day",
    "ratio_2dp",
    "referral_rate",
    "round_half_even_2dp",
    "rule_is_exact",
    "rule_note",
    "stamp_date",
    "strip_text",
]
