"""Column expressions: all native Spark functions, so they stay inside codegen.

Money arrives as decimals and is summed as decimals, so totals do not depend
on partition order. Ratios are doubles rounded to two places half to even,
the way a float column rounded to two decimals behaves in the seller's
spreadsheets: scale by 100, round to the nearest even integer, scale back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations used in settlement file names such as 2026Jun1.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Leading or trailing white space: ASCII spaces, tabs and line breaks, NEL and every Unicode separator.
_EDGE_SPACE = r"^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_2dp(x: Column) -> Column:
    """Double rounded to 2 places half to even, as rint(x * 100) / 100."""
    return F.rint(x.cast("double") * 100.0) / 100.0


def ratio_2dp(numerator: Column | str, divisor: Column | str) -> Column:
    """numerator / divisor to 2 places; 0 when the divisor is 0 or less; null when an operand is null."""
    n, d = _col(numerator), _col(divisor)
    return (
        F.when(d > 0, round_half_even_2dp(n.cast("double") / d.cast("double")))
        .when(d <= 0, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


def cost_per_click(cost: Column | str = "ads_cost", clicks: Column | str = "clicks") -> Column:
    """Ad cost per click, 2 places."""
    return ratio_2dp(cost, clicks)


def ad_cost_of_sales(
    cost: Column | str = "ads_cost", same: Column | str = "same_sales", other: Column | str = "other_sales"
) -> Column:
    """Ad cost over attributed sales (same-SKU plus other-SKU), as a fraction to 2 places."""
    return ratio_2dp(cost, _col(same) + _col(other))


def referral_rate(fee: Column | str, price: Column | str) -> Column:
    """Referral fee over price, 2 places; null if either is null or the price is 0."""
    f, p = _col(fee), _col(price)
    return F.when(f.isNotNull() & p.isNotNull() & (p != 0), round_half_even_2dp(f.cast("double") / p.cast("double")))


def purchase_day(text: Column | str) -> Column:
    """The date written in the first ten characters of a timestamp text; no zone shift."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def strip_text(c: Column | str) -> Column:
    """Removes leading and trailing white space, tabs and Unicode spaces included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def plain_text(c: Column | str) -> Column:
    """Lower case, no white space at either end and one space for each run of it inside, Unicode spaces included."""
    return F.regexp_replace(strip_text(F.lower(_col(c))), r"[\s\x{0B}\x{85}\p{Z}]+", " ")


def blank_to_null(c: Column | str) -> Column:
    """Null for null, empty or all-space text."""
    x = _col(c)
    return F.when(F.trim(x) != "", x)


def parse_amount(c: Column | str, scale: int = 2) -> Column:
    """Amount text with ',' grouping to decimal(18, scale); blank is null, unparsable is null."""
    x = blank_to_null(c)
    return F.regexp_replace(F.trim(x), ",", "").try_cast(f"decimal(18,{scale})")


def parse_whole_number(c: Column | str) -> Column:
    """Whole-number text with ',' grouping, `3` or `3.0`, to bigint; blank is null, anything else unparsable is null."""
    number = F.regexp_replace(F.trim(blank_to_null(c)), ",", "").try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def month_start(text: Column | str) -> Column:
    """First day of a yyyy-MM month text; null when it does not parse."""
    x = _col(text)
    return F.when(x.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(x, F.lit("-01")), "yyyy-MM-dd"))


def filename_period(name: Column | str) -> tuple[Column, Column]:
    """(start, end) dates of a name like 2026Jun1-2026Jun7CustomTransaction.csv, days unpadded, else nulls."""
    n = _col(name)
    pattern = r"^(\d{4})([A-Z][a-z]{2})([1-9]\d?)-(\d{4})([A-Z][a-z]{2})([1-9]\d?)CustomTransaction\.csv$"
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])

    def date_at(year_group: int) -> Column:
        year = F.regexp_extract(n, pattern, year_group)
        month = F.array_position(months, F.regexp_extract(n, pattern, year_group + 1))
        day = F.regexp_extract(n, pattern, year_group + 2)
        text = F.concat_ws("-", year, month.cast("string"), day)
        return F.when(n.rlike(pattern) & (month > 0), F.try_to_date(text, "yyyy-M-d"))

    return date_at(1), date_at(4)


def is_previous_period(earlier: Column | str, later: Column | str, unit: str = "month") -> Column:
    """Whether `earlier` is exactly one month (or one day) before `later`."""
    a, b = _col(earlier), _col(later)
    if unit == "month":
        return a == F.add_months(F.trunc(b, "month"), -1)
    if unit == "day":
        return a == F.date_sub(b, 1)
    raise ValueError(f"unit must be 'month' or 'day', not {unit!r}")


def stamp_date(ts: Column | str, zone: str = "America/Los_Angeles") -> Column:
    """The calendar date in a time zone of a UTC wall-clock timestamp (timestamp_ntz)."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz")))


def rule_note(rule_type: Column | str) -> Column:
    """'AM' when the rule type text contains AM, else 'Negative' (case-sensitive)."""
    return F.when(_col(rule_type).contains("AM"), F.lit("AM")).otherwise(F.lit("Negative"))


def rule_is_exact(rule_type: Column | str) -> Column:
    """Exact matching when the rule type text contains EXACT, else phrase matching."""
    return F.coalesce(_col(rule_type).contains("EXACT"), F.lit(False))


def null_safe_sum(c: Column | str) -> Column:
    """Sum that is null as soon as one input is null (spreadsheet-style addition)."""
    x = _col(c)
    return F.when(F.count(F.when(x.isNull(), 1)) == 0, F.sum(x))
