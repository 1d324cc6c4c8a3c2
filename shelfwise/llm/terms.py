"""Words of a text as Spark expressions: digits, lower-cased A-Z and every character beyond ASCII."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def fold_ascii(text: Column) -> Column:
    """A-Z lower-cased and nothing else; `lower` would change letters beyond ASCII too, so it serves only texts without any."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def terms_and_end(text: Column) -> Column:
    """The words in order and then one empty string, whose position is therefore the number of words. Null has no words."""
    padded = F.concat(F.coalesce(fold_ascii(text), F.lit("")), F.lit(" "))
    return F.split(F.regexp_replace(padded, "^" + SEPARATORS, ""), SEPARATORS, -1)


def terms(text: Column) -> Column:
    """The words in order."""
    return F.filter(terms_and_end(text), lambda word: word != "")
