"""Generic table steps shared by the reports: conforming, filling, updating, aligning, ordering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Selects, renames and orders columns: {source name: output name}, in output order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Nulls replaced by a default per column (0 for measures, '' for display text), types kept."""
    types = dict(df.dtypes)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(types[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ])


def conditional_update(df: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Overwrites the given columns only on rows where the condition holds."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in values.items()})


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned on column names; a column missing from a frame is null there; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def align_to_catalog(catalog: DataFrame, facts: DataFrame, on: list[str], fill: dict[str, object] | None = None) -> DataFrame:
    """One row per catalog row with the facts of its key; facts outside the catalog vanish.

    Catalog rows sharing a key each get the full facts. Facts should already be
    one row per key (aggregate first), so the catalog side never fans out.
    """
    joined = catalog.join(facts, on, "left")
    return fill_missing(joined, fill) if fill else joined


# Presentation order per kind of output, as (column, descending); sorting happens only at export.
PRESENTATION_ORDER = {
    "weekly": [(c, False) for c in ["campaign", "ad_group", "keyword", "match_type", "search_term"]],
    "daily": [("to_date", True)] + [(c, False) for c in ["campaign", "ad_group", "keyword", "match_type", "search_term", "first_day"]],
    "matrix": [("asin", False)],
    "catalog": [("row_no", False)],
}


def presentation_order(df: DataFrame, kind: str) -> DataFrame:
    """The table sorted as it is shown: weekly and matrix by key, daily newest first, product tables in catalog order."""
    return df.orderBy(*[F.desc(c) if descending else F.asc(c) for c, descending in PRESENTATION_ORDER[kind]])
