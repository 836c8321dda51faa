"""Request tables: de-duplication, cleaned parameters and filter signatures.

Requests that share every parameter that shapes their answer share a *signature*;
operators answer each signature once and join the answer back to its requests, so a
query asked ten thousand times costs one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions.grades import LETTERS, grade_lower, valid_minimum
from pantry.functions.text import clean_terms, normalize_place


def signature(*cols: Column) -> Column:
    """A stable id for a combination of request parameters."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def distinct_searches(search_log: DataFrame) -> DataFrame:
    """One row per query_id (logged copies are identical)."""
    return search_log.dropDuplicates(["query_id"])


def valid_min_grade(c: str | Column) -> Column:
    """Lower-cased minimum grade when it is a..e, else NULL (no filter)."""
    m = F.lower(F.col(c) if isinstance(c, str) else c)
    return F.when(valid_minimum(m), m)


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def grade_class(c: str | Column = "nutriscore_grade") -> Column:
    """Lower-cased letter a..e, or 'other' for anything else including NULL."""
    g = grade_lower(c)
    return F.when(g.isin(*LETTERS), g).otherwise(F.lit("other"))


def product_attributes(catalog: DataFrame, *extra: Column) -> DataFrame:
    """Narrow per-product columns used by request filters."""
    tags = F.array_distinct(F.transform(
        F.coalesce(F.col("countries_tags"), F.array().cast("array<string>")), normalize_place))
    return catalog.select(
        "code", grade_class().alias("gclass"), tags.alias("tags_norm"),
        "allergens", "nutriscore_grade", *extra)


def cleaned_allergens(c: str = "exclude_allergens") -> Column:
    return F.array_sort(clean_terms(c))
