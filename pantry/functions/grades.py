"""Nutri-Score grade scales and grade predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.text import col

LETTERS = ["a", "b", "c", "d", "e"]


def grade_lower(c: str | Column = "nutriscore_grade") -> Column:
    return F.lower(col(c))


def health_score(c: str | Column = "nutriscore_grade") -> Column:
    """a 5, b 4, c 3, d 2, e 1, anything else 0 (the grade is lower-cased, not trimmed)."""
    g = grade_lower(c)
    expr = F.lit(0)
    for points, letter in zip([1, 2, 3, 4, 5], reversed(LETTERS)):
        expr = F.when(g == letter, F.lit(points)).otherwise(expr)
    return expr.cast("int")


def grade_rank(c: str | Column = "nutriscore_grade") -> Column:
    """Sort rank: a 0 .. e 4, anything else 5."""
    g = grade_lower(c)
    expr = F.lit(5)
    for rank, letter in reversed(list(enumerate(LETTERS))):
        expr = F.when(g == letter, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def grade_band(c: str | Column = "nutriscore_grade") -> Column:
    g = grade_lower(c)
    return (F.when(g.isin("a", "b"), "success").when(g.isin("c", "d"), "warning")
            .when(g == "e", "danger").otherwise("secondary"))


def valid_minimum(m: Column) -> Column:
    """True when a minimum grade (already lower-cased) is one of a..e."""
    return m.isin(*LETTERS)


def at_least(m: Column, c: str | Column = "nutriscore_grade") -> Column:
    """Grade is a letter a..e not after the minimum ``m`` (lower-cased); True when m is invalid."""
    g = grade_lower(c)
    return F.when(valid_minimum(m), g.isin(*LETTERS) & (g <= m)).otherwise(F.lit(True))


def allowed_letters(m: Column) -> Column:
    """Letters a..e passing a minimum ``m``; NULL when the minimum is not a letter."""
    return F.when(valid_minimum(m), F.filter(F.array(*[F.lit(x) for x in LETTERS]),
                                             lambda x: x <= m))


def grade_bonus(c: str | Column = "nutriscore_grade") -> Column:
    """Grade and eco bonus of the weighted recipe score (eco reads the Nutri-Score grade)."""
    g = grade_lower(c)
    grade_part = F.when(g == "a", 1.0).when(g == "b", 0.8).when(g == "c", 0.5).otherwise(0.0)
    eco_part = F.when(g == "a", 0.5).when(g == "b", 0.3).otherwise(0.0)
    return grade_part + eco_part
