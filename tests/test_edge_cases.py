"""Hand-derived values of the catalogue rules on small rows built here.

Every product row below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pantry.functions import nutrition as N
from pantry.functions import text as X

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_lenient_numbers(spark):
    got = [one(spark, N.lenient_number, v) for v in ["12.5 g", "-3", "1,5", "1.2.3", None]]
    assert got == [12.5, 3.0, 15.0, 0.0, 0.0]


def test_strict_numbers(spark):
    got = [one(spark, N.strict_number, v) for v in [" 12.5 ", "-3", "1,5", "12.5 g", "1e2"]]
    assert got == [12.5, -3.0, None, None, 100.0]


def test_clean_text_modes(spark):
    assert one(spark, X.alnum_clean, "Crème  Fraîche, 30%!") == "cr me fra che 30"
    assert one(spark, X.letters_clean, "Crème, E330 (2%)") == "crme, e "
    assert one(spark, X.alnum_clean, None) == ""


def test_ingredient_pieces(spark):
    got = one(spark, X.ingredient_pieces, "Sugar, cocoa (12%); milk 12.5%, E330, a")
    assert list(got) == ["sugar", "cocoa", "milk 12", "e330"]


def test_detected_allergens(spark):
    got = one(spark, X.detected_allergens, "Peanuts, shellfish, Eggs")
    assert list(got) == ["egg", "nut", "peanut", "fish", "shellfish"]


def test_recipe_keywords(spark):
    got = one(spark, X.recipe_keywords, "Bake the tomato and basil for 20 minutes")
    assert list(got) == ["the", "tomato", "and", "basil", "for"]
