"""Plan shape of the request-table operators: no cartesian products, no row-at-a-time
Python, and filters that reach the Parquet scan."""

from __future__ import annotations

import pytest

from pantry.operators.vectors import tfidf_ngrams
from pantry.plans import jobs

REQUEST_JOBS = ["keyword_search", "weighted_search", "recipe_recommend", "browse_country",
                "same_category", "shared_attribute", "nutrient_neighbours", "similar_products",
                "basket_nutrition", "category_best_grade"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REQUEST_JOBS)
def test_no_cartesian_or_python_rows(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_bounds_reach_the_scan(spark, sf001, capsys):
    jobs.nutrient_bounds(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(energy_100g,1000.0)" in plan
    assert "ingredients_text" not in plan


def test_words_of_the_catalogue_are_extracted_once(spark, sf001):
    plan = _plan(tfidf_ngrams(spark.read.parquet(f"{sf001}/food_catalog.parquet")))
    assert "regexp_extract_all" not in plan
