"""Filtered requests and products, ranked block by block."""

from __future__ import annotations

import random

import pytest
from pantry.plans import jobs


@pytest.mark.parametrize("name", ["keyword_search", "recipe_recommend", "ingredient_recommend",
                                  "recipe_recommend_weighted", "advanced_search"])
def test_searches_make_no_row_for_each_match(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroups" in plan
