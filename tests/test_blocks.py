"""The best items of many sparse vectors, found block by block."""

from __future__ import annotations

import random

import pytest

from pantry.operators import blocks, vectors


@pytest.mark.parametrize("keep", ["nonzero", "all"])
def test_best_matches_equal_brute_force(spark, monkeypatch, keep):
    for name in ("REQUEST_BLOCK", "ITEM_BLOCK"):
        monkeypatch.setattr(blocks, name, 25)
    rng = random.Random(5)
    rows = {f"p{i:02}": {f"t{t}": float(rng.randint(-2, 4)) for t in rng.sample(range(12), 3)}
            for i in range(70)}
    items = spark.createDataFrame([(c, 2.0, list(v.items())) for c, v in rows.items()],
                                  "code string, norm double, vector array<struct<term: string, weight: double>>")
    asking = items.where("code < 'p30'").withColumnRenamed("code", "request")
    got = {(r.request, r["rank"]): (r.code, r.score)
           for r in blocks.best_matches(asking, items, 6, keep).collect()}
    want = {}
    for a in (c for c in rows if c < "p30"):
        scores = [(-sum(w * rows[a].get(t, 0.0) for t, w in v.items()) / 4, c)
                  for c, v in rows.items() if c != a]
        best = sorted(s for s in scores if keep == "all" or s[0])[:6]
        want |= {(a, i): (c, -s) for i, (s, c) in enumerate(best, 1)}
    assert got == want


def _joined_rows(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_for_ngrams_follow_the_catalogue(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART_PRODUCTS", 10)
    catalog = spark.createDataFrame([(str(i), "oat bar", "oats, honey", "snacks", "none") for i in range(30)],
                                    "code string, product_name string, ingredients_text string, categories string, brands string")
    plan = vectors.tfidf_ngrams(catalog)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [code" in plan and "], 4" in plan


def test_few_requests_are_spread_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LEAST_ITEMS", 10)
    items = spark.createDataFrame([(f"p{i:03}", 1.0, [("oats", 1.0 + i % 7)]) for i in range(100)],
                                  "code string, norm double, vector array<struct<term: string, weight: double>>")
    asking = items.where("code = 'p005'").withColumnRenamed("code", "request")
    found = blocks.best_matches(asking, items, 3)
    assert "item_block" in _joined_rows(found) and "], 44" in _joined_rows(found)
    assert [(r.code, r.score) for r in found.orderBy("rank").collect()] == [("p006", 42.0), ("p013", 42.0), ("p020", 42.0)]


def test_scores_that_short_floats_confuse_keep_their_order(spark):
    weights = [1.0, 1.0 - 2e-6, 1.0 + 2e-6, 1.0 - 1e-6, 1.0 + 1e-6] * 20
    items = spark.createDataFrame([(f"p{i:03}", 1.0, [("oats", w)]) for i, w in enumerate(weights)],
                                  "code string, norm double, vector array<struct<term: string, weight: double>>")
    asking = spark.createDataFrame([("a", 1.0, [("oats", 1.0)])], items.withColumnRenamed("code", "request").schema)
    got = [r.code for r in blocks.best_matches(asking, items, 30).orderBy("rank").collect()]
    assert got == [f"p{i:03}" for i in sorted(range(100), key=lambda i: (-weights[i], i))[:30]]
