"""First k items per request behind filters, against a plain Python version."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pantry.operators.profiles import filtered_top_k


@pytest.mark.parametrize("k", [1, 7, 1500])
def test_first_items_that_pass(spark, k):
    rng = random.Random(k)
    items = [(f"{i:05}", rng.choice(["all", "fr", "de"]), rng.choice(["a", "b", None]),
              rng.randrange(40)) for i in range(4000)]
    items += [(code, "more", grade, rank) for code, _, grade, rank in items[::3]]
    requests = {"any": (["all", "fr", "de", "more"], ""), "no b": (["fr", "more"], "b"),
                "none passes": (["all"], "abx"), "no such group": (["it"], "")}
    rows = [(name, group, bars) for name, (groups, bars) in requests.items() for group in groups]
    keep = F.when(F.col("bars") == "abx", F.lit(False)).otherwise(
        F.col("grade").isNull() | ~F.contains("bars", "grade"))
    found = filtered_top_k(
        spark.createDataFrame(rows, "name string, country string, bars string"),
        spark.createDataFrame(items, "code string, country string, grade string, place int"),
        req_key="name", group_key="country", filter_cols=["grade"],
        order_key=F.struct("place", "code"), keep=keep, k_max=k).collect()
    want = set()
    for name, (groups, bars) in requests.items():
        passing = sorted({(place, code) for code, country, grade, place in items
                          if country in groups and bars != "abx" and (grade is None or grade not in bars)})
        want |= {(name, n, code) for n, (_, code) in enumerate(passing[:k], 1)}
    assert {(r["name"], r["rank"], r["code"]) for r in found} == want
    assert len(found) == len(want)
