"""Recipe groups and ingredient pairs against comparisons of every product with every other."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from pantry.operators.associations import ingredient_associations
from pantry.operators.features import ingredient_table
from pantry.operators.standing import counts_below
from pantry.sources.catalog import read_table


def plain_groups(texts: dict[str, str | None]) -> dict[str, tuple[str, int]]:
    lists = {c: set(re.findall(r"[^\W_]+", (t or "").lower())) for c, t in texts.items()}
    lists = {c: words for c, words in lists.items() if words}
    root = {c: c for c in lists}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for a, b in combinations(sorted(lists), 2):
        if 10 * len(lists[a] & lists[b]) >= 8 * len(lists[a] | lists[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    sizes = Counter(find(c) for c in lists)
    return {c: (find(c), sizes[find(c)]) for c in lists if sizes[find(c)] > 1}


def invented_recipes(seed: int) -> dict[str, str | None]:
    """Made-up ingredient lists: chains of small changes, one recipe under many labels, odd rows."""
    rng = random.Random(seed)
    words = [f"{rng.choice('abcdé')}{k}" for k in range(40)]
    texts: dict[str, str | None] = {"000": None, "001": " ,; ", "002": "Salt", "003": "salt, SALT"}
    for group in range(25):
        recipe = rng.sample(words, rng.randint(1, 14))
        for k in range(rng.choice([1, 2, 5])):
            if len(recipe) > 1 and rng.random() < 0.7:
                recipe[rng.randrange(len(recipe))] = rng.choice(words)
            texts[f"g{group}-{k}"] = ", ".join(rng.sample(recipe, len(recipe)))
    for size in (23, 24, 25, 29, 30, 31, 79, 80, 81, 99, 100, 101, 130):  # where longer lists meet in another way
        recipe = [f"w{size}-{k}" for k in range(size)]
        texts[f"l{size}"] = " ".join(recipe)
        texts[f"m{size}"] = " ".join(recipe[size // 5:])
        texts[f"n{size}"] = " ".join(recipe[:size - size // 5 - 1])
    for k in range(60):
        texts[f"x{k}"] = ", ".join([*words[:9], f"own{k}"])
    return texts


def test_every_pair_of_ingredients_is_counted(spark, sf001):
    catalog = read_table(spark, sf001, "food_catalog")
    lists: dict[str, set[str]] = {}
    for r in ingredient_table(catalog, 1 << 30).collect():
        lists.setdefault(r.code, set()).add(r.ingredient)
    single = Counter(i for items in lists.values() for i in items)
    pairs = Counter(p for items in lists.values() for p in combinations(sorted(items), 2))
    found = ingredient_associations(catalog).collect()
    assert {(r.ingredient_a, r.ingredient_b): (r.products, r.products_a, r.products_b) for r in found} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r.products * len(lists) / (r.products_a * r.products_b)) for r in found)


def test_running_sums_go_on_across_ranges(spark):
    counts = spark.createDataFrame([(c, "salt", float(v), v % 3 + 1) for c in "ab" for v in range(50)],
                                   "main_category string, nutrient string, value double, n long")
    found = counts_below(counts, ranges=7).collect()
    assert len(found) == 100 and all(
        (r.below, r.total) == (sum(v % 3 + 1 for v in range(int(r.value))), sum(v % 3 + 1 for v in range(50)))
        for r in found)
