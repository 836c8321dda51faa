"""Things that go together: ingredients of one product, products of one comparison basket.

Pairs are counted with partial sums before the shuffle, so a pair that is on a third of all
products still leaves each task as one row.  Nothing is cut: long lists give all of their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.text import ingredient_pieces
from pantry.operators.topk import top_k
from pantry.session import stored

#: More pieces than any ingredient text has.
ALL = 1 << 30


def count_pairs(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts of the items and of the pairs of items in ``items``, arrays of distinct values.

    Returns (item, n) and (a, b, n) with a before b.  The pairs of one list are made one item at a
    time, so a list of thousands never stands in memory as millions of pairs.
    """
    ordered = lists.select(F.array_sort("items").alias("items"))
    single = ordered.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    firsts = ordered.where(F.size("items") > 1).select("items", F.posexplode("items").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    return single, pairs.groupBy("a", "b").agg(F.count("*").alias("n"))


def _with_counts(pairs: DataFrame, single: DataFrame) -> DataFrame:
    return pairs.join(single.toDF("a", "n_a"), "a").join(single.toDF("b", "n_b"), "b")


def ingredient_associations(catalog: DataFrame) -> DataFrame:
    """For every pair of ingredients found together, how often, and how far that exceeds chance."""
    lists = stored(catalog.select(F.array_distinct(ingredient_pieces("ingredients_text", ALL)).alias("items")
                                  ).where(F.size("items") > 0), "ingredient-lists")
    single, pairs = count_pairs(lists)
    lift = F.col("n").cast("double") * lists.count() / (F.col("n_a").cast("double") * F.col("n_b"))
    return _with_counts(pairs, stored(single, "ingredient-counts")).select(
        F.col("a").alias("ingredient_a"), F.col("b").alias("ingredient_b"), F.col("n").alias("products"),
        F.col("n_a").alias("products_a"), F.col("n_b").alias("products_b"), lift.alias("lift"))


def compared_together(catalog: DataFrame, lines: DataFrame, limit: int = 10) -> DataFrame:
    """For each product, the products users most often compare with it.

    ``score`` is the share of baskets with either product that hold both, so a product in very many
    baskets doesn't lead every list.  Codes the catalogue lacks are ignored.
    """
    known = lines.select("basket_id", "code").distinct().join(catalog.select("code"), "code", "left_semi")
    single, pairs = count_pairs(known.groupBy("basket_id").agg(F.collect_set("code").alias("items")))
    scored = stored(_with_counts(pairs, single).select(
        "a", "b", "n", (F.col("n") / (F.col("n_a") + F.col("n_b") - F.col("n"))).alias("score")), "compared")
    both = scored.union(scored.select("b", "a", "n", "score")).toDF("code", "other_code", "baskets", "score")
    return top_k(both, ["code"], [F.desc("score"), F.asc("other_code")], limit, limit).select(
        "code", "rank", "other_code", "baskets", "score")
