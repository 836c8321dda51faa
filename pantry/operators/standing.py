"""Where each product stands within its category, nutrient by nutrient.

A category may hold a large part of the catalogue, so none is sorted in one task.  Products are
first counted per value; the values are dealt to ranges of the sorted table, running sums are taken
within each range, and what lies in the ranges before is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.baskets import RANK_ASCENDING, RANK_DESCENDING
from pantry.session import stored

NUTRIENTS = RANK_ASCENDING + RANK_DESCENDING
GROUP = ["main_category", "nutrient"]


def counts_below(counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Adds ``below``, the sum of ``n`` over smaller values of the group, and ``total``.

    ``counts`` has one row per group (main_category, nutrient) and value.
    """
    keys = [*GROUP, "value"]
    dealt = counts.repartitionByRange(ranges, *keys) if ranges else counts.repartitionByRange(*keys)
    placed = stored(dealt.withColumn("range", F.spark_partition_id()), "value-counts")
    parts = placed.groupBy(*GROUP, "range").agg(F.sum("n").alias("held"))
    group = Window.partitionBy(*GROUP)
    before = parts.select(*GROUP, "range", F.sum("held").over(group).alias("total"), (
        F.sum("held").over(group.orderBy("range")) - F.col("held")).alias("before"))
    within = Window.partitionBy(*GROUP, "range").orderBy("value")
    summed = placed.withColumn("so_far", F.sum("n").over(within) - F.col("n"))
    return summed.join(before, [*GROUP, "range"]).select(
        *keys, "total", (F.col("before") + F.col("so_far")).alias("below"))


def category_standing(catalog: DataFrame) -> DataFrame:
    """Share of the products of a category with a lower value, per product and nutrient.

    NULL and NaN are no value; products without a category are left out.
    """
    values = catalog.where(F.col("main_category").isNotNull()).select("code", "main_category", F.explode(
        F.array(*[F.struct(F.lit(n).alias("nutrient"), F.col(n).alias("value")) for n in NUTRIENTS])
    ).alias("v")).select("code", "main_category", "v.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
    below = stored(counts_below(values.groupBy(*GROUP, "value").agg(F.count("*").alias("n"))), "standing")
    return values.join(below.withColumnRenamed("value", "known"), [
        *[values[c] == below[c] for c in GROUP], F.col("value") == F.col("known")]).select(
        "code", values["nutrient"], "value", F.col("total").alias("category_products"),
        (F.col("below") / F.col("total")).alias("share_below"))
