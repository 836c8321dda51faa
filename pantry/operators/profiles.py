"""Exact per-request top-k over items that pass per-request filters, in one pass.

Filters read few columns with few distinct values (grade, allergens, packaging), so they are
tested once per *profile*, a combination of those values, instead of once per item.  An item
among a request's first k lies in a profile whose own first item is among the request's k
smallest first items.  So k profiles, cut to k items each, hold the whole answer, and a request
that no profile passes costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.operators.topk import top_k

#: Parts that the profiles of one group are dealt into, so that a group most requests draw from
#: is tested by several tasks.
PARTS = 16


def filtered_top_k(requests: DataFrame, items: DataFrame, *, req_key: str, group_key: str,
                   filter_cols: Sequence[str], order_key: Column, keep: Column | None,
                   k_max: int) -> DataFrame:
    """First ``k_max`` items per request, ordered by the ascending struct ``order_key``.

    ``requests`` holds one row per (request, group it may draw from) with ``req_key``,
    ``group_key`` and the parameters ``keep`` reads.  ``items`` holds one row per (item, group)
    with ``group_key``, ``code`` and the columns ``order_key`` reads; ``keep`` may read only
    ``filter_cols`` of them.  ``order_key`` must be unique per item (end it with the code).
    Returns ``req_key``, the item columns and ``rank``.
    """
    k_max = max(int(k_max), 1)
    items = items.withColumn("_order", order_key).withColumn(
        "_profile", F.struct(group_key, *filter_cols))
    profiles = items.groupBy("_profile").agg(F.min("_order").alias("_first")).select(
        "_first", "_profile", "_profile.*",
        F.pmod(F.xxhash64("_profile"), F.lit(PARTS)).cast("int").alias("_part"))
    dealt = requests.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    passing = dealt.join(profiles, [group_key, "_part"])
    if keep is not None:
        passing = passing.where(keep)
    # an item can be first in several groups of a request; dense_rank counts it once
    nearest = passing.select(req_key, "_profile", "_first").withColumn(
        "_near", F.dense_rank().over(Window.partitionBy(req_key).orderBy("_first"))
    ).where(F.col("_near") <= F.lit(k_max)).select(req_key, "_profile")
    heads = top_k(items, ["_profile"], [F.col("_order")], k_max, k_max, "_at").drop("_at")
    found = nearest.join(heads, "_profile").drop("_profile").dropDuplicates([req_key, "code"])
    return top_k(found, [req_key], [F.col("_order")], k_max, k_max).drop("_order")
