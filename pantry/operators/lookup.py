"""Resolve requested product codes to stored products.

Exact code equality first; when that fails, equality after removing leading zeros from
both sides (codes that lost their zeros in a spreadsheet), taking the smallest stored
code when several collapse to the same number.  Both are equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stripped(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"^0+", "")


def lookup_products(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    stored = catalog.select(F.col("code").alias("matched_code"), "product_name",
                            "nutriscore_grade")
    exact = requests.select("request_id", "code").join(
        stored.select("matched_code"), F.col("code") == F.col("matched_code"), "left")
    numeric_keys = (catalog.groupBy(_stripped("code").alias("num"))
                    .agg(F.min("code").alias("numeric_code")))
    resolved = (exact.withColumn("num", _stripped("code"))
                .join(numeric_keys, "num", "left")
                .select("request_id", "code",
                        F.coalesce("matched_code", "numeric_code").alias("matched_code"),
                        F.when(F.col("matched_code").isNotNull(), "exact")
                        .when(F.col("numeric_code").isNotNull(), "numeric").alias("match_type")))
    return resolved.join(stored, "matched_code", "left").select(
        "request_id", "code", "matched_code", "match_type", "product_name", "nutriscore_grade")
