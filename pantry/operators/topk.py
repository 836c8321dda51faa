"""Per-request top-k.

Ranking filters on ``row_number() <= literal`` so Spark plans a partial group limit
before the shuffle: each map task keeps at most ``k_max`` rows per request, so a
request matching a third of the catalogue never lands whole in one task.  Spark does so only up
to ``GROUP_LIMIT`` rows; for larger results each part of the input is cut to its own first rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Largest result for which Spark plans the partial limit (its default setting).
GROUP_LIMIT = 1000


def max_k(requests: DataFrame, k_col: str = "k", default: int = 0) -> int:
    """Largest requested result size (one small aggregate over the request table)."""
    value = requests.agg(F.max(k_col)).first()[0]
    return int(value) if value is not None else default


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: Column | int,
          k_max: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows per ``keys`` group in ``order``, numbered 1.. in ``rank_col``."""
    if k_max > GROUP_LIMIT:
        part = Window.partitionBy(*keys, "_part").orderBy(*order)
        df = (df.withColumn("_part", F.spark_partition_id())
              .withColumn("_at", F.row_number().over(part))
              .where(F.col("_at") <= F.lit(int(k_max))).drop("_part", "_at"))
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    ranked = ranked.filter(F.col(rank_col) <= F.lit(max(int(k_max), 1)))
    if not isinstance(k, int):
        ranked = ranked.filter(F.col(rank_col) <= k)
    elif k < k_max:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(k))
    return ranked


def renumber(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             rank_col: str = "rank") -> DataFrame:
    """Dense 1.. ranks per group after rows were removed from a ranked list."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))
