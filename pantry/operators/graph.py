"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.session import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of the undirected ``edges`` (columns ``a`` and ``b``).

    Returns ``vertex`` and ``component``, the smallest vertex reachable.  Each round takes the
    smallest label among the neighbours and then the label of that label, so the rounds grow
    with the logarithm of a component's diameter in practice, not with its size.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = table = stored(both.groupBy(F.col("a").alias("vertex")).agg(
        F.least("vertex", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["vertex"]).groupBy("a").agg(
            F.min("component").alias("lower"))
        lowered = labels.join(near, labels["vertex"] == near["a"]).select(
            "vertex", F.col("component").alias("was"), F.least("component", "lower").alias("via"))
        onward = labels.toDF("via", "next")
        moved = stored(lowered.join(onward, "via").select(
            "vertex", "was", F.least("via", "next").alias("component")), "labels")
        discard(table)
        table, labels = moved, moved.select("vertex", "component")
        if moved.where("was != component").isEmpty():
            discard(both)
            return labels
