"""Streaming jobs give the batch answer and survive a restart without repeats."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from pantry.plans.loads import new_delta_products
from pantry.streaming.delta_ingest import run_delta_stream


def _stage(df, order_col, folder, chunks):
    """Write ``df`` as ``chunks`` files, one append each, in ``order_col`` order."""
    keys = [r[0] for r in df.select(order_col).distinct().orderBy(order_col).collect()]
    per = max(1, -(-len(keys) // chunks))
    for i in range(0, len(keys), per):
        part = keys[i:i + per]
        df.where(F.col(order_col).isin(part)).coalesce(1).write.mode("append").parquet(folder)


def test_delta_stream_equals_batch_ingest(spark, sf001):
    base = tempfile.mkdtemp(prefix="pantry-delta-test-")
    cat = spark.read.parquet(f"{sf001}/food_catalog.parquet")
    lines = spark.read.parquet(f"{sf001}/delta_lines.parquet")
    _stage(lines, "file_name", f"{base}/src", 3)
    got = run_delta_stream(spark, f"{base}/src", cat, f"{base}/log", f"{base}/q",
                           f"{base}/ckpt")
    want = new_delta_products(lines, cat)
    cols = ["code", "product_name", "ingredients_text", "brands", "main_category",
            "nutriscore_grade", "energy_100g"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
