"""Writing the catalogue out as Parquet or header CSV, with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays written as comma-joined text (CSV has no array type)."""
    return df.select(*[
        F.array_join(F.col(f.name), ",").alias(f.name) if isinstance(f.dataType, T.ArrayType)
        else F.col(f.name) for f in df.schema.fields])


def write_products(df: DataFrame, path: str, fmt: str = "parquet", cap: int | None = None
                   ) -> DataFrame:
    """Overwrite ``path`` with the products (at most ``cap`` rows) and return a manifest.

    Every part file is kept.  The manifest counts what the folder holds afterwards.
    """
    out = df.limit(cap) if cap is not None else df
    spark = df.sparkSession
    if fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
    elif fmt == "csv":
        csv_ready(out).write.mode("overwrite").option("header", True).csv(path)
        written = spark.read.option("header", True).option("multiLine", True).csv(path)
    else:
        raise ValueError(f"unknown output format: {fmt}")
    return written.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        "rows", F.lit(len(written.columns)).cast("int").alias("columns"),
        F.lit(fmt).alias("format"))
