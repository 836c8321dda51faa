"""Refreshing the stored catalogue: newer versions replace stored products, new codes are added."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pantry.plans.loads import DEFAULT_LOAD_TIME
from pantry.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, RECORD_COLUMNS
from pantry.session import wide_plans
from pantry.sources.export import modified_at, standardize_records
from pantry.sources.versions import latest_version, read_version, replace_table

REFRESHED_SCHEMA = StructType(CATALOG_SCHEMA.fields + [StructField("change", StringType())])
#: Seconds of the last year that a timestamp column can be written with.
LAST_SECOND = 253402300799


def latest_versions(raw: DataFrame) -> DataFrame:
    """One standardised record per code, the last modified, with that time in ``modified``."""
    records = standardize_records(raw, keep=("last_modified_t",))
    stamp = modified_at()
    timed = records.select(*RECORD_COLUMNS, F.when(F.abs(stamp) <= LAST_SECOND, stamp).alias("seconds"))
    best = timed.groupBy("code").agg(F.max_by(F.struct(*RECORD_COLUMNS), F.struct(
        F.coalesce("seconds", F.lit(-LAST_SECOND - 1)), F.xxhash64(*RECORD_COLUMNS))).alias("record"),
        F.max("seconds").alias("seconds"))
    return best.select("record.*", F.timestamp_seconds("seconds").alias("modified"))


def refreshed_products(raw: DataFrame, catalog: DataFrame,
                       load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The whole catalogue after the export is applied, with each product's ``change``.

    A stored product is replaced whole, NULLs included, by a version modified after its last update;
    ``created_at`` never changes.  New codes are created at ``load_time``.
    """
    old, new = catalog.alias("old"), latest_versions(raw).alias("new")
    later = F.col("new.modified") > F.coalesce("old.updated_at", "old.created_at")
    change = (F.when(F.col("old.code").isNull(), "inserted").when(later, "updated").otherwise("kept"))
    stamped = {"created_at": F.coalesce("old.created_at", F.lit(load_time).cast("timestamp")),
               "updated_at": F.when(F.col("change") == "kept", F.col("old.updated_at"))
               .otherwise(F.col("new.modified"))}
    both = old.join(new, F.col("old.code") == F.col("new.code"), "full").withColumn("change", change)
    return both.select(*[stamped[c].alias(c) if c in stamped else F.when(
        F.col("change") == "kept", F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
        for c in CATALOG_COLUMNS], "change")


def refresh_catalogue(spark: SparkSession, raw: DataFrame, table: str, seed: DataFrame | None = None,
                      load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Apply an export to the versioned catalogue at ``table`` and return its new version.

    Before the first version the products of ``seed`` are the stored ones.  A run that is stopped
    leaves the current version as it was and can be repeated; applying an export twice changes
    nothing the second time.
    """
    current = latest_version(spark, table)
    stored = read_version(spark, table, REFRESHED_SCHEMA, current) if current or seed is None else seed
    with wide_plans(spark):
        version = replace_table(refreshed_products(raw, stored.select(*CATALOG_COLUMNS), load_time),
                                table, current)
    return read_version(spark, table, REFRESHED_SCHEMA, version)


def refresh_report(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """How many products a refresh updated, inserted and kept, counted on what it stored."""
    return read_version(spark, table, REFRESHED_SCHEMA, version).agg(*[
        F.count_if(F.col("change") == c).alias(c) for c in ("updated", "inserted", "kept")])
