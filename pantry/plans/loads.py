"""Incremental loads into the stored catalogue: the raw export and daily delta files.

A load standardises raw rows, keeps one version per code that is not stored yet,
stamps it and appends it.  New codes are found with an anti-join on ``code``, so a
rerun after a stop (or on the catalogue with these rows already appended) appends
nothing: the load is idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.schema import CATALOG_SCHEMA, RECORD_COLUMNS
from pantry.session import wide_plans
from pantry.sources.export import (good_delta_records, modified_at, quarantine_malformed_lines,
                                   standardize_records)
from pantry.sources.versions import append_to_table, latest_version, read_version
from pantry.streaming.sinks import path_exists

DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _latest(records: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("code").orderBy(*order)
    return records.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def stamp(records: DataFrame, load_time: dt.datetime) -> DataFrame:
    ts = F.lit(load_time).cast("timestamp")
    return records.select(*RECORD_COLUMNS, ts.alias("created_at"), ts.alias("updated_at"))


def new_products(raw: DataFrame, catalog: DataFrame,
                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Standardised new codes of a raw export, latest modification winning, stamped."""
    records = standardize_records(raw, keep=("last_modified_t",))
    fresh = records.join(catalog.select("code"), "code", "left_anti")
    tiebreak = F.xxhash64(*RECORD_COLUMNS)
    latest = _latest(fresh, [modified_at().desc_nulls_last(), tiebreak])
    return stamp(latest, load_time)


def new_delta_products(lines: DataFrame, catalog: DataFrame,
                       load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """New codes from good delta lines: latest stamp, then file name, then line number."""
    records = standardize_records(good_delta_records(lines),
                                  keep=("last_modified_t", "file_name", "line_no"))
    fresh = records.join(catalog.select("code"), "code", "left_anti")
    latest = _latest(fresh, [modified_at().desc_nulls_last(), F.col("file_name").desc(),
                             F.col("line_no").desc()])
    return stamp(latest, load_time)


REPORT_SCHEMA = ("total_rows long, errors long, dropped_rows long, inserted_rows long, "
                 "skipped_rows long, stored_rows long")


def write_report(spark: SparkSession, path: str, target: str, total: int, errors: int,
                 standard: int) -> None:
    """Write one row of counts; errors, dropped, inserted and skipped rows add up to the total.

    Inserted rows are those stored since the last report.  So rows that a load appended before it
    was stopped are reported by the run that repeats it.
    """
    before = 0
    if path_exists(spark, path):
        before = spark.read.schema(REPORT_SCHEMA).parquet(path).agg(F.max("stored_rows")).first()[0] or 0
    stored_rows = read_version(spark, target, CATALOG_SCHEMA).count()
    inserted = stored_rows - before
    spark.createDataFrame(
        [(total, errors, total - errors - standard, inserted, standard - inserted, stored_rows)],
        REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def _append_missing(catalog: DataFrame, target: str, new_rows: Callable[[DataFrame], DataFrame]) -> None:
    """Append what ``new_rows`` finds beyond the codes of ``catalog`` and ``target``."""
    spark = catalog.sparkSession
    version = latest_version(spark, target)
    stored = read_version(spark, target, CATALOG_SCHEMA, version)
    append_to_table(new_rows(catalog.select("code").union(stored.select("code"))), target, version)


def append_new_products(spark: SparkSession, raw: DataFrame, catalog: DataFrame,
                        target: str, report_path: str,
                        load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Append the export's new codes to the versioned table at ``target`` and return that table.

    Codes already in ``catalog`` or in ``target`` are skipped, so rerunning after a stop
    appends only what is still missing.  A row of counts replaces the one at ``report_path``.
    """
    with wide_plans(spark):
        _append_missing(catalog, target, lambda known: new_products(raw, known, load_time))
        write_report(spark, report_path, target, raw.count(), 0, standardize_records(raw).count())
    return read_version(spark, target, CATALOG_SCHEMA)


def ingest_delta(spark: SparkSession, lines: DataFrame, catalog: DataFrame, target: str,
                 quarantine: str, report_path: str,
                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Quarantine malformed delta lines, append the new codes to ``target`` and return it."""
    with wide_plans(spark):
        quarantine_malformed_lines(lines).write.mode("overwrite").parquet(quarantine)
        _append_missing(catalog, target, lambda known: new_delta_products(lines, known, load_time))
        write_report(spark, report_path, target, lines.where(F.col("line_no") != 1).count(),
                     spark.read.parquet(quarantine).count(),
                     standardize_records(good_delta_records(lines)).count())
    return read_version(spark, target, CATALOG_SCHEMA)
