"""Streaming delta load with upsert by code.

Delta files arrive over time as line tables (file_name, line_no, line) under a source
folder, read with a fixed schema, oldest first.  Each micro-batch quarantines malformed
lines, standardises the good ones, drops codes that were in the catalogue before the
stream started, and appends every remaining version to a version log with the batch's
load time.  The current table is the best version per code in the log (greatest
modification stamp, then file name, then line number), so a late line never overwrites
a newer version and a later, better version replaces an earlier insert.  Appends are
idempotent per batch and progress is checkpointed, so a restart gives the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pantry.schema import DELTA_LINES_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from pantry.session import wide_plans
from pantry.sources.export import (good_delta_records, modified_at, quarantine_malformed_lines,
                                   standardize_records)
from pantry.streaming.sinks import batch_done, read_batches, write_batch

CURRENT_COLUMNS = ["code", "product_name", "ingredients_text", "brands", "main_category",
                   "countries_tags", "nutriscore_grade", "energy_100g", "created_at",
                   "updated_at"]

VERSION_SCHEMA = StructType(RECORD_SCHEMA.fields + [
    StructField("modified", LongType()), StructField("file_name", StringType()),
    StructField("line_no", LongType()), StructField("load_time", TimestampType())])


def _now(_epoch: int) -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def ingest_batch(spark: SparkSession, batch: DataFrame, catalog_codes: DataFrame, log: str,
                 quarantine: str, epoch_id: int,
                 load_time: Callable[[int], dt.datetime] = _now) -> None:
    if batch_done(spark, log, epoch_id):
        return
    batch = batch.cache()
    with wide_plans(batch.sparkSession):
        write_batch(quarantine_malformed_lines(batch), quarantine, epoch_id)
        records = standardize_records(good_delta_records(batch),
                                      keep=("last_modified_t", "file_name", "line_no"))
        fresh = records.join(catalog_codes, "code", "left_anti")
        stamped = fresh.select(*RECORD_COLUMNS, modified_at().alias("modified"), "file_name",
                               "line_no", F.lit(load_time(epoch_id)).cast("timestamp")
                               .alias("load_time"))
        write_batch(stamped, log, epoch_id)
    batch.unpersist()


def current_table(spark: SparkSession, log: str) -> DataFrame:
    """Best version per code from the version log, with first and last load times."""
    versions = read_batches(spark, log, VERSION_SCHEMA)
    if versions is None:
        versions = spark.createDataFrame([], VERSION_SCHEMA)
    order = [F.col("modified").desc_nulls_last(), F.col("file_name").desc(),
             F.col("line_no").desc()]
    by_code = Window.partitionBy("code")
    ranked = (versions.withColumn("_v", F.row_number().over(by_code.orderBy(*order)))
              .withColumn("created_at", F.min("load_time").over(by_code)))
    return ranked.where(F.col("_v") == 1).withColumn("updated_at", F.col("load_time")).drop("_v")


def start_delta_stream(spark: SparkSession, source: str, catalog: DataFrame, log: str,
                       quarantine: str, checkpoint: str, files_per_batch: int = 1,
                       load_time: Callable[[int], dt.datetime] = _now,
                       available_now: bool = True):
    codes = catalog.select("code").cache()
    stream = (spark.readStream.schema(DELTA_LINES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: ingest_batch(spark, df, codes, log, quarantine,
                                                           epoch, load_time))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_delta_stream(spark: SparkSession, source: str, catalog: DataFrame, log: str,
                     quarantine: str, checkpoint: str, files_per_batch: int = 1,
                     load_time: Callable[[int], dt.datetime] = _now) -> DataFrame:
    query = start_delta_stream(spark, source, catalog, log, quarantine, checkpoint,
                               files_per_batch, load_time)
    query.awaitTermination()
    return current_table(spark, log).select(*CURRENT_COLUMNS)
