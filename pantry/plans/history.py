"""Product history: every version of every product, the time it was valid and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.schema import RECORD_COLUMNS
from pantry.sources.export import good_delta_records, standardize_records

VALUES = [c for c in RECORD_COLUMNS if c != "code"]


def product_versions(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """(code, valid_from, record): one version per code and time.

    Stored products count from their last update, good delta lines from their modification time;
    lines without a readable one are left out.  Of versions with one time a delta line comes before
    the stored row, then the greatest file name and line number count.
    """
    record, stamp = F.struct(*VALUES).alias("record"), F.trim("last_modified_t")
    stored = catalog.select("code", F.coalesce("updated_at", "created_at").alias("valid_from"), record,
                            F.lit(0).alias("is_line"), F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no"))
    read = standardize_records(good_delta_records(lines), keep=("last_modified_t", "file_name", "line_no"))
    arrived = read.where(stamp.rlike("^[0-9]{1,10}$")).select(
        "code", F.timestamp_seconds(stamp.cast("long")).alias("valid_from"), record, F.lit(1), "file_name", "line_no")
    return stored.union(arrived).groupBy("code", "valid_from").agg(
        F.max_by("record", F.struct("is_line", "file_name", "line_no")).alias("record"))


def product_history(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per version that differs from the one before it, late lines at their own time.

    ``valid_to`` is when the next version begins, NULL for the latest; ``changed`` names the columns
    that differ from the row before, NULL in a product's first row.
    """
    by_time = Window.partitionBy("code").orderBy("valid_from")
    compared = product_versions(catalog, lines).withColumn("before", F.lag("record").over(by_time)).withColumn(
        "changed", F.when(F.col("before").isNotNull(), F.array_compact(F.array(*[
            F.when(~F.col(f"record.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VALUES]))))
    kept = compared.where(F.col("changed").isNull() | (F.size("changed") > 0))
    return kept.select("code", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"),
                       "changed", "record.*")
