"""Readers for the stored catalogue, request tables and product files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pantry.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, EXPORT_COLUMNS, EXPORT_SCHEMA
from pantry.streaming.sinks import path_exists


#: Columns a job may ask for by name of the set instead of listing them.
PRESETS = {
    "basic": ["code", "product_name", "categories", "ingredients_text", "nutriscore_grade"],
    "full": ["code", "product_name", "image_url", "ingredients_text", "categories", "brands",
             "labels_tags", "main_category", "countries_tags", "origins",
             "manufacturing_places", "nutriscore_score", "nutriscore_grade", "energy_100g",
             "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
             "proteins_100g", "salt_100g", "packaging", "additives_tags"],
}


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """One Parquet table ``name`` under the folder ``root``, with a fixed schema if given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def select_columns(df: DataFrame, columns: str | list[str] = "basic") -> DataFrame:
    """Cut to the named columns, or to a preset, in that order; absent ones are skipped."""
    wanted = PRESETS[columns] if isinstance(columns, str) else columns
    return df.select(*[c for c in wanted if c in df.columns])


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_catalog")


def conform(df: DataFrame) -> DataFrame:
    """Select the catalogue columns in order, adding absent optional ones as typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        F.col(f.name).cast(f.dataType) if f.name in present
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in CATALOG_SCHEMA.fields])


#: How product files are written and read: every text survives, with its spaces and line breaks.
TEXT_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "quoteAll": True,
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
FORMATS = {".parquet": "parquet", ".csv": "csv", ".tsv": "tsv", ".txt": "tsv"}
SEPARATORS = {"csv": ",", "multiline_csv": ",", "tsv": "\t"}


def read_products(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Products from Parquet, or from comma- or tab-separated text with a header line.

    ``fmt`` is 'parquet', 'csv' or 'tsv'; by default it follows the file extension.  A missing path
    or an unknown type is an error.  Text files are read with the fixed export schema (all strings),
    never an inferred one, and an empty text is NULL.  As quoted values may hold line breaks, one
    task reads a whole text file: deliver large exports as many files.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    if fmt is None:
        fmt = FORMATS.get(os.path.splitext(path.rstrip("/"))[1].lower())
        if fmt is None:
            raise ValueError(f"unknown product file extension: {path}")
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt not in SEPARATORS:
        raise ValueError(f"unknown product format: {fmt}")
    return spark.read.schema(EXPORT_SCHEMA).options(sep=SEPARATORS[fmt], **TEXT_OPTIONS).csv(path)


def read_raw_products(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw export rows: the 28 text columns of ``read_products``, '' read as NULL in every format."""
    raw = read_products(spark, path, fmt)
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in EXPORT_COLUMNS])


__all__ = ["CATALOG_COLUMNS", "catalog", "conform", "read_products", "read_raw_products", "read_table", "select_columns"]
