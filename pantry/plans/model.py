"""Fitted feature state saved as small Parquet tables and reloaded.

State: the TF-IDF vocabulary with document frequencies and IDF, the scaler moments,
the nutrient medians and the grade label index.  ``load_or_fit`` reads a saved model
when one is present and fits (then saves) only when it is absent, so every job that
needs the state shares one fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions import constants as K
from pantry.operators.vectors import (approx_medians, label_index, scale_moments, tokenize,
                                      vocabulary)
from pantry.streaming.sinks import path_exists

PARTS = ["vocabulary", "scaler", "medians", "labels"]


def fit_state(spark: SparkSession, catalog: DataFrame, size: int = 5000, min_df: float = 5,
              max_df: float | None = None) -> dict[str, DataFrame]:
    n = catalog.count()
    docs = tokenize(catalog).select("code", "tokens")
    vocab = vocabulary(docs, size, min_df, max_df, n_docs=n).withColumn(
        "idf", F.log(F.lit(float(n + 1)) / (F.col("doc_freq") + 1.0))).withColumn(
        "n_docs", F.lit(n).cast("long"))
    moments = scale_moments(catalog)
    scaler = spark.createDataFrame(
        [(c, float(m), float(s)) for c, (m, s) in moments.items()],
        "column string, mean double, deviation double")
    medians = approx_medians(catalog, K.MEDIAN_NUTRIENTS)
    med = spark.createDataFrame(
        [(c, None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
         for c, v in medians.items()], "column string, median double")
    return {"vocabulary": vocab, "scaler": scaler, "medians": med,
            "labels": label_index(catalog)}


def save_state(state: dict[str, DataFrame], path: str) -> None:
    for part in PARTS:
        state[part].write.mode("overwrite").parquet(f"{path}/{part}")


def load_state(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {part: spark.read.parquet(f"{path}/{part}") for part in PARTS}


def load_or_fit(spark: SparkSession, catalog: DataFrame, path: str, **fit_args
                ) -> dict[str, DataFrame]:
    """The saved state at ``path``, fitted and saved first when it is absent."""
    if not all(path_exists(spark, f"{path}/{p}/_SUCCESS") for p in PARTS):
        save_state(fit_state(spark, catalog, **fit_args), path)
    return load_state(spark, path)


def state_summary(state: dict[str, DataFrame]) -> DataFrame:
    """One long table (part, key, value, extra) describing the loaded state."""
    vocab = state["vocabulary"].select(F.lit("vocabulary").alias("part"), F.col("term").alias("key"),
                                       F.col("idf").alias("value"),
                                       F.col("doc_freq").cast("double").alias("extra"))
    scaler = state["scaler"].select(F.lit("scaler").alias("part"), F.col("column").alias("key"),
                                    F.col("mean").alias("value"), F.col("deviation").alias("extra"))
    med = state["medians"].select(F.lit("medians").alias("part"), F.col("column").alias("key"),
                                  F.col("median").alias("value"),
                                  F.lit(None).cast("double").alias("extra"))
    labels = state["labels"].select(F.lit("labels").alias("part"), F.col("grade_label").alias("key"),
                                    F.col("grade_index").cast("double").alias("value"),
                                    F.col("slots").cast("double").alias("extra"))
    return vocab.unionByName(scaler).unionByName(med).unionByName(labels)
