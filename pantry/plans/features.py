"""Offline feature jobs: the engineered feature table and the preprocessing job.

Both are one chained projection of the catalogue plus a few small fitted aggregates
(moments, vocabulary), written as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions import grades as G
from pantry.functions import nutrition as N
from pantry.functions import text as X
from pantry.operators.features import allergen_flag_columns, combined_text_column, normalized_grade
from pantry.operators.filters import market_predicate
from pantry.operators.vectors import scale_moments, scaled_columns, tfidf_from_docs
from pantry.plans.model import load_or_fit

FEATURE_SCALE_COLUMNS = ["energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g",
                         "sugars_100g", "salt_100g", "nutriscore_score", "saturated_fat_100g",
                         "fiber_100g", "sodium_100g"]


def feature_table(catalog: DataFrame) -> DataFrame:
    """Market filter, required name and ingredients, then every per-product feature."""
    kept = catalog.where(market_predicate()).dropna(subset=["product_name", "ingredients_text"])
    filtered = X.letters_clean("ingredients_text")
    fat, carb = N.energy_ratios()
    content = X.content_text()
    base = kept.select(
        "code", "product_name", "brands", "main_category", "ingredients_text",
        F.coalesce("nutriscore_grade", F.lit("unknown")).alias("nutriscore_grade"), "packaging",
        "image_url", *FEATURE_SCALE_COLUMNS,
        content.alias("content_text"), filtered.alias("ingredients_filtered"),
        X.letters_clean(content).alias("content_filtered"),
        F.size(F.split(filtered, ",")).cast("int").alias("ingredient_count"),
        F.size(F.split("main_category", ",")).cast("int").alias("category_count"),
        *allergen_flag_columns(filtered),
        fat.alias("fat_energy_ratio"), carb.alias("carb_energy_ratio"),
        G.health_score().alias("health_score"), G.grade_rank().alias("grade_rank"),
        G.grade_band().alias("grade_band"), N.energy_bucket().alias("energy_bucket"),
        N.healthy_score().alias("healthy_score"),
        combined_text_column("notebook").alias("combined_text"))
    moments = scale_moments(base, FEATURE_SCALE_COLUMNS, "sample")
    return base.select("*", *scaled_columns(moments))


def build_feature_table(catalog: DataFrame, path: str) -> DataFrame:
    """Write the feature table to ``path`` (overwriting) and return it as stored."""
    feature_table(catalog).write.mode("overwrite").parquet(path)
    return catalog.sparkSession.read.parquet(path)


def preprocessed_products(catalog: DataFrame) -> DataFrame:
    kept = catalog.where(F.col("product_name").isNotNull() & F.col("ingredients_text").isNotNull())
    tokens = X.whitespace_tokens("ingredients_text")
    return kept.select(
        "code", F.lower("product_name").alias("product_name"),
        F.lower("categories").alias("categories"), normalized_grade().alias("nutriscore_grade"),
        X.split_list(F.lower("categories")).alias("categories_list"),
        tokens.alias("tokens")).withColumn("ingredients_doc", F.array_join("tokens", " "))


def preprocess_products(spark: SparkSession, catalog: DataFrame, output: str, model: str
                        ) -> DataFrame:
    """Write processed products and their TF-IDF weights; fit the vocabulary once.

    The vocabulary (5000 terms, minimum document frequency 5) is read from ``model``
    when saved there, otherwise fitted on the catalogue and saved.
    """
    products = preprocessed_products(catalog)
    products.write.mode("overwrite").parquet(f"{output}/products")
    stored = spark.read.parquet(f"{output}/products")
    state = load_or_fit(spark, catalog, model)
    vocab = state["vocabulary"]
    n = vocab.select("n_docs").first()
    n_docs = int(n[0]) if n else catalog.count()
    docs = catalog.select("code", X.whitespace_tokens("ingredients_text").alias("tokens"))
    tfidf_from_docs(docs, vocab, n_docs).write.mode("overwrite").parquet(f"{output}/tfidf")
    return stored
