"""Per-product derived tables: cleaning, text features, flags, grades and scores.

Every function is a narrow projection of the catalogue (no shuffle), so it runs in one
pass at any scale and Spark prunes the scan to the columns it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions import constants as K
from pantry.functions import grades as G
from pantry.functions import nutrition as N
from pantry.functions import text as X
from pantry.schema import NUMERIC_COLUMNS

COMBINED_PRESETS = {
    "content": ["product_name", "main_category", "ingredients_text"],
    "notebook": ["product_name", "main_category", "ingredients_text"] * 2,
    "served": ["product_name", "ingredients_text", "categories", "brands"],
}


def require_fields(catalog: DataFrame, essential: list[str] | str | None = None) -> DataFrame:
    """Drop products with a NULL essential column; a NULL grade becomes 'unknown'."""
    if essential is None:
        essential = K.ESSENTIAL_DEFAULT
    elif essential == "full":
        essential = K.ESSENTIAL_FULL
    kept = catalog.dropna(subset=[c for c in essential if c in catalog.columns])
    return kept.select("code", F.coalesce("nutriscore_grade", F.lit("unknown"))
                       .alias("nutriscore_grade"))


def normalized_grade() -> F.Column:
    g = F.col("nutriscore_grade")
    return F.when(g.isNull() | (g == ""), F.lit("unknown")).otherwise(F.lower(g))


def normalize_case(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", F.lower("product_name").alias("product_name"),
                          F.lower("categories").alias("categories"),
                          F.lower("ingredients_text").alias("ingredients_text"),
                          normalized_grade().alias("nutriscore_grade"))


def split_categories(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", X.split_list("categories").alias("categories_list"))


def clean_text_columns(catalog: DataFrame) -> DataFrame:
    content = X.content_text()
    return catalog.select(
        "code", content.alias("content_text"),
        X.alnum_clean("ingredients_text").alias("ingredients_clean"),
        X.letters_clean("ingredients_text").alias("ingredients_filtered"),
        X.letters_clean(content).alias("content_filtered"))


def ingredient_table(catalog: DataFrame, limit: int = 20) -> DataFrame:
    return (catalog.where(F.col("ingredients_text").isNotNull())
            .select("code", F.posexplode(X.ingredient_pieces("ingredients_text", limit))
                    .alias("pos", "ingredient"))
            .select("code", (F.col("pos") + 1).cast("int").alias("position"), "ingredient"))


def allergen_table(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", F.explode(X.detected_allergens("ingredients_text"))
                          .alias("allergen"))


def completeness_scores(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", N.completeness().alias("completeness"))


def completeness_gate(catalog: DataFrame, minimum: float = 30.0) -> DataFrame:
    return (catalog.select("code", N.completeness().alias("completeness"),
                           N.filled(F.col("product_name")).alias("_named"))
            .where((F.col("_named") == 1) & (F.col("completeness") >= minimum))
            .select("code", "completeness"))


def list_counts(catalog: DataFrame) -> DataFrame:
    filtered = X.letters_clean("ingredients_text")
    return catalog.select(
        "code", F.size(F.split(filtered, ",")).alias("ingredient_count"),
        F.size(F.split(F.col("main_category"), ",")).alias("category_count")).select(
        "code",
        F.when(F.col("ingredient_count") >= 0, F.col("ingredient_count")).cast("int")
        .alias("ingredient_count"),
        F.when(F.col("category_count") >= 0, F.col("category_count")).cast("int")
        .alias("category_count"))


def allergen_flag_columns(filtered: F.Column | None = None) -> list[F.Column]:
    text = filtered if filtered is not None else X.letters_clean("ingredients_text")
    return [F.coalesce((F.instr(text, a) > 0).cast("int"), F.lit(0)).alias(f"contains_{a}")
            for a in K.FLAG_ALLERGENS]


def allergen_flags(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", *allergen_flag_columns())


def energy_ratios(catalog: DataFrame) -> DataFrame:
    fat, carb = N.energy_ratios()
    return catalog.select("code", fat.alias("fat_energy_ratio"),
                          carb.alias("carb_energy_ratio"))


def grade_scales(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", G.health_score().alias("health_score"),
                          G.grade_rank().alias("grade_rank"), G.grade_band().alias("grade_band"))


def energy_buckets(catalog: DataFrame) -> DataFrame:
    return catalog.select("code", N.energy_bucket().alias("energy_bucket"))


def healthy_score(catalog: DataFrame) -> DataFrame:
    score = N.healthy_score()
    return catalog.select("code", score.alias("healthy_score"),
                          (score >= 7.0).alias("wellness"))


def nutriscore_grading(catalog: DataFrame, clamp: bool = True) -> DataFrame:
    points = N.nutriscore_points(clamp=clamp)
    return catalog.select("code", points.alias("points"),
                          N.points_to_grade(points).alias("computed_grade"))


def sustainability_score(catalog: DataFrame, origin: str | None = None,
                         preference: str | None = None) -> DataFrame:
    parts = N.sustainability(origin, preference)
    return catalog.select("code", *[parts[c].alias(c) for c in
                                    ["sustainability_score", "is_organic", "is_local",
                                     "eco_score"]])


def combined_text_column(preset: str = "content") -> F.Column:
    return X.join_fields(*COMBINED_PRESETS[preset])


def combined_text(catalog: DataFrame, preset: str = "content") -> DataFrame:
    return catalog.select("code", combined_text_column(preset).alias("combined_text"))


def recipe_keywords(recipes: DataFrame) -> DataFrame:
    return recipes.select("recipe_id", X.recipe_keywords("description").alias("keywords"))


def repair_nutrients(raw: DataFrame) -> DataFrame:
    """Lenient numbers for every nutrient column of raw export rows (repeats kept)."""
    return raw.select("code", *[N.lenient_number(c).alias(c) for c in NUMERIC_COLUMNS])
