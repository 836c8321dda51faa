"""Table-level jobs: each takes a session and the folder holding the tables, and
returns the result DataFrame.  These are the entry points a scheduler calls.

Tables read: food_catalog, food_dump, delta_lines, search_log, recipe_requests,
anchor_requests and basket_lines (one Parquet file each under ``root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators import associations as AS
from pantry.operators import audits as AU
from pantry.operators import baskets as BK
from pantry.operators import features as FT
from pantry.operators import filters as FL
from pantry.operators import lookup as LK
from pantry.operators import neighbours as NB
from pantry.operators import recipe_groups as RG
from pantry.operators import recipes as RC
from pantry.operators import reports as RP
from pantry.operators import search as SE
from pantry.operators import search_report as SR
from pantry.operators import similarity as SM
from pantry.operators import standing as ST
from pantry.operators import vectors as VC
from pantry.plans import features as PF
from pantry.plans import history as HI
from pantry.plans import loads as LD
from pantry.plans import model as MD
from pantry.plans import refresh as RF
from pantry.schema import DELTA_LINES_SCHEMA, EXPORT_SCHEMA
from pantry.session import wide_plans, work_path
from pantry.sources import export as EX
from pantry.sources import sinks as SK
from pantry.sources.catalog import read_table
from pantry.sources.catalog import select_columns as choose_columns


def _cat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "food_catalog")


# cleaning and features -----------------------------------------------------------------

def market_filter(spark: SparkSession, root: str) -> DataFrame:
    return FL.market_filter(_cat(spark, root))


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    return FT.require_fields(_cat(spark, root))


def normalize_case(spark: SparkSession, root: str) -> DataFrame:
    return FT.normalize_case(_cat(spark, root))


def split_categories(spark: SparkSession, root: str) -> DataFrame:
    return FT.split_categories(_cat(spark, root))


def repair_nutrients(spark: SparkSession, root: str) -> DataFrame:
    return FT.repair_nutrients(read_table(spark, root, "food_dump"))


def clean_text_columns(spark: SparkSession, root: str) -> DataFrame:
    return FT.clean_text_columns(_cat(spark, root))


def ingredient_table(spark: SparkSession, root: str) -> DataFrame:
    return FT.ingredient_table(_cat(spark, root))


def allergen_table(spark: SparkSession, root: str) -> DataFrame:
    return FT.allergen_table(_cat(spark, root))


def completeness_gate(spark: SparkSession, root: str) -> DataFrame:
    return FT.completeness_gate(_cat(spark, root))


def recipe_keywords(spark: SparkSession, root: str) -> DataFrame:
    return FT.recipe_keywords(read_table(spark, root, "recipe_requests"))


def list_counts(spark: SparkSession, root: str) -> DataFrame:
    return FT.list_counts(_cat(spark, root))


def allergen_flags(spark: SparkSession, root: str) -> DataFrame:
    return FT.allergen_flags(_cat(spark, root))


def energy_ratios(spark: SparkSession, root: str) -> DataFrame:
    return FT.energy_ratios(_cat(spark, root))


def grade_scales(spark: SparkSession, root: str) -> DataFrame:
    return FT.grade_scales(_cat(spark, root))


def energy_buckets(spark: SparkSession, root: str) -> DataFrame:
    return FT.energy_buckets(_cat(spark, root))


def healthy_score(spark: SparkSession, root: str) -> DataFrame:
    return FT.healthy_score(_cat(spark, root))


def nutriscore_grading(spark: SparkSession, root: str) -> DataFrame:
    return FT.nutriscore_grading(_cat(spark, root))


def sustainability_score(spark: SparkSession, root: str) -> DataFrame:
    return FT.sustainability_score(_cat(spark, root))


def combined_text(spark: SparkSession, root: str) -> DataFrame:
    return FT.combined_text(_cat(spark, root))


# filters ---------------------------------------------------------------------------------

def facet_filter(spark: SparkSession, root: str) -> DataFrame:
    """Products sold in France (country facet)."""
    return FL.facet_filter(_cat(spark, root), "country", "France")


def grade_filter(spark: SparkSession, root: str) -> DataFrame:
    """Products graded B or better."""
    return FL.grade_filter(_cat(spark, root), min_grade="b")


def nutrient_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Light products: at most 1000 kJ, 10 g sugars, 10 g fat, 1 g salt; 5 g protein."""
    return FL.nutrient_bounds(_cat(spark, root), max_energy="1000", max_sugars="10",
                              max_fat="10", max_salt="1", min_protein="5")


def exclude_allergens(spark: SparkSession, root: str) -> DataFrame:
    return FL.exclude_allergens(_cat(spark, root), ["milk", "gluten"])


def dietary_filter(spark: SparkSession, root: str) -> DataFrame:
    return FL.dietary_filter(_cat(spark, root), ["vegetarian", "gluten_free"])


def any_ingredient(spark: SparkSession, root: str) -> DataFrame:
    return FL.any_ingredient(_cat(spark, root), ["tomato", "basil", "cheese"])


# searches --------------------------------------------------------------------------------

def weighted_search(spark: SparkSession, root: str) -> DataFrame:
    return SE.weighted_search(_cat(spark, root), read_table(spark, root, "search_log"))


def keyword_search(spark: SparkSession, root: str) -> DataFrame:
    return SE.keyword_search(_cat(spark, root), read_table(spark, root, "search_log"))


def fulltext_search(spark: SparkSession, root: str) -> DataFrame:
    return SE.fulltext_search(_cat(spark, root), read_table(spark, root, "search_log"))


def fulltext_search_filtered(spark: SparkSession, root: str) -> DataFrame:
    return SE.fulltext_search(_cat(spark, root), read_table(spark, root, "search_log"),
                              grade="a", brand="verel")


def browse_country(spark: SparkSession, root: str) -> DataFrame:
    return SE.browse_country(_cat(spark, root), read_table(spark, root, "search_log"))


def advanced_search(spark: SparkSession, root: str) -> DataFrame:
    return SE.advanced_search(_cat(spark, root), read_table(spark, root, "search_log"))


def category_best_grade(spark: SparkSession, root: str) -> DataFrame:
    return SE.category_best_grade(_cat(spark, root), read_table(spark, root, "search_log"))


def category_most_complete(spark: SparkSession, root: str) -> DataFrame:
    return SE.category_most_complete(_cat(spark, root), read_table(spark, root, "search_log"))


# recipes -----------------------------------------------------------------------------

def recipe_recommend(spark: SparkSession, root: str) -> DataFrame:
    return RC.recipe_recommend(_cat(spark, root), read_table(spark, root, "recipe_requests"))


def recipe_recommend_weighted(spark: SparkSession, root: str) -> DataFrame:
    return RC.recipe_recommend_weighted(_cat(spark, root),
                                        read_table(spark, root, "recipe_requests"))


def ingredient_recommend(spark: SparkSession, root: str) -> DataFrame:
    return RC.ingredient_recommend(_cat(spark, root), read_table(spark, root, "recipe_requests"))


def sustainable_ranking(spark: SparkSession, root: str) -> DataFrame:
    return RC.sustainable_ranking(_cat(spark, root))


# item-to-item ------------------------------------------------------------------------

def _anchors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "anchor_requests")


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    return LK.lookup_products(_cat(spark, root), _anchors(spark, root))


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    return SM.similar_products(_cat(spark, root), _anchors(spark, root))


def similar_other_grade(spark: SparkSession, root: str) -> DataFrame:
    return SM.similar_other_grade(_cat(spark, root), _anchors(spark, root))


def healthier_alternatives(spark: SparkSession, root: str) -> DataFrame:
    return SM.healthier_alternatives(_cat(spark, root), _anchors(spark, root))


def similar_text_nutrition(spark: SparkSession, root: str) -> DataFrame:
    return SM.similar_text_nutrition(_cat(spark, root), _anchors(spark, root))


def approx_similar_products(spark: SparkSession, root: str) -> DataFrame:
    return SM.approx_similar_products(_cat(spark, root), _anchors(spark, root))


def approx_text_nutrition_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return SM.approx_text_nutrition_neighbours(_cat(spark, root), _anchors(spark, root))


def same_category(spark: SparkSession, root: str) -> DataFrame:
    return NB.same_category(_cat(spark, root), _anchors(spark, root))


def nutrient_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return NB.nutrient_neighbours(_cat(spark, root), _anchors(spark, root))


def shared_attribute(spark: SparkSession, root: str) -> DataFrame:
    return NB.shared_attribute(_cat(spark, root), _anchors(spark, root))


def hybrid_recommend(spark: SparkSession, root: str) -> DataFrame:
    return NB.hybrid_recommend(_cat(spark, root), _anchors(spark, root))


def anchor_dispatch(spark: SparkSession, root: str) -> DataFrame:
    return NB.anchor_dispatch(_cat(spark, root), _anchors(spark, root))


# baskets -----------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "basket_lines")


def basket_nutrition(spark: SparkSession, root: str) -> DataFrame:
    return BK.basket_nutrition(_cat(spark, root), _lines(spark, root))


def nutrient_rankings(spark: SparkSession, root: str) -> DataFrame:
    return BK.nutrient_rankings(_cat(spark, root), _lines(spark, root))


def basket_extremes(spark: SparkSession, root: str) -> DataFrame:
    return BK.basket_extremes(_cat(spark, root), _lines(spark, root))


def basket_healthier_swaps(spark: SparkSession, root: str) -> DataFrame:
    return BK.basket_healthier_swaps(_cat(spark, root), _lines(spark, root))


# vectors -----------------------------------------------------------------------------

def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return VC.tokenize(_cat(spark, root))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return VC.vocabulary(VC.tokenize(cat).select("code", "tokens"), 5000, 5, None,
                         n_docs=cat.count())


def tfidf(spark: SparkSession, root: str) -> DataFrame:
    return VC.tfidf(_cat(spark, root))


def tfidf_ngrams(spark: SparkSession, root: str) -> DataFrame:
    return VC.tfidf_ngrams(_cat(spark, root))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return VC.impute_median(_cat(spark, root))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return VC.standard_scale(_cat(spark, root))


def nutrient_unit_vector(spark: SparkSession, root: str) -> DataFrame:
    return VC.nutrient_unit_vector(_cat(spark, root))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    return VC.one_hot(_cat(spark, root))


def flag_vector(spark: SparkSession, root: str) -> DataFrame:
    return VC.flag_vector(_cat(spark, root))


def combined_features(spark: SparkSession, root: str) -> DataFrame:
    return VC.combined_features(_cat(spark, root))


# reports -----------------------------------------------------------------------------

def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return RP.quality_profile(_cat(spark, root))


def nutrition_stats(spark: SparkSession, root: str) -> DataFrame:
    return RP.nutrition_stats(_cat(spark, root))


def category_stats(spark: SparkSession, root: str) -> DataFrame:
    return RP.category_stats(_cat(spark, root))


def distinct_facets(spark: SparkSession, root: str) -> DataFrame:
    return RP.distinct_facets(_cat(spark, root))


def popular_brands(spark: SparkSession, root: str) -> DataFrame:
    return RP.popular_brands(_cat(spark, root))


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return RP.catalog_summary(_cat(spark, root))


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    return RP.grade_distribution(_cat(spark, root))


def packaging_analysis(spark: SparkSession, root: str) -> DataFrame:
    return RP.packaging_analysis(_cat(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return RP.top_countries(_cat(spark, root))


def sustainability_insights(spark: SparkSession, root: str) -> DataFrame:
    return RP.sustainability_insights(_cat(spark, root))


def reconcile_load(spark: SparkSession, root: str) -> DataFrame:
    return RP.reconcile_load(read_table(spark, root, "food_dump"), _cat(spark, root))


def completeness_distribution(spark: SparkSession, root: str) -> DataFrame:
    return RP.completeness_distribution(_cat(spark, root))


def coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    return RP.coverage_stats(_cat(spark, root))


def sample_catalog(spark: SparkSession, root: str) -> DataFrame:
    return RP.sample_catalog(_cat(spark, root))


def recommendation_diversity(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    lists = RC.recipe_recommend(cat, read_table(spark, root, "recipe_requests"))
    return RP.list_diversity(lists, cat, "recipe_id").select(
        "recipe_id", "size", "categories", "brands", "grades", "diversity", "mean_diversity")


def search_diversity_report(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    lists = SE.keyword_search(cat, read_table(spark, root, "search_log"), k_override=8)
    return RP.list_diversity(lists, cat, "query_id").select(
        "query_id", "size", "categories", "brands", "grades", "diversity", "mean_diversity")


def search_log_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return SR.search_log_daily_stats(_cat(spark, root), read_table(spark, root, "search_log"))


# comparisons across the catalogue --------------------------------------------------------

def same_recipe_groups(spark: SparkSession, root: str) -> DataFrame:
    return RG.same_recipe_groups(_cat(spark, root))


def ingredient_associations(spark: SparkSession, root: str) -> DataFrame:
    return AS.ingredient_associations(_cat(spark, root))


def compared_together(spark: SparkSession, root: str) -> DataFrame:
    return AS.compared_together(_cat(spark, root), read_table(spark, root, "basket_lines"))


def category_standing(spark: SparkSession, root: str) -> DataFrame:
    return ST.category_standing(_cat(spark, root))


def undeclared_allergens(spark: SparkSession, root: str) -> DataFrame:
    return AU.undeclared_allergens(_cat(spark, root))


def nutrient_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Write implausible products to a quarantine table and the others to the load's input."""
    base, catalog = work_path(spark, "outliers", unique=True), _cat(spark, root)
    AU.nutrient_outliers(catalog).write.parquet(f"{base}/quarantine")
    AU.plausible_products(catalog).write.parquet(f"{base}/accepted")
    return spark.read.parquet(f"{base}/quarantine")


def brand_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Write the brand dimension and give each product its canonical brand from it."""
    path = work_path(spark, "brands", unique=True)
    AU.brand_dimension(_cat(spark, root)).write.parquet(path)
    return AU.normalised_brands(_cat(spark, root), spark.read.parquet(path))


# sources, loads and written tables ------------------------------------------------------

def standardize_records(spark: SparkSession, root: str) -> DataFrame:
    return EX.standardize_records(read_table(spark, root, "food_dump"))


def load_new_products(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "load", unique=True)
    return LD.append_new_products(spark, read_table(spark, root, "food_dump", EXPORT_SCHEMA),
                                  _cat(spark, root), f"{base}/products", f"{base}/report")


def refresh_catalogue(spark: SparkSession, root: str) -> DataFrame:
    table = work_path(spark, "refreshed", unique=True)
    return RF.refresh_catalogue(spark, read_table(spark, root, "food_dump", EXPORT_SCHEMA), table,
                                _cat(spark, root))


def read_delta_records(spark: SparkSession, root: str) -> DataFrame:
    return EX.read_delta_records(read_table(spark, root, "delta_lines", DELTA_LINES_SCHEMA))


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    path = work_path(spark, "quarantine", unique=True)
    lines = read_table(spark, root, "delta_lines", DELTA_LINES_SCHEMA)
    EX.quarantine_malformed_lines(lines).write.parquet(path)
    return spark.read.parquet(path)


def ingest_delta_files(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "delta", unique=True)
    return LD.ingest_delta(spark, read_table(spark, root, "delta_lines", DELTA_LINES_SCHEMA),
                           _cat(spark, root), f"{base}/products", f"{base}/quarantine",
                           f"{base}/report")


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history table, with malformed delta lines in a table beside it."""
    base = work_path(spark, "history", unique=True)
    lines = read_table(spark, root, "delta_lines", DELTA_LINES_SCHEMA)
    EX.quarantine_malformed_lines(lines).write.parquet(f"{base}/quarantine")
    with wide_plans(spark):
        HI.product_history(_cat(spark, root), lines).write.parquet(f"{base}/versions")
    return spark.read.parquet(f"{base}/versions")


def export_products(spark: SparkSession, root: str) -> DataFrame:
    return SK.write_products(_cat(spark, root), work_path(spark, "export", unique=True))


def rebuild_dimensions(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "dimensions", unique=True)
    cats, brands = RP.dimension_tables(_cat(spark, root))
    cats.write.mode("overwrite").parquet(f"{base}/category")
    brands.write.mode("overwrite").parquet(f"{base}/brand")
    return (spark.read.parquet(f"{base}/category").select(
        F.lit("category").alias("dimension"), "name", "product_count")
        .unionByName(spark.read.parquet(f"{base}/brand").select(
            F.lit("brand").alias("dimension"), "name", "product_count")))


def feature_model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    state = MD.load_or_fit(spark, _cat(spark, root), work_path(spark, "model", unique=True))
    return MD.state_summary(state)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return PF.build_feature_table(_cat(spark, root), work_path(spark, "features", unique=True))


def preprocess_products(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Processed products; the TF-IDF model saved at ``model`` is used again if there is one."""
    base = work_path(spark, "preprocess", unique=True)
    return PF.preprocess_products(spark, _cat(spark, root), f"{base}/out", model or f"{base}/model")


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    return choose_columns(_cat(spark, root), "full")
