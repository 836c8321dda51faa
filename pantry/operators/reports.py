"""Catalogue reports: data quality, nutrition and category statistics, facets, brands,
grades, packaging, countries, coverage, samples and recommendation diversity.

Each report is one aggregate pass (or one grouped aggregate and a bounded top-n), and
scalars needed by several rows are computed once and attached as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.constants import ECO_PACKAGING, NON_ECO_PACKAGING
from pantry.functions.nutrition import completeness
from pantry.operators.recipes import global_top
from pantry.session import stored

MEAN_NUTRIENTS = {"energy": "energy_100g", "fat": "fat_100g",
                  "carbohydrates": "carbohydrates_100g", "proteins": "proteins_100g",
                  "salt": "salt_100g"}


def quality_profile(catalog: DataFrame) -> DataFrame:
    """Per column NULL, non-NULL and distinct counts (NULL is one value), NULL share."""
    cols = catalog.columns
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"nn{i}"), F.count_distinct(F.col(c)).alias(f"d{i}")]
    wide = catalog.agg(*aggs)
    total = F.col("_total")
    entries = []
    for i, c in enumerate(cols):
        nulls = total - F.col(f"nn{i}")
        entries.append(F.struct(F.lit(c).alias("column_name"), nulls.alias("null_count"),
                                F.col(f"nn{i}").alias("non_null_count"),
                                (F.col(f"d{i}") + F.when(nulls > 0, 1).otherwise(0))
                                .alias("distinct_count")))
    long = wide.select(total.alias("total_rows"), F.explode(F.array(*entries)).alias("e"))
    pct = F.when(F.col("total_rows") > 0,
                 100.0 * F.col("e.null_count") / F.col("total_rows")).otherwise(F.lit(0.0))
    fill = F.when(F.col("total_rows") > 0, 100.0 - pct).otherwise(F.lit(0.0))
    return long.select(F.col("e.column_name").alias("column_name"),
                       F.col("e.null_count").cast("long").alias("null_count"),
                       F.col("e.non_null_count").cast("long").alias("non_null_count"),
                       F.col("e.distinct_count").cast("long").alias("distinct_count"),
                       pct.alias("null_pct"), fill.alias("fill_rate"),
                       F.col("total_rows").cast("long").alias("total_rows"),
                       F.lit(len(cols)).cast("int").alias("total_columns"))


def _means() -> list[Column]:
    return [F.avg(c).alias(f"avg_{n}") for n, c in MEAN_NUTRIENTS.items()]


def nutrition_stats(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count(F.lit(1)).alias("products"), *_means())


def category_stats(catalog: DataFrame, limit: int = 20) -> DataFrame:
    groups = catalog.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("products"), F.avg("nutriscore_score").alias("avg_nutriscore_score"))
    ranked = global_top(groups, [F.col("products").desc(), F.col("main_category").asc_nulls_last()],
                        limit)
    return ranked.select(F.col("rank").cast("int"), "main_category", "products",
                         "avg_nutriscore_score")


def _positions(values: DataFrame, facet: str) -> DataFrame:
    w = Window.partitionBy("facet").orderBy("value")
    return values.select(F.lit(facet).alias("facet"), "value").withColumn(
        "position", F.row_number().over(w).cast("int")).select("facet", "position", "value")


def distinct_facets(catalog: DataFrame) -> DataFrame:
    cats = (catalog.where(F.col("main_category").isNotNull() & (F.col("main_category") != ""))
            .select(F.col("main_category").alias("value")).distinct())
    countries = (catalog.where(F.size("countries_tags") > 0)
                 .select(F.array_join("countries_tags", ",").alias("value")).distinct())
    return _positions(cats, "category").unionByName(_positions(countries, "country"))


def popular_brands(catalog: DataFrame, limit: int = 50) -> DataFrame:
    counts = (catalog.where(F.col("brands").isNotNull() & (F.col("brands") != ""))
              .groupBy(F.col("brands").alias("brand")).agg(F.count(F.lit(1)).alias("products")))
    ranked = global_top(counts, [F.col("products").desc(), F.col("brand")], limit)
    return ranked.select(F.col("rank").cast("int"), "brand", "products")


def catalog_summary(catalog: DataFrame) -> DataFrame:
    totals = catalog.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct(F.when(F.col("main_category") != "", F.col("main_category")))
        .alias("total_categories"), *_means()).first()
    stats = category_stats(catalog)
    return stats.select(
        "rank", "main_category", F.col("products").alias("category_products"),
        "avg_nutriscore_score",
        F.lit(totals["total_products"]).cast("long").alias("total_products"),
        F.lit(totals["total_categories"]).cast("long").alias("total_categories"),
        *[F.lit(totals[f"avg_{n}"]).cast("double").alias(f"avg_{n}") for n in MEAN_NUTRIENTS])


def grade_distribution(catalog: DataFrame) -> DataFrame:
    g = F.col("nutriscore_grade")
    grade = F.when(g.isNull() | (g == ""), F.lit("unknown")).otherwise(g)
    counts = catalog.groupBy(grade.alias("grade")).agg(F.count(F.lit(1)).alias("products"))
    total = catalog.count()
    pct = F.round(100.0 * F.col("products") / F.lit(float(total)), 2) if total else F.lit(0.0)
    return counts.select("grade", "products", pct.alias("pct"))


def _hits(text: Column, words: list[str]) -> Column:
    total = F.lit(0)
    for w in words:
        total = total + (F.instr(text, w) > 0).cast("int")
    return total


def packaging_analysis(catalog: DataFrame) -> DataFrame:
    p = F.lower(F.col("packaging"))
    rows = catalog.where(F.col("packaging").isNotNull() & (F.col("packaging") != "")).select(
        _hits(p, ECO_PACKAGING).alias("eco"), _hits(p, NON_ECO_PACKAGING).alias("non"))
    out = rows.agg(F.sum("eco").alias("eco_hits"), F.sum("non").alias("non_eco_hits"),
                   F.count(F.lit(1)).alias("packaged_products"),
                   F.count_if(F.col("eco") > 0).alias("eco_products"),
                   F.count_if(F.col("non") > 0).alias("non_eco_products"))
    return out.select(
        F.coalesce(F.col("eco_hits"), F.lit(0)).cast("long").alias("eco_hits"),
        F.coalesce(F.col("non_eco_hits"), F.lit(0)).cast("long").alias("non_eco_hits"),
        F.col("packaged_products").cast("long"),
        F.when(F.col("packaged_products") > 0,
               100.0 * F.col("eco_hits") / F.col("packaged_products")).otherwise(F.lit(0.0))
        .alias("eco_pct"),
        F.col("eco_products").cast("long"), F.col("non_eco_products").cast("long"))


def top_countries(catalog: DataFrame, limit: int = 10) -> DataFrame:
    rows = catalog.where(F.col("nutriscore_grade").isin("a", "b")
                         & F.col("countries_tags").isNotNull())
    counts = rows.groupBy(F.array_join("countries_tags", ",").alias("countries")).agg(
        F.count(F.lit(1)).alias("products"))
    ranked = global_top(counts, [F.col("products").desc(), F.col("countries")], limit)
    return ranked.select(F.col("rank").cast("int"), "countries", "products")


def sustainability_insights(catalog: DataFrame) -> DataFrame:
    """One long report: grade distribution, packaging analysis and top countries."""
    grades = grade_distribution(catalog).select(
        F.lit("grade_distribution").alias("section"), F.col("grade").alias("item"),
        F.col("products").cast("double").alias("value"), F.col("pct").alias("share"))
    pack = packaging_analysis(catalog)
    pack_rows = pack.select(F.lit("packaging").alias("section"), F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in pack.columns]),
        F.array(*[F.col(c).cast("double") for c in pack.columns]))).alias("item", "value"),
        F.lit(None).cast("double").alias("share"))
    countries = top_countries(catalog).select(
        F.lit("top_countries").alias("section"), F.col("countries").alias("item"),
        F.col("products").cast("double").alias("value"),
        F.col("rank").cast("double").alias("share"))
    return grades.unionByName(pack_rows).unionByName(countries)


def reconcile_load(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Source rows with a code, stored rows, stored share and stored nutrient means.

    Both tables feed one aggregate (no join): each row is tagged with its side.
    """
    src = raw.select(F.lit(True).alias("_src"),
                     (F.col("code").isNotNull() & (F.trim("code") != "")).alias("_coded"),
                     *[F.lit(None).cast("double").alias(c) for c in MEAN_NUTRIENTS.values()])
    tgt = catalog.select(F.lit(False).alias("_src"), F.lit(False).alias("_coded"),
                         *MEAN_NUTRIENTS.values())
    agg = src.unionByName(tgt).agg(
        F.count_if(F.col("_src") & F.col("_coded")).alias("source_rows"),
        F.count_if(~F.col("_src")).alias("target_rows"), *_means())
    rate = F.when(F.col("source_rows") > 0,
                  100.0 * F.col("target_rows") / F.col("source_rows")).otherwise(F.lit(0.0))
    return agg.select(F.col("source_rows").cast("long"), F.col("target_rows").cast("long"),
                      rate.alias("success_rate"), *[f"avg_{n}" for n in MEAN_NUTRIENTS])


def dimension_tables(catalog: DataFrame, brand_limit: int = 1000) -> tuple[DataFrame, DataFrame]:
    """(name, product_count) for non-blank main categories and the top brand strings."""
    cats = (catalog.where(F.col("main_category").isNotNull() & (F.trim("main_category") != ""))
            .groupBy(F.col("main_category").alias("name"))
            .agg(F.count(F.lit(1)).alias("product_count")))
    brands = (catalog.where(F.col("brands").isNotNull() & (F.trim("brands") != ""))
              .groupBy(F.col("brands").alias("name")).agg(F.count(F.lit(1)).alias("product_count")))
    brands = brands.orderBy(F.col("product_count").desc(), F.col("name")).limit(brand_limit)
    return cats, brands


def completeness_distribution(catalog: DataFrame) -> DataFrame:
    return (catalog.select(completeness().alias("completeness")).groupBy("completeness")
            .agg(F.count(F.lit(1)).alias("products")))


def coverage_stats(catalog: DataFrame, top: int = 10) -> DataFrame:
    c = completeness()
    cats = (catalog.where(F.col("main_category").isNotNull())
            .groupBy("main_category").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("main_category")).limit(top).collect())
    names = [r["main_category"] for r in cats]
    top_arr = F.array(*[F.lit(x) for x in names]) if names else F.array().cast("array<string>")
    return catalog.select("main_category", c.alias("c")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("main_category").alias("categories"),
        F.avg("c").alias("completeness_mean"),
        F.percentile("c", 0.5).alias("completeness_median"),
        F.min("c").alias("completeness_min"), F.max("c").alias("completeness_max"),
    ).select("products", "categories", top_arr.alias("top_categories"), "completeness_mean",
             "completeness_median", "completeness_min", "completeness_max")


def sample_catalog(catalog: DataFrame, cap: int = 3000, seed: int = 42) -> DataFrame:
    """About ``cap`` products, chosen by a hash of (code, seed) below min(1, cap / total)."""
    total = catalog.count()
    fraction = min(1.0, cap / total) if total else 1.0
    if fraction >= 1.0:
        return catalog.select("code")
    u = F.pmod(F.xxhash64("code", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return catalog.where(u < F.lit(fraction)).select("code")


def list_diversity(results: DataFrame, catalog: DataFrame, key: str) -> DataFrame:
    """Per result list: size, distinct categories, brands and grades, and diversity.

    The figures are stored before their mean is taken, so that ``results`` is computed once.
    """
    attrs = catalog.select("code", "main_category", "brands", "nutriscore_grade")

    def distinct_filled(c: str) -> Column:
        return F.count_distinct(F.when(F.col(c) != "", F.col(c)))

    per = stored(results.select(key, "code").join(attrs, "code", "left").groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        distinct_filled("main_category").cast("int").alias("categories"),
        distinct_filled("brands").cast("int").alias("brands"),
        distinct_filled("nutriscore_grade").cast("int").alias("grades"))
        .withColumn("diversity", F.col("categories") / F.col("size")), "list-diversity")
    mean = per.agg(F.avg("diversity")).first()[0]
    return per.withColumn("mean_diversity", F.lit(mean).cast("double"))
