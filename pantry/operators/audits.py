"""Checks of catalogue data: implausible nutrients, undeclared allergens, split brands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions.text import detected_allergens

#: Energy of pure fat, rounded up, in kJ per 100 g.
MAX_ENERGY = 3800


def _value(name: str) -> Column:
    """A nutrient, with NaN read as missing."""
    return F.nanvl(name, F.lit(None).cast("double"))


def outlier_rules() -> dict[str, tuple[Column, Column]]:
    """For each reason, when it applies and the value it objects to."""
    energy, sugars, salt = _value("energy_100g"), _value("sugars_100g"), _value("salt_100g")
    from_sodium = 2.5 * _value("sodium_100g")
    return {
        "energy_too_high": (energy > MAX_ENERGY, energy),
        "sugars_above_carbohydrates": (sugars > _value("carbohydrates_100g"), sugars),
        "salt_sodium_mismatch": (F.abs(salt - from_sodium) > 0.1 * F.greatest(
            F.abs(salt), F.abs(from_sodium)), salt),
    }


def nutrient_outliers(catalog: DataFrame) -> DataFrame:
    """One row per product and reason why its nutrients are implausible; rules need all their values."""
    reasons = F.array_compact(F.array(*[F.when(applies, F.struct(F.lit(reason).alias("reason"), value.alias("value")))
                                        for reason, (applies, value) in outlier_rules().items()]))
    return catalog.select("code", F.explode(reasons).alias("found")).select("code", "found.*")


def plausible_products(catalog: DataFrame) -> DataFrame:
    """The products that no rule objects to."""
    flagged = F.lit(False)
    for applies, _ in outlier_rules().values():
        flagged = flagged | F.coalesce(applies, F.lit(False))
    return catalog.where(~flagged)


def undeclared_allergens(catalog: DataFrame) -> DataFrame:
    """Allergens found in a product's ingredients that its declaration doesn't name."""
    found = catalog.select("code", F.explode(detected_allergens("ingredients_text")).alias("allergen"),
                           F.col("allergens").alias("declared"))
    return found.where(F.col("declared").isNull() | ~F.contains(F.lower("declared"), F.col("allergen")))


def canonical_brand(brands: str = "brands") -> Column:
    """The first brand of a comma-separated list, in lower case with single spaces."""
    pieces = F.transform(F.split(brands, ","), lambda b: F.lower(F.trim(F.regexp_replace(b, r"(?U)\s+", " "))))
    return F.try_element_at(F.filter(pieces, lambda b: b != ""), F.lit(1))


def brand_dimension(catalog: DataFrame) -> DataFrame:
    """Each canonical brand once, with its number of products."""
    return catalog.select(canonical_brand().alias("brand")).where("brand is not null").groupBy("brand").agg(
        F.count("*").alias("product_count"))


def normalised_brands(catalog: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every product with its canonical brand and that brand's number of products."""
    return catalog.select("code", canonical_brand().alias("brand")).join(dimension, "brand", "left").select(
        "code", "brand", "product_count")
