"""Nutrition and product-score column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions import constants as K
from pantry.functions.grades import grade_lower
from pantry.functions.text import col, content_text, lit_array

_STRICT_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strict_number(c: str | Column) -> Column:
    """Trimmed text read as a plain decimal number; any other text gives NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(_STRICT_NUMBER), t.try_cast("double"))


def lenient_number(c: str | Column) -> Column:
    """Keep only ASCII digits and dots, then parse; missing or invalid gives 0.0.

    The sign and a decimal comma are deleted on purpose: '-3' reads 3.0, '1,5' reads 15.0.
    """
    kept = F.regexp_replace(col(c).cast("string"), r"[^0-9.]", "")
    return F.coalesce(kept.try_cast("double"), F.lit(0.0))


def energy_ratios() -> tuple[Column, Column]:
    """kcal factors 9 and 4 over kJ energy, kept as the feature definition; 0.0 without energy."""
    e = F.col("energy_100g")
    has_energy = e.isNotNull() & (e > 0)
    fat = F.when(has_energy, F.lit(9.0) * F.col("fat_100g") / e).otherwise(F.lit(0.0))
    carb = F.when(has_energy, F.lit(4.0) * F.col("carbohydrates_100g") / e).otherwise(F.lit(0.0))
    return fat, carb


def energy_bucket(c: str | Column = "energy_100g") -> Column:
    e = col(c)
    return (F.when(e.isNull(), F.lit(None)).when(e < 100, 0).when(e < 300, 1)
            .when(e < 500, 2).otherwise(3)).cast("int")


def _upper_limit_points(x: Column, limits: tuple[float, float, float]) -> Column:
    return (F.when(x.isNull(), F.lit(None)).when(x <= limits[0], 10).when(x <= limits[1], 7)
            .when(x <= limits[2], 4).otherwise(1))


def healthy_score() -> Column:
    """Mean of the fat, sugar, salt and protein points (10/7/4/1); NULL if an input is NULL."""
    parts = [_upper_limit_points(F.col(c), lim) for c, lim in K.HEALTHY_LIMITS.items()]
    p = F.col("proteins_100g")
    m = K.HEALTHY_PROTEIN_MINIMUMS
    parts.append(F.when(p.isNull(), F.lit(None)).when(p >= m[0], 10).when(p >= m[1], 7)
                 .when(p >= m[2], 4).otherwise(1))
    return ((parts[0] + parts[1] + parts[2] + parts[3]) / F.lit(4.0)).cast("double")


def _points(x: Column, thresholds: list[float]) -> Column:
    total = F.lit(0)
    for t in thresholds:
        total = total + (x > F.lit(t)).cast("int")
    return total


def nutriscore_points(clamp: bool = True, fruit_points: int = 0) -> Column:
    """Negative minus positive Nutri-Score points from per-100 g nutrients (NULL as 0).

    Sodium is stored in grams and scored in milligrams.
    """
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    negative = (_points(z("energy_100g"), K.NUTRISCORE_ENERGY_KJ)
                + _points(z("sugars_100g"), K.NUTRISCORE_SUGARS)
                + _points(z("saturated_fat_100g"), K.NUTRISCORE_SATURATED_FAT)
                + _points(z("sodium_100g") * 1000.0, K.NUTRISCORE_SODIUM_MG))
    fibre = _points(z("fiber_100g"), K.NUTRISCORE_FIBER)
    protein = _points(z("proteins_100g"), K.NUTRISCORE_PROTEIN)
    raw = negative - fibre - F.lit(fruit_points)
    raw = F.when((negative >= 11) & F.lit(fruit_points < 5), raw).otherwise(raw - protein)
    return (F.greatest(raw, F.lit(0)) if clamp else raw).cast("int")


def points_to_grade(points: Column) -> Column:
    return (F.when(points <= -1, "a").when(points <= 2, "b").when(points <= 10, "c")
            .when(points <= 18, "d").otherwise("e"))


def _has_any(text: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | (F.instr(text, w) > 0)
    return out


def sustainability(origin: str | None = None, preference: str | None = None) -> dict[str, Column]:
    """Sustainability score 0-100 with its organic and local flags and display grade."""
    def blank(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(""))

    text = F.lower(F.concat_ws(" ", blank("categories"), blank("brands"), blank("product_name")))
    g = grade_lower()
    grade_points = (F.when(g == "a", 30).when(g == "b", 24).when(g == "c", 18)
                    .when(g == "d", 12).when(g == "e", 6).otherwise(0))
    is_organic = _has_any(text, K.ORGANIC_WORDS)
    organic_points = (F.when(is_organic, 15).otherwise(0)
                      + F.when(_has_any(text, K.ECO_WORDS), 10).otherwise(0))
    tags = F.coalesce(F.col("countries_tags"), F.array().cast("array<string>"))
    if origin:
        wanted = origin.lower()
        local_hit = F.exists(tags, lambda t: F.instr(F.replace(F.lower(t), F.lit("en:"),
                                                               F.lit("")), wanted) > 0)
        local_points = F.when(local_hit, 15).otherwise(0)
    else:
        local_list = lit_array(K.LOCAL_COUNTRY_TAGS)
        local_hit = F.exists(tags, lambda t: F.array_contains(local_list, F.lower(t)))
        local_points = F.when(local_hit, 10).otherwise(0)
    processing = (F.when(_has_any(text, K.PROCESSING_WORDS), 15)
                  .when(g.isin("a", "b"), 8).otherwise(0))
    if preference:
        words = K.PACKAGING_PREFERENCES.get(preference)
        packaging = F.when(_has_any(text, words), 10).otherwise(0) if words else F.lit(0)
    else:
        packaging = F.when(_has_any(text, K.DEFAULT_PACKAGING_WORDS), 5).otherwise(0)
    subtotal = grade_points + organic_points + local_points + processing + packaging
    total = subtotal + F.when((g == "a") & (subtotal > 50), 5).otherwise(0)
    eco = F.when(g.isNull() | (g == ""), F.lit("Unknown")).otherwise(F.upper(g))
    return {
        "sustainability_score": F.least(total, F.lit(100)).cast("int"),
        "is_organic": is_organic,
        "is_local": local_points > 0,
        "eco_score": eco,
    }


def filled(c: Column) -> Column:
    return (c.isNotNull() & (c.cast("string") != F.lit(""))).cast("int")


def completeness() -> Column:
    """100 * filled fields / 8 over the completeness fields (content text included)."""
    fields = [content_text() if f == "content_text" else F.col(f) for f in K.COMPLETENESS_FIELDS]
    total = F.lit(0)
    for f in fields:
        total = total + filled(f)
    return (F.lit(100.0) * total / F.lit(float(len(fields)))).cast("double")
