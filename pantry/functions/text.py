"""Text column expressions: cleaning, tokens, ingredient pieces, keywords.

Regular expressions are written with explicit classes because Java's ``\\w`` and
``\\b`` are ASCII-only: ``[\\p{L}\\p{N}_]`` is a word character in any script.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.constants import (COOKING_WORDS, DETECTED_ALLERGENS, ENGLISH_STOP_WORDS,
                                        FOOD_STOP_WORDS)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_fields(*cols: str | Column) -> Column:
    """Fields joined by single spaces, NULLs skipped, '' when all are NULL."""
    return F.concat_ws(" ", *[col(c) for c in cols])


def content_text() -> Column:
    """Name, main category and ingredients joined by spaces."""
    return join_fields("product_name", "main_category", "ingredients_text")


def alnum_clean(c: str | Column) -> Column:
    """Lower-case, non [a-z0-9 whitespace] to spaces, whitespace collapsed, trimmed; NULL as ''."""
    x = F.lower(F.coalesce(col(c), F.lit("")))
    x = F.regexp_replace(x, r"[^a-z0-9\s]", " ")
    return F.trim(F.regexp_replace(x, r"\s+", " "))


def letters_clean(c: str | Column) -> Column:
    """Lower-case and delete everything but a-z, A-Z, whitespace and ','; NULL stays NULL."""
    return F.regexp_replace(F.lower(col(c)), r"[^a-zA-Z\s,]", "")


def lit_array(values: list[str]) -> Column:
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def stop_words(food_words: bool = False) -> list[str]:
    return ENGLISH_STOP_WORDS + (FOOD_STOP_WORDS if food_words else [])


def whitespace_tokens(c: str | Column, food_words: bool = False) -> Column:
    """Lower-cased whitespace tokens without empty tokens and stop words (punctuation kept)."""
    stops = stop_words(food_words)
    raw = F.split(F.lower(F.coalesce(col(c), F.lit(""))), r"\s+")
    return F.filter(raw, lambda t: (t != F.lit("")) & ~t.isin(stops))


def ingredient_pieces(c: str | Column, limit: int = 20) -> Column:
    """Cleaned ingredient pieces: split on , ; . and drop percentages; first ``limit`` kept."""
    pieces = F.split(col(c), r"[,;.]")

    def clean(p: Column) -> Column:
        p = F.regexp_replace(p, r"\([^)]*%[^)]*\)", "")
        p = F.regexp_replace(p, r"\d+%", "")
        return alnum_clean(p)

    kept = F.filter(F.transform(pieces, clean), lambda p: F.length(p) > 1)
    return F.slice(kept, 1, limit)


def detected_allergens(c: str | Column) -> Column:
    """Names of the allergens whose pattern occurs in the lower-cased text, in list order."""
    low = F.lower(col(c))
    return F.array_compact(F.array(*[
        F.when(F.instr(low, pattern) > 0, F.lit(name)) for name, pattern in DETECTED_ALLERGENS]))


def recipe_keywords(c: str | Column, limit: int = 10) -> Column:
    """Distinct ASCII keywords of a description, longer than 2, not cooking words."""
    cooking = lit_array(COOKING_WORDS)
    words = F.regexp_extract_all(col(c), F.lit(r"[\p{L}\p{N}_]+"), 0)
    ascii_words = F.transform(F.filter(words, lambda w: w.rlike(r"^[A-Za-z]+$")), F.lower)
    kept = F.filter(ascii_words,
                    lambda w: (F.length(w) > 2) & ~F.array_contains(cooking, w))
    return F.coalesce(F.slice(F.array_distinct(kept), 1, limit),
                      F.array().cast("array<string>"))


def search_tokens(c: str | Column) -> Column:
    """Lower-cased maximal runs of letters or digits in any script."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(r"[\p{L}\p{N}]+"), 0)


def ngram_words(c: str | Column) -> Column:
    """Lower-cased runs of two or more word characters, English stop words removed."""
    words = F.regexp_extract_all(F.lower(col(c)), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)
    return F.filter(words, lambda w: ~w.isin(ENGLISH_STOP_WORDS))


def unigrams_and_bigrams(words: Column) -> Column:
    """The words followed by each adjacent pair joined by one space.

    ``words`` should be a column reference: the lambda only sees lambda variables, so
    the word list is evaluated once per row, not once per element.
    """
    n = F.size(words)
    pairs = F.zip_with(F.slice(words, 1, F.greatest(n - 1, F.lit(1))),
                       F.slice(words, 2, F.greatest(n - 1, F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    pairs = F.when(n > 1, pairs).otherwise(F.array().cast("array<string>"))
    return F.concat(words, pairs)


def split_list(c: str | Column) -> Column:
    """Comma-separated text split into trimmed non-empty pieces; NULL stays NULL."""
    return F.filter(F.transform(F.split(col(c), ","), lambda p: F.trim(p)),
                    lambda p: p != F.lit(""))


def normalize_place(c: str | Column) -> Column:
    """Lower-cased text with hyphens read as spaces, for country matching."""
    return F.replace(F.lower(col(c)), F.lit("-"), F.lit(" "))


def clean_terms(c: str | Column) -> Column:
    """A list of user terms trimmed, lower-cased, empties dropped, repeats removed."""
    return F.array_distinct(F.filter(F.transform(F.coalesce(col(c), F.array().cast(
        "array<string>")), lambda t: F.lower(F.trim(t))), lambda t: (t.isNotNull()) & (t != "")))
