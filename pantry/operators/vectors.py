"""Fitted features held as tables: tokens, vocabulary, TF-IDF, medians, z-scores,
unit vectors, label index, flags and the combined feature vector.

Vectors are long tables ``(code, term|feature, weight)``.  Fitted state is small (a
vocabulary of at most N terms, a handful of moments), so it is broadcast with a known
bound.  Per-product aggregations repartition the narrow text by ``code`` once, so the
count, the join to the vocabulary and the per-product norm share one shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions import constants as K
from pantry.functions.text import ngram_words, unigrams_and_bigrams, whitespace_tokens
from pantry.operators.features import allergen_flag_columns, combined_text_column
from pantry.session import stored


#: Products whose n-grams one task counts, so that its memory does not grow with the catalogue.
PART_PRODUCTS = 5_000


# tokens and vocabulary ----------------------------------------------------------------

def tokenize(catalog: DataFrame, food_words: bool = False, text: str | Column = "ingredients_text"
             ) -> DataFrame:
    toks = whitespace_tokens(text, food_words)
    return catalog.select("code", toks.alias("tokens")).withColumn(
        "ingredients_doc", F.array_join("tokens", " "))


def term_stats(docs: DataFrame, terms_col: str = "tokens") -> DataFrame:
    """(term, doc_freq, term_count) over documents (code, terms array)."""
    counted = (docs.select("code", F.explode(terms_col).alias("term"))
               .groupBy("term", "code").agg(F.count(F.lit(1)).alias("n")))
    return counted.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                       F.sum("n").alias("term_count"))


def _bound(value: float | None, n: int) -> float | None:
    if value is None:
        return None
    return value * n if value < 1 else value


def vocabulary(docs: DataFrame, size: int = 5000, min_df: float = 5, max_df: float | None = None,
               n_docs: int | None = None) -> DataFrame:
    """Terms within document-frequency bounds, the ``size`` most frequent, 0-based index."""
    if n_docs is None and ((min_df is not None and min_df < 1)
                           or (max_df is not None and max_df < 1)):
        n_docs = docs.count()
    stats = term_stats(docs)
    lo, hi = _bound(min_df, n_docs or 0), _bound(max_df, n_docs or 0)
    if lo is not None:
        stats = stats.where(F.col("doc_freq") >= F.lit(lo))
    if hi is not None:
        stats = stats.where(F.col("doc_freq") <= F.lit(hi))
    order = [F.col("term_count").desc(), F.col("term")]
    top = stats.orderBy(*order).limit(size)
    return top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
                      .alias("term_index"), "doc_freq", "term_count")


def tfidf_from_docs(docs: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """count x ln((n + 1) / (df + 1)) for vocabulary terms (unnormalised)."""
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("doc_freq") + F.lit(1.0)))
    v = F.broadcast(vocab.select("term", idf.alias("idf")))
    counted = (docs.select("code", F.explode("tokens").alias("term")).join(v, "term")
               .groupBy("code", "term", "idf").agg(F.count(F.lit(1)).alias("n")))
    return counted.select("code", "term", (F.col("n") * F.col("idf")).alias("weight"))


def tfidf(catalog: DataFrame, size: int = 5000, min_df: float = 5, max_df: float | None = None,
          text: str | Column = "ingredients_text") -> DataFrame:
    """TF-IDF of ingredient tokens over the fitted vocabulary, as (code, term, weight)."""
    docs = tokenize(catalog, text=text).select("code", "tokens")
    n = catalog.count()
    vocab = vocabulary(docs, size, min_df, max_df, n_docs=n)
    return tfidf_from_docs(docs, vocab, n)


def tfidf_ngrams(catalog: DataFrame, size: int = 5000) -> DataFrame:
    """L2-normalised unigram + bigram TF-IDF over the served combined text."""
    text = F.concat_ws(" ", "product_name", "ingredients_text", "categories", "brands")
    n = catalog.count()
    words = stored(catalog.select("code", ngram_words(text).alias("words")), "ngram-words").repartition(
        n // PART_PRODUCTS + 1, "code")
    docs = words.select("code", unigrams_and_bigrams(F.col("words")).alias("tokens"))
    counted = (docs.select("code", F.explode("tokens").alias("term"))
               .groupBy("code", "term").agg(F.count(F.lit(1)).alias("n")))
    stats = counted.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                        F.sum("n").alias("term_count"))
    vocab = stats.orderBy(F.col("term_count").desc(), F.col("term")).limit(size)
    idf = F.log(F.lit(float(1 + n)) / (F.col("doc_freq") + F.lit(1.0))) + F.lit(1.0)
    raw = counted.join(F.broadcast(vocab.select("term", idf.alias("idf"))), "term").select(
        "code", "term", (F.col("n") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("code")))
    return (raw.withColumn("weight", F.col("raw") / norm).where(F.col("weight") > 0)
            .select("code", "term", "weight"))


# numeric state ------------------------------------------------------------------------

def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10000) -> dict[str, float]:
    """Approximate medians of several columns in one aggregate (rank error < 1/accuracy)."""
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_median(catalog: DataFrame, columns: list[str] = K.MEDIAN_NUTRIENTS,
                  medians: dict[str, float] | None = None) -> DataFrame:
    medians = medians if medians is not None else approx_medians(catalog, columns)
    return catalog.select("code", *[
        F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c)
        for c in columns])


def lower_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Exact lower medians: smallest v with at least half the non-NULL values <= v."""
    exprs = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c)
             for c in columns]
    row = df.agg(*exprs).first()
    return {c: row[c] for c in columns}


def nutrient_unit_vector(catalog: DataFrame, columns: list[str] = K.MEDIAN_NUTRIENTS,
                         medians: dict[str, float] | None = None) -> DataFrame:
    medians = medians if medians is not None else lower_medians(catalog, columns)
    filled = catalog.select("code", *[
        F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c) for c in columns])
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0)))
    return filled.select("code", *[
        F.when(norm > 0, F.col(c) / norm).otherwise(F.lit(0.0)).alias(f"u_{c}")
        for c in columns])


def scale_moments(catalog: DataFrame, columns: list[str] = K.SERVED_SCALE_COLUMNS,
                  deviation: str = "population") -> dict[str, tuple[float, float]]:
    """Mean and deviation per column with NULL read as 0.0 (one aggregate)."""
    std = F.stddev_pop if deviation == "population" else F.stddev_samp
    zero = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns}
    row = catalog.agg(*[F.avg(zero[c]).alias(f"m_{c}") for c in columns],
                      *[std(zero[c]).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in columns}


def scaled_columns(moments: dict[str, tuple[float, float]]) -> list[Column]:
    """``z_<column>`` for every column in ``moments``; 0.0 where a column does not vary."""
    out = []
    for c, (mean, sd) in moments.items():
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        z = (x - F.lit(mean)) / F.lit(sd) if sd and not math.isnan(sd) else F.lit(0.0)
        out.append(z.alias(f"z_{c}"))
    return out


def standard_scale(catalog: DataFrame, columns: list[str] = K.SERVED_SCALE_COLUMNS,
                   deviation: str = "population",
                   moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    moments = moments if moments is not None else scale_moments(catalog, columns, deviation)
    return catalog.select("code", *scaled_columns({c: moments[c] for c in columns}))


# labels and flags ---------------------------------------------------------------------

def grade_label() -> Column:
    return F.coalesce(F.col("nutriscore_grade"), F.lit("unknown"))


def label_index(catalog: DataFrame) -> DataFrame:
    """(grade_label, grade_index, slots): labels by descending frequency, ties by label."""
    counts = catalog.groupBy(grade_label().alias("grade_label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("grade_label"))
    return counts.select("grade_label", (F.row_number().over(w) - 1).cast("int")
                         .alias("grade_index"),
                         F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("slots"))


def one_hot(catalog: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    labels = labels if labels is not None else label_index(catalog)
    slots = labels.agg(F.max("slots")).first()[0] or 0
    return (catalog.select("code", grade_label().alias("grade_label"))
            .join(F.broadcast(labels.select("grade_label", "grade_index")), "grade_label", "left")
            .select("code", "grade_label", "grade_index", F.lit(slots).cast("int").alias("slots")))


_TRUE_TEXT = ["1", "1.0", "true", "True", "yes", "Yes"]


def flag_value(c: Column) -> Column:
    return F.when(c.cast("string").isin(*_TRUE_TEXT), F.lit(1.0)).otherwise(F.lit(0.0))


def flag_vector(catalog: DataFrame) -> DataFrame:
    flags = catalog.select("code", *allergen_flag_columns())
    return flags.select("code", *[flag_value(F.col(f"contains_{a}")).alias(f"f_{a}")
                                  for a in K.FLAG_ALLERGENS])


# combined vector ----------------------------------------------------------------------

def combined_features(catalog: DataFrame) -> DataFrame:
    """Notebook vector: text weights, nutrient unit vector, grade one-hot and flags, L2-normalised."""
    n = catalog.count()
    docs = tokenize(catalog, text=combined_text_column("notebook")).select("code", "tokens")
    vocab = vocabulary(docs, 2000, 3, 0.8, n_docs=n)
    text = tfidf_from_docs(docs, vocab, n).select(
        "code", F.concat(F.lit("tfidf:"), "term").alias("feature"), "weight")
    unit = nutrient_unit_vector(catalog)
    nutrients = unit.select("code", F.explode(F.map_from_arrays(
        F.array(*[F.lit(f"nutrient:{c}") for c in K.MEDIAN_NUTRIENTS]),
        F.array(*[F.col(f"u_{c}") for c in K.MEDIAN_NUTRIENTS]))).alias("feature", "weight"))
    grade = catalog.select("code", F.concat(F.lit("grade:"), grade_label()).alias("feature"),
                           F.lit(1.0).alias("weight"))
    fv = flag_vector(catalog)
    flags = fv.select("code", F.explode(F.map_from_arrays(
        F.array(*[F.lit(f"flag:{a}") for a in K.FLAG_ALLERGENS]),
        F.array(*[F.col(f"f_{a}") for a in K.FLAG_ALLERGENS]))).alias("feature", "weight"))
    parts = (text.unionByName(nutrients).unionByName(grade).unionByName(flags)
             .where(F.col("weight") != 0))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("code")))
    return parts.select("code", "feature", (F.col("weight") / norm).alias("weight"))
