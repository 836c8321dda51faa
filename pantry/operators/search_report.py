"""Daily report of the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.functions.text import normalize_place
from pantry.operators.requests import distinct_searches
from pantry.operators.search import short_answers


def search_log_daily_stats(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """Searches, distinct queries and the share with fewer results than asked for, per day and country.

    Days are UTC dates of the search, however late its row arrived; logged copies count once.
    'France' and 'en:france' are one country, '' stands for none.
    """
    text = F.trim(F.regexp_replace(F.lower("query_text"), r"\s+", " "))
    place = F.regexp_replace(F.trim(F.lower("country")), "^en:", "")
    asked = distinct_searches(searches).select(
        "query_id", F.date_from_unix_date(F.floor(F.unix_seconds("asked_at") / 86400).cast("int")).alias("day"),
        F.coalesce(F.trim(normalize_place(place)), F.lit("")).alias("country"),
        F.nullif(text, F.lit("")).alias("text"))
    return asked.join(short_answers(catalog, searches), "query_id").groupBy("day", "country").agg(
        F.count("*").alias("searches"), F.count_distinct("text").alias("distinct_queries"),
        F.avg(F.col("short").cast("int")).alias("short_share"))
