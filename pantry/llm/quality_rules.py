"""Document quality rules: a threshold table compiled into one Spark projection.

Every measure is a native expression over the text, so filtering a corpus is a single scan
without shuffles or user functions.  ``RULES`` can be replaced by a caller's own table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Recurring windows up to which each window of a text is looked up among them.
FEW_KEYS = 40
SYMBOL = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for",
              "der", "die", "und", "den", "zu", "das", "mit", "von",
              "de", "la", "le", "et", "les", "des", "que", "un",
              "el", "en", "y", "los", "se", "del", "por", "con")

#: measure, least and greatest value allowed (None: no bound).
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_length", 2.0, 12.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stop_words", "mean_word_length", "symbol_ratio", "stop_word_ratio",
            "duplicate_line_ratio")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_in_repeats(words: Column, width: int = 3) -> Column:
    """Words lying in a window of ``width`` words that occurs at least twice in the array.

    Windows are compared by hash.  Sorting the hashes alone shows which of them recur; when
    these are few they are looked up in the text, otherwise hashes are sorted with their places.
    """
    def keys(starts: Column) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k)
                                                          for k in range(width)]))

    def recurring(ordered: Column) -> Column:
        return F.filter(ordered, lambda key, i: key == F.get(ordered, i - 1))

    def places(ordered: Column) -> Column:
        def place(x: Column, i: Column) -> Column:
            twin = (F.get(ordered, i - 1)["key"] == x["key"]) | \
                   (F.get(ordered, i + 1)["key"] == x["key"])
            return F.when(twin, x["at"])
        return F.sort_array(F.transform(ordered, place))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.array_compact(starts),
            F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda a, s: F.struct((a["n"] + F.least(F.lit(width), s - a["last"])).alias("n"),
                                  s.alias("last")),
            lambda a: a["n"])

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        return _let(_let(F.sort_array(found), recurring), lambda twice: F.when(
            F.size(twice) == 0, 0).when(F.size(twice) <= FEW_KEYS, covered(F.transform(
                found, lambda key, i: F.when(F.array_contains(twice, key), i)))).otherwise(
            covered(_let(F.sort_array(placed), places))))

    return F.when(F.size(words) > width, _let(
        keys(F.sequence(F.lit(0), F.size(words) - width)), count)).otherwise(0)


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty array without any."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of every text; a NULL text counts as empty.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines``, ``n_repeat_words`` and ``n_stop_words``.  Ratios of an empty text are 0.
    Columns of the input with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keep = [F.col(c) for c in docs.columns if c != text_col and c not in MEASURES]

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            words_in_repeats(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))
            .cast("long").alias("n_stop_words"))

    found = docs.select(
        *keep,
        _let(split_words(text), counts).alias("_words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))).cast("long")
        .alias("n_lines"),
        repeated_lines(text).cast("long").alias("n_dup_lines"))
    found = found.select(*keep, "_words.*", "n_symbols", "n_lines", "n_dup_lines")

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return found.select(
        "*", ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"))


def compile_rules(rules=RULES) -> Column:
    """One boolean expression: every measure of the table lies within its bounds."""
    def within(name: str, least: float | None, most: float | None) -> Column:
        column = F.col(name)
        return reduce(Column.__and__, [
            *([column >= least] if least is not None else []),
            *([column <= most] if most is not None else [])], F.lit(True))
    return reduce(Column.__and__, (within(*rule) for rule in rules), F.lit(True))


def apply_rules(docs: DataFrame, text_col: str = "text", rules=RULES,
                min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the measures of each text, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated windows.  ``kept``: not failed there and within every rule.  ``text_col``
    itself is not returned.
    """
    failed = (F.col("n_words") < min_words) | \
        (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measure(docs, text_col).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules)))
