"""Raw product exports: standardising records and reading daily delta files.

Raw rows are all text.  Standardisation trims strings, turns '' and 'nan' into NULL,
strips one trailing '.0' from codes, reads numbers strictly and splits tag lists; it is
a projection, so it streams through any volume in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.nutrition import strict_number
from pantry.functions.text import split_list
from pantry.schema import EXPORT_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS, TAG_COLUMNS

FIELD_COUNT = len(EXPORT_COLUMNS)


def _clean_text(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(~t.isin("", "nan"), t)


def standardize_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed product records from raw export rows (all-NULL rows and NULL codes dropped).

    ``keep`` lists extra raw columns to carry through unchanged (for example the
    modification stamp or the file position used to pick a version).  Cleaning runs
    in stages (trimmed text, then types) so each column's text is computed once.
    """
    present = [c for c in EXPORT_COLUMNS if c in raw.columns]
    rows = raw.dropna(how="all", subset=present)
    text = rows.select(*[_clean_text(c).alias(c) for c in RECORD_COLUMNS], *keep)
    code = F.regexp_replace(F.col("code"), r"\.0$", "")
    text = text.withColumn("code", code).where(F.col("code").isNotNull() & (F.col("code") != ""))
    out = []
    for c in RECORD_COLUMNS:
        if c in NUMERIC_COLUMNS:
            out.append(strict_number(F.col(c)).alias(c))
        elif c in TAG_COLUMNS:
            out.append(split_list(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return text.select(*out, *keep)


def modified_at(c: str = "last_modified_t") -> Column:
    """The modification stamp read as an integer; unreadable stamps sort lowest."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


# delta files ---------------------------------------------------------------------------

def delta_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) from tab-separated delta files under ``path``.

    Each file is read whole (daily deltas are small) so line numbers are exact.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.input_file_name().alias("file_name"), "value")
    return files.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("i", "line")) \
        .select("file_name", (F.col("i") + 1).cast("long").alias("line_no"), "line")


def _fields() -> Column:
    return F.split(F.col("line"), "\t", -1)


def field_count() -> Column:
    return F.size(_fields())


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines without exactly 28 tab-separated fields, with the reason."""
    data = lines.where(F.col("line_no") != 1).withColumn("field_count", field_count().cast("int"))
    reason = (F.when(F.col("line") == "", "empty")
              .when(F.col("field_count") < FIELD_COUNT, "too_few_fields")
              .otherwise("too_many_fields"))
    return (data.where(F.col("field_count") != FIELD_COUNT)
            .select("file_name", "line_no", "line", "field_count", reason.alias("reason")))


def split_records(lines: DataFrame, exact_fields: bool = False) -> DataFrame:
    """Each line's fields as the 28 export columns (missing trailing fields NULL, extras
    dropped, empty fields NULL, values untrimmed).  With ``exact_fields`` only lines of
    exactly 28 fields are kept."""
    split = lines.select("file_name", "line_no", _fields().alias("_f"))
    if exact_fields:
        split = split.where(F.size("_f") == FIELD_COUNT)
    cols = []
    for i, c in enumerate(EXPORT_COLUMNS):
        v = F.try_element_at(F.col("_f"), F.lit(i + 1))
        cols.append(F.when(v != "", v).alias(c))
    return split.select("file_name", "line_no", *cols)


def read_delta_records(lines: DataFrame) -> DataFrame:
    """One record per data line (header lines and empty lines skipped)."""
    return split_records(lines.where((F.col("line_no") != 1) & (F.col("line") != "")))


def good_delta_records(lines: DataFrame) -> DataFrame:
    """Raw records of data lines with exactly 28 fields."""
    return split_records(lines.where(F.col("line_no") != 1), exact_fields=True)
