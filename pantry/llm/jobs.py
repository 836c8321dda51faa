"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and returns one row per
document or page with compact digests of the operator's full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.bpe import encode_and_decode
from pantry.llm.decontamination import find_items, is_contaminated
from pantry.llm.language_model import score_texts
from pantry.llm.line_dedup import dedup_lines
from pantry.llm.ngram_join import similar_groups
from pantry.llm.pseudonyms import pseudonymise
from pantry.llm.quality_rules import apply_rules
from pantry.llm.substring_dedup import remove_repeats
from pantry.llm.suffix_dedup import remove_repeated_bytes
from pantry.llm.toxicity import fit_toxicity, score_toxicity
from pantry.llm.warc import read_warc, write_warc
from pantry.session import work_path
from pantry.sources.catalog import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
TOXIC_SCORE = 0.3


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _held_out(modulus: int) -> Column:
    """Whether crc32 of the document id leaves remainder 2: rows never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == 2


def bpe_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    coded = encode_and_decode(read_table(spark, root, "documents"),
                              os.path.join(folder, WORD_VOCABULARY))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " "))
                        .alias("ids_sha256"),
                        _sha256(F.col("decoded")).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document belongs to benchmark items, and to which."""
    found = find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return apply_rules(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "mean_word_length", "symbol_ratio", "stop_word_ratio",
        "duplicate_line_ratio")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is never learnt from."""
    docs = read_table(spark, root, "documents")
    labelled = docs.select("doc_id", "text").where(~_held_out(4)).join(
        read_table(spark, root, "labels").select("doc_id", "toxic"), "doc_id")
    scores = score_toxicity(docs, fit_toxicity(labelled))
    return scores.select("doc_id", _held_out(4).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work folder and read every record back."""
    path = work_path(spark, "warc", unique=True)
    write_warc(read_table(spark, root, "pages"), path)
    return read_warc(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "url")


def pseudonymised_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and how many values were found."""
    changed = pseudonymise(read_table(spark, root, "documents").select("doc_id", "text"),
                           key or os.environ.get("PSEUDONYM_KEY", "change-this-key"))
    return changed.select("doc_id", F.size("pseudonyms").alias("n_private"), "pseudonyms", "text")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    cut = remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text"))
                      .alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, with a digest of what is left."""
    cut = remove_repeated_bytes(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is never learnt from."""
    docs = read_table(spark, root, "documents").withColumn("learnt", ~_held_out(7))
    return score_texts(docs, "learnt").select(
        "doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
