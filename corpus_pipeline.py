"""Prepare a corpus for training: five filters and transforms over the documents table.

``STAGES`` lists them in order.  Each takes ``(spark, docs, root)`` and returns the documents it
keeps, with the same columns; the last one returns token ids.  ``run`` stores every stage's
output in the shared work folder, so a stage starts from a table and a failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm.bpe import encode_and_decode
from pantry.llm.components import stored
from pantry.llm.decontamination import find_items, is_contaminated
from pantry.llm.jobs import TOXIC_SCORE, WORD_VOCABULARY
from pantry.llm.line_dedup import dedup_lines
from pantry.llm.ngram_join import similar_groups
from pantry.llm.toxicity import fit_toxicity, score_toxicity
from pantry.sources.catalog import read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _only(docs, score_toxicity(docs, model).where(F.col("score") < TOXIC_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with nothing left go."""
    cut = dedup_lines(docs)
    return cut.where((F.coalesce("n_removed_lines", F.lit(0)) == 0) | F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every group of near copies."""
    return _only(docs, similar_groups(docs).where("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not hold benchmark items to a telling extent."""
    found = find_items(docs, read_table(spark, root, "benchmark"))
    return _only(docs, found.where(~is_contaminated()))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    return docs.select("doc_id", "lang", "source").join(coded, "doc_id").withColumn(
        "n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
