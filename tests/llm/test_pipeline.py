"""Stages of the corpus pipeline on odd rows."""

from __future__ import annotations

from corpus_pipeline import drop_repeated_lines


def test_documents_without_text_pass_line_dedup(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "one line", 8), (4, "one line", 8)],
                                 "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r.text for r in drop_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: None, 2: "", 3: "one line"}
