"""Removal of word passages that an earlier document already holds.

A passage is ``WINDOW`` consecutive words.  Shuffling every window of a corpus would cost many
times its size, so each window is filed under its least-hashed phrase of ``PHRASE`` words: equal
windows choose equal phrases, and neighbouring windows mostly share one.  A run of windows with
one phrase is a stretch.  Stretches whose whole text was seen before are settled at once; only
where a phrase recurs in different surroundings are single windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.components import stored
from pantry.llm.words import span_hashes, utf8, window_hashes, word_hashes

WINDOW = 50
PHRASE = 10


def stretches(words: np.ndarray, window: int = WINDOW
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrase hash, text hash, first window and end (exclusive) of every stretch of a text."""
    count = len(words) - window + 1
    if count <= 0:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    phrases = window_hashes(words, PHRASE)
    around = np.lib.stride_tricks.sliding_window_view(phrases, window - PHRASE + 1)
    least = np.concatenate([around[i:i + 65536].argmin(1) for i in range(0, count, 65536)]
                           ) + np.arange(count)
    starts = np.flatnonzero(np.diff(least, prepend=-1))
    ends = np.append(starts[1:], count)
    return phrases[least[starts]], span_hashes(words, starts, ends + window - 1), starts, ends


def _emit_stretches(window: int
                    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [stretches(w, window) for w in word_hashes(utf8(part.column(1)))]
                owners = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                phrase, text, start, end = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owners)), pa.array(phrase.astype(np.int64)),
                     pa.array(text.astype(np.int64)), pa.array(start.astype(np.int32)),
                     pa.array(end.astype(np.int32))], ["id", "phrase", "text_hash", "start", "end"])
    return run


def _emit_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owners, hashes, places = [], [], []
                ranges = part.column(2).to_pylist()
                for i, words in enumerate(word_hashes(utf8(part.column(1)))):
                    place = np.concatenate([np.arange(r["start"], r["end"]) for r in ranges[i]])
                    hashes.append(window_hashes(words, window)[place])
                    owners.append(np.full(len(place), i))
                    places.append(place)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(owners))),
                     pa.array(np.concatenate(hashes).astype(np.int64)),
                     pa.array(np.concatenate(places).astype(np.int32))], ["id", "window", "start"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sizes, removed, kept = [], [], []
            for text, ranges in zip(utf8(part.column(1)), part.column(2).to_pylist()):
                words = text.split()
                keep = np.ones(len(words), bool)
                for r in ranges or ():
                    keep[r["start"]:r["end"]] = False
                sizes.append(len(words))
                removed.append(int(len(words) - keep.sum()))
                kept.append(b" ".join(w for w, k in zip(words, keep.tolist()) if k)
                            if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array([k.decode() for k in kept], pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Drop every word inside a window that also begins in a document with a smaller id.

    Windows are judged on the input, not on what is left of it.  Returns ``id_col``,
    ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by one space.  A
    NULL text has no words.  Ids must be unique and not NULL.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    found = stored(texts.mapInArrow(
        _emit_stretches(window),
        f"id {id_type}, phrase long, text_hash long, start int, end int"), "stretches")

    # each grouped table is stored before it is joined, so that the join reads it as it lies and
    # adaptive execution can split a phrase that a large part of the corpus holds
    owners = stored(found.groupBy("phrase", "text_hash").agg(
        F.min("id").alias("owner"), F.max("id").alias("last")), "passages")
    phrases = stored(owners.groupBy("phrase").agg(
        F.min("owner").alias("first"), F.max("last").alias("last"), F.count("*").alias("texts")
    ).where("first < last").select("phrase", "texts"), "phrases")
    recurring = stored(owners.drop("last").join(phrases, "phrase"), "recurring")
    known = stored(found.join(recurring, ["phrase", "text_hash"]), "known")
    whole = known.where("id > owner").select(
        "id", "start", (F.col("end") + window - 1).alias("end"))

    unsettled = known.where("id = owner and texts > 1").groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges"))
    windows = stored(texts.join(unsettled, "id").select("id", "text", "ranges").mapInArrow(
        _emit_windows(window), f"id {id_type}, window long, start int"), "windows")
    firsts = stored(windows.groupBy("window").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    ).where("first < last").select("window", "first"), "firsts")
    single = windows.join(firsts, "window").where("id > first").select(
        "id", "start", (F.col("start") + window).alias("end"))

    ranges = whole.union(single).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges"))
    return texts.join(ranges, "id", "left").select("id", "text", "ranges").mapInArrow(
        _cut, f"id {id_type}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", id_col)
