"""Benchmark decontamination with one Aho-Corasick automaton over the test items.

Items and documents are normalised the same way: A-Z lower-cased, words of letters, digits
and any character beyond ASCII.  Every window of ``window`` consecutive item words becomes a
pattern, and one scan of a document finds them all, however many items there are.  Hits are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.llm.words import utf8

WINDOW = 13
#: Characters of item text compiled into one automaton; a larger benchmark gets several.
AUTOMATON_CHARS = 8_000_000

_FOLD = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128
              else c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def compile_items(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """Patterns `` w1 ... wn `` with their word count and the ids of the items holding them."""
    patterns: dict[bytes, set[str]] = {}
    for item_id, text in items:
        words = normalised_words(text.encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            patterns.setdefault(b" ".join(words[i:i + window]), set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for phrase, ids in patterns.items():
        automaton.add_word(f" {phrase.decode()} ", (phrase.count(b" ") + 1, ids))
    automaton.make_automaton()
    return automaton


def hit_words(text: str, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]]:
    """Which words of a normalised text (one space around each) lie in an occurrence."""
    found = [(end, *value) for end, value in automaton.iter(text)] if len(automaton) else []
    if not found:
        return np.empty(0, bool), set()
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    last = np.searchsorted(spaces, [end for end, _, _ in found])
    change = np.zeros(len(spaces), np.int64)
    np.add.at(change, last - [n for _, n, _ in found], 1)
    np.add.at(change, last, -1)
    return np.cumsum(change)[:-1] > 0, set().union(*(ids for _, _, ids in found))


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans [start, end) of the original text for each run of hit words."""
    words = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
    return [{"start": words[a][0], "end": words[b - 1][1]} for a, b in edges.reshape(-1, 2)]


def _scan(shards: list[Broadcast], window: int
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: dict[int, ahocorasick.Automaton] = {}
        for batch in batches:
            texts = utf8(batch.column(1))
            counts, folded = [], []
            for text in texts:
                words = normalised_words(text)
                counts.append(len(words))
                folded.append(f" {b' '.join(words).decode()} ")
            hits: list[np.ndarray] = [np.empty(0, bool)] * len(texts)
            items: list[set[str]] = [set() for _ in texts]
            for k, shard in enumerate(shards):
                if k not in built:
                    built.clear()  # one automaton in memory at a time
                    built[k] = compile_items(shard.value, window)
                for i, text in enumerate(folded):
                    hit, ids = hit_words(text, built[k])
                    if ids:
                        hits[i] = hit | hits[i] if len(hits[i]) else hit
                        items[i] |= ids
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()),
                pa.array([int(h.sum()) for h in hits], pa.int64()),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                pa.array([original_spans(t.decode(), h) if len(h) else []
                          for t, h in zip(texts, hits)],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], ["id", "n_words", "n_hit", "items", "spans"])
    return run


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Occurrences of benchmark items in every document.

    ``benchmark`` has ``item_id`` and ``text``.  An item of fewer than ``window`` words is one
    pattern; an item without words, or with a NULL text, matches nothing; a NULL item id is
    reported as the empty string.  Returns one row per document: ``id_col``, ``n_words``,
    ``n_hit`` (words inside an occurrence), ``items`` (sorted distinct item ids as strings)
    and ``spans`` (character ranges of the original text).  A NULL or empty document has no
    words.

    The benchmark is read to the driver in shards of bounded size, each broadcast and
    compiled to one automaton; a benchmark of ordinary size makes a single shard.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.col("text")).where(F.length("text") > 0)
    sizes = [r[0] for r in items.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("text"))).select("sum(length(text))").collect()]
    n_shards = -(-sum(sizes) // AUTOMATON_CHARS)
    shards = [context.broadcast([tuple(r) for r in items.where(
        F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)) == k).collect()])
        for k in range(n_shards)]
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col]).mapInArrow(
        _scan(shards, window),
        f"id {id_type}, n_words long, n_hit long, items array<string>, "
        "spans array<struct<start: int, end: int>>").withColumnRenamed("id", id_col)


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words", percent: int = 5) -> Column:
    """At least ``percent`` of the words, and at least one, belong to benchmark items."""
    return (F.col(n_hit) > 0) & (100 * F.col(n_hit) >= percent * F.col(n_words))


__all__ = ["find_items", "is_contaminated"]
