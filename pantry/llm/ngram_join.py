"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

The n-gram hashes of a document are XORed into the cells of a sketch.  One n-gram changes one
cell, so the number of differing cells never exceeds the symmetric difference of two sets.  For
a similarity of 0.8 that difference is at most a quarter of either set; with more cells than
that, two similar documents agree in some of their fullest cells, and only documents that share
such a cell are compared (the pigeonhole principle).  Sketches are sized per band of set sizes.

Large groups of near copies are not compared pair by pair.  Each document is first verified
against the best-connected documents it shares cells with, which joins most groups; only
documents still in different components are then compared, after a bound from a second, short
parity sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantry.llm.components import connected_components, stored
from pantry.llm.words import mix, span_hashes, utf8, window_hashes, word_hashes

WIDTH = 5
#: Least similarity in percent. The cell counts below are derived for this value.
PERCENT = 80
#: Ratio between the set sizes at the ends of a band.
BAND = 4
#: Words of 64 bits in the short sketch.
SKETCH = 8
STAR_ROUNDS = 2


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text is one n-gram, an empty one has none."""
    if 0 < len(words) < width:
        return span_hashes(words, np.array([0]), np.array([len(words)]))
    return np.unique(window_hashes(words, width))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit identity of the whole set."""
    both = np.array([len(shingles), np.bitwise_xor.reduce(shingles), shingles.sum()], np.uint64)
    return int(mix(mix(both) * np.array([1, 3, 5], np.uint64)).sum().astype(np.int64))


def cell_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the fullest cells, as many as can differ from a similar set and one more."""
    size, keys = len(shingles), []
    band = int(np.log(size) / np.log(BAND) + 1e-9)
    for level in (band, band - 1) if band and 4 * size <= 5 * BAND ** band else (band,):
        cells = int(1.4 * BAND ** level) + 2
        cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(cell, prepend=np.uint64(cells)))
        held = np.diff(starts, append=size)
        fullest = np.argsort(-held, kind="stable")[:size // 4 + 1]
        xored = np.bitwise_xor.reduceat(shingles, starts)[fullest]
        keys.append(mix(xored + cell[starts][fullest] * np.uint64(0x9E3779B97F4A7C15)
                        + np.uint64(level)))
        if len(fullest) <= size // 4:  # empty cells are needed to reach the number
            spare = np.setdiff1d(np.arange(cells, dtype=np.uint64), cell)
            keys.append(mix(spare[:size // 4 + 1 - len(fullest)] * np.uint64(0xC2B2AE3D27D4EB4F)
                            + np.uint64(level)))
    return np.concatenate(keys).astype(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """``64 * SKETCH`` bits, each the parity of the n-grams that fall on it."""
    bits = np.bincount((shingles % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    return map(shingle_set, word_hashes(texts, lower=True))


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        ids, keys = [], []
        for shingles in _sets(utf8(batch.column(0))):
            if len(shingles) and (known := set_id(shingles)) not in seen:
                seen.add(known)
                ids.append(known)
                keys.append(cell_keys(shingles))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)),
                 pa.array(np.repeat(np.array(ids, np.int64), list(map(len, keys))))],
                ["key", "set_id"])


def _emit_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_id(s) if len(s) else None) for s in _sets(utf8(batch.column(1)))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
             pa.array([i for _, i in sets], pa.int64())], ["id", "n_shingles", "set_id"])


def _emit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = list(_sets(utf8(part.column(1))))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "shingles", "sketch"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of set ids whose sets are similar."""
    both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a"
                      ).join(sets.select(F.col("set_id").alias("b"),
                                         F.col("shingles").alias("of_b")), "b")
    common = both.select("a", "b", (F.size("of_a") + F.size("of_b")).alias("total"),
                         F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    return common.where(100 * F.col("common") >= PERCENT * (F.col("total") - F.col("common"))
                        ).select("a", "b")


def _labelled(shared: DataFrame, links: DataFrame | None) -> DataFrame:
    if links is None:
        return shared.withColumn("component", F.col("set_id"))
    found = connected_components(links)
    return shared.join(found, shared["set_id"] == found["vertex"], "left").select(
        "key", "set_id", F.coalesce("component", "set_id").alias("component"))


def _star(shared: DataFrame) -> DataFrame:
    """One pair per set: itself and the best-connected set of another component it meets."""
    by_key = Window.partitionBy("key")
    weight = shared.withColumn("n", F.count("*").over(by_key)).groupBy("set_id").agg(
        F.sum("n").alias("weight"))
    weighed = shared.join(weight, "set_id")
    centre = weighed.groupBy("key").agg(
        F.max(F.struct("weight", "set_id", "component")).alias("centre"))
    met = weighed.join(centre, "key").where(
        (F.col("component") != F.col("centre.component"))
    ).groupBy("set_id", F.col("centre.set_id").alias("b")).agg(F.count("*").alias("n"))
    return met.groupBy(F.col("set_id").alias("a")).agg(F.max_by("b", F.struct("n", "b")).alias("b"))


def _apart(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share a cell, lie in different components and may still be similar."""
    sized = shared.join(sets.select("set_id", F.size("shingles").alias("size"), *[
        F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH)]), "set_id")
    a, b = sized.alias("x"), sized.alias("y")

    def column(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    differing = reduce(Column.__add__, (F.bit_count(
        column("x", f"s{i}").bitwiseXOR(column("y", f"s{i}"))) for i in range(SKETCH)))
    return a.join(b, (column("x", "key") == column("y", "key"))
                  & (column("x", "set_id") < column("y", "set_id"))
                  & (column("x", "component") != column("y", "component"))
                  & (100 * F.least(column("x", "size"), column("y", "size"))
                     >= PERCENT * F.greatest(column("x", "size"), column("y", "size")))
                  & ((100 + PERCENT) * differing
                     <= (100 - PERCENT) * (column("x", "size") + column("y", "size")))
                  ).select(column("x", "set_id").alias("a"), column("y", "set_id").alias("b")
                           ).distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by word 5-gram similarity of 0.8 or more.

    Returns ``id_col``, ``n_shingles`` (size of the document's set) and ``component_id``, the
    smallest id reachable over links.  A text of fewer than five words is one n-gram; a NULL
    text, or one without words, is linked with nothing.  Ids must be unique and not NULL.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    ids = stored(texts.mapInArrow(_emit_ids, f"id {id_type}, n_shingles long, set_id long"), "ids")
    keys = texts.select("text").mapInArrow(_emit_keys, "key long, set_id long")
    by_key = Window.partitionBy("key")
    shared = stored(keys.withColumn("low", F.min("set_id").over(by_key)).withColumn(
        "high", F.max("set_id").over(by_key)).where("low != high").select("key", "set_id"
                                                                          ).distinct(), "cells")
    smallest = ids.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    wanted = smallest.join(shared.select("set_id").distinct(), "set_id")
    sets = stored(texts.join(wanted, "id").select("set_id", "text").mapInArrow(
        _emit_sets, "set_id long, shingles array<long>, sketch array<long>"), "sets")

    links = None
    for candidates in [_star] * STAR_ROUNDS + [lambda cells: _apart(cells, sets)]:
        cells = stored(_labelled(shared, links), "cells")
        found = _verified(candidates(cells), sets)
        links = stored(found if links is None else links.union(found), "links")
    groups = connected_components(links)

    grouped = smallest.join(groups, smallest["set_id"] == groups["vertex"], "left").select(
        "set_id", "id", F.coalesce("component", "set_id").alias("component"))
    first = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(first, "component").select("set_id", "component_id")
    return ids.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
