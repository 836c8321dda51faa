"""Periodic runs: stretches of a text that repeat one phrase of words over and over.

A run with period q has every word equal to the one q places further on.  All runs of a text
follow from its suffixes.  Take the pairs of neighbours in the suffix array by decreasing length of
what they share, and unite their classes; each class keeps its places in order.  When two places
become neighbours in a class, at most as far apart as what they share, a phrase repeats from the
first place on with their distance as its period.  No place lies between them, so no shorter period
exists, and every run is found exactly once.

Few texts repeat themselves, so only stretches whose short phrases all recur close by are sorted.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.words import chunks, mix, utf8, window_hashes, word_hashes

#: A run has at least this many words, and holds its phrase at least ``REPEATS`` times.
LEAST_WORDS = 24
REPEATS = 3

RUN = "struct<start: long, length: long, period: long>"


def candidate_stretches(words: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS
                        ) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of ``words`` that can hold a run.

    In a run every phrase of ``least // REPEATS`` words recurs one period before or after, and the
    period is at most a third of the run.  ``text`` tells the words of different texts apart.
    """
    size = least // REPEATS
    grams = window_hashes(words, size)
    count = len(grams)
    far = len(words) + 1
    near = np.full(count, far)
    key = grams ^ mix(text[:count].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    gaps, before, after = np.diff(order)[same], order[:-1][same], order[1:][same]
    near[after] = gaps
    near[before] = np.minimum(near[before], gaps)
    near[text[:count] != text[size - 1:]] = far
    active = near < far
    while True:
        edges = np.flatnonzero(np.diff(active, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        length = ends - starts + size - 1
        limit = np.where(length >= least, length // REPEATS, 0)
        at = np.flatnonzero(active)
        fits = near[at] <= np.repeat(limit, ends - starts)
        if fits.all():
            return starts, ends + size - 1
        active[at[~fits]] = False


def suffix_neighbours(symbols: np.ndarray, ends: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes in sorted order, and how many symbols each pair shares.

    ``ends`` says for each place where its stretch ends.  Stretches must share no symbols.
    """
    n = len(symbols)
    place = np.arange(n)
    ranks = [np.unique(symbols, return_inverse=True)[1]]
    width = 1
    while ranks[-1].max(initial=-1) + 1 < n:
        onward = place + width
        follows = np.where(onward < ends, ranks[-1][np.minimum(onward, n - 1)] + 1, 0)
        ranks.append(np.unique(ranks[-1] * (n + 1) + follows, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(one), np.int64)
    for level in reversed(range(len(ranks))):
        known = np.append(ranks[level], -1)
        equal = known[one + shared] == known[other + shared]
        shared[equal] += 1 << level
    return one, other, shared


def new_neighbours(one: np.ndarray, other: np.ndarray, shared: np.ndarray, least: int
                   ) -> list[tuple[int, int, int]]:
    """Unite classes of places by decreasing ``shared``, as far down as ``least``.

    Returns the pairs of places that become neighbours in a class and repeat their phrase
    ``REPEATS`` times, with what they share.
    """
    wanted = np.flatnonzero(shared >= least)
    wanted = wanted[np.argsort(-shared[wanted], kind="stable")]
    classes: dict[int, list[int]] = {}
    found = []
    for i, j, both in zip(one[wanted].tolist(), other[wanted].tolist(), shared[wanted].tolist()):
        large, small = classes.get(i) or [i], classes.get(j) or [j]
        if len(large) < len(small):
            large, small = small, large
        apart = both // (REPEATS - 1)
        last = -1
        for k, place in enumerate(small):
            at = bisect(large, place)
            if at and large[at - 1] != last and place - large[at - 1] <= apart:
                found.append((large[at - 1], place, both))
            if at < len(large) and large[at] - place <= apart and (
                    k + 1 == len(small) or small[k + 1] > large[at]):
                found.append((place, large[at], both))
            large.insert(at, place)
            classes[place] = large
            last = place
        if len(large) == len(small) + 1:
            classes[i] = classes[j] = large
    return found


def find_runs(words: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and period of every run, one row each, by start and then period.

    ``words`` are hashes of the words of several texts in a row; ``text`` numbers the texts.
    """
    starts, ends = candidate_stretches(words, text, least)
    sizes = ends - starts
    if not len(sizes):
        return np.empty((0, 3), np.int64)
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.cumsum(sizes) - sizes
    at = np.arange(len(stretch)) + (starts - offsets)[stretch]
    symbols = words[at] ^ mix(stretch.astype(np.uint64) + np.uint64(1))
    pairs = new_neighbours(*suffix_neighbours(symbols, (offsets + sizes)[stretch]),
                           -(-least * (REPEATS - 1) // REPEATS))
    if not pairs:
        return np.empty((0, 3), np.int64)
    first, second, shared = np.array(pairs, np.int64).T
    first, second = at[first], at[second]
    begins = (first == 0) | (text[first - 1] != text[first]) | (words[first - 1] != words[second - 1])
    runs = np.stack([first, second - first + shared, second - first], 1)[begins]
    runs = runs[runs[:, 1] >= least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(text: bytes, runs: np.ndarray) -> tuple[int, bytes]:
    words = text.split()
    if not len(runs):
        return len(words), b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    return len(words), b" ".join([words[k] for k in np.flatnonzero(keep)])


def _runs_of_batches(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(utf8(batch.column(1))):
                hashes = list(word_hashes(part))
                sizes = np.array([len(h) for h in hashes])
                text, first = np.repeat(np.arange(len(part)), sizes), np.cumsum(sizes) - sizes
                runs = find_runs(np.concatenate(hashes), text, least)
                limits = np.searchsorted(runs[:, 0], np.append(first, sizes.sum()))
                rows = []
                for k, words in enumerate(part):
                    own = runs[limits[k]:limits[k + 1]] - [first[k], 0, 0]
                    rows.append((*_collapse(words, own), own))
                counts, kept, found = zip(*rows)
                offsets = np.cumsum([0, *map(len, found)])
                columns = [pa.array(c) for c in np.concatenate(found).T]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                         columns, ["start", "length", "period"])),
                     pa.array([k.decode() for k in kept], pa.string())],
                    ["id", "n_words", "runs", "collapsed_text"])
                done += len(part)
    return run


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find every periodic run of each text, and the text with each run cut to its first phrase.

    A run is a longest stretch of at least ``least_words`` words that repeats a phrase three times
    or more; its period is the smallest one.  Returns ``id_col``, ``n_words``, ``runs`` (start word
    from 0, length and period in words, by start and then period) and ``collapsed_text``: the words
    that no run holds after its first period, joined by one space.  A NULL text has no words.
    Texts are handled on their own, so nothing is shuffled and repeated ids do no harm.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        _runs_of_batches(least_words),
        f"id {id_type}, n_words long, runs array<{RUN}>, collapsed_text string"
    ).withColumnRenamed("id", id_col)


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text: its number of runs, the one that repeats most, and digests of the rest.

    The run with the greatest length in periods is shown (ties: first start, then period), NULL
    where a text has none.  ``exponent_milli`` is that length in thousandths, rounded down.
    ``runs_sha256`` covers every run as a line ``start,length,period``.
    """
    ranked = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
        r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("_top", ranked).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("_top.start").alias("start"),
        F.col("_top.length").alias("length"), F.col("_top.period").alias("period"),
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed_text", "UTF-8"), 256).alias("collapsed_sha256"))
