"""Removal of byte strings that an earlier document already holds, by suffix arrays.

Sorting all suffixes of a corpus in one place is out of the question, so equal strings are first
brought together.  Every window of bytes is filed under its least-hashed phrase, which equal windows
share; consecutive windows with one phrase form a stretch.  Stretches whose phrase occurs in one
document only are dropped, and the rest meet in buckets by phrase.

A bucket lays its stretches end to end, eight bytes to a symbol with the phrases on symbol borders,
and sorts the suffixes of that text by grouping.  Groups of suffixes are processed in descending
order: each suffix lengthens the one at its previous smaller place, which thereby moves up to a
new group.  In the end a group holds the suffixes with one Lyndon prefix, and a single pass from the
smallest suffix on fills in the order within the groups.  Windows are equal if their suffixes share
enough symbols and the few bytes before and after agree.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.words import chunks, mix, utf8

WINDOW = 50
PHRASE = 20
#: Bytes of text in a block, and that one bucket of phrases stands for.
BLOCK_BYTES = 8_000_000
#: Bytes hashed at once: few enough for the working arrays to stay in a core's cache.
HASHED_BYTES = 1 << 16
#: A phrase held by more blocks is compared window by window, spread over all buckets.
COMMON = 100_000
SYMBOL = 8

_ORDER = np.uint64(0xFFFFFF << 40)
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F)]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Places of ``symbols`` by the order of what follows them; the last must be the only smallest."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    sizes = np.diff(starts, append=n)
    group = np.empty(n, np.int64)
    group[order] = np.repeat(starts, sizes)
    group = group.tolist()
    order = order.tolist()
    # a group is named after its first slot in the result; it ends at ``end[name]``
    end = dict(zip(starts.tolist(), (starts + sizes).tolist()))
    first = {stop: name for name, stop in end.items()}
    members = {name: order[name:stop] for name, stop in end.items()}
    smaller, hop = [-1] * n, [-1] * n
    stop = n
    while stop:
        name = first[stop]
        pointed: dict[int, int] = {}
        for i in members.pop(name):
            if group[i] != name:
                continue
            j = i - 1
            while j >= 0 and group[j] >= name:
                j = hop[j]
            if i and i - 1 != j:
                hop[i - 1] = j
            smaller[i] = hop[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):
            moved = moves[times, old]
            last = end[old]
            new = last - len(moved)
            if new > old:
                end[old], end[new] = new, last
                first[new], first[last] = old, new
                moved.sort()
                members[new] = moved
                for j in moved:
                    group[j] = new
        stop = name
    result, free, placed = [-1] * n, list(range(n)), bytearray(n)
    result[0], placed[n - 1] = n - 1, 1
    for k in range(n):
        j = result[k] - 1
        while j >= 0 and not placed[j]:
            name = group[j]
            result[free[name]] = j
            free[name] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(result)


def stretches(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, phrase hash and phrase offset of every stretch."""
    joined = b"".join(texts)
    count = len(joined) - window + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    n = len(joined) - PHRASE + 1
    parts = [np.ndarray((n,), "<u8", joined, at, (1,)) for at in (0, 8, PHRASE - 8)]
    hashes = sum(part * factor for part, factor in zip(parts, _FACTORS))
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[0]
    least, width = (hashes & _ORDER) | np.arange(n, dtype=np.uint64), 1
    while width < window - PHRASE + 1:
        step = min(width, window - PHRASE + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    phrase = (least & ~_ORDER).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = text[:count] == text[window - 1:]
    starts = np.flatnonzero((np.diff(phrase, prepend=-1) != 0) | np.diff(inside, prepend=False))
    ends = np.append(starts[1:], count)
    kept = inside[starts]
    starts, ends = starts[kept], ends[kept]
    owner, at = text[starts], phrase[starts]
    return owner, starts - (np.cumsum(sizes) - sizes)[owner], ends - starts, hashes[at], at - starts


def _all_stretches(texts: list[bytes], window: int) -> list[np.ndarray]:
    found, done = [stretches([], window)], 0
    for part in chunks(texts, HASHED_BYTES):
        owner, *rest = stretches(part, window)
        found.append((owner + done, *rest))
        done += len(part)
    return [np.concatenate(c) for c in zip(*found)]


def earliest_ids(held: list[bytes], phrases: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """For every window of every string in ``held``, the smallest id of a string with that window.

    ``phrases`` says where the common phrase begins in each string.
    """
    sizes = np.array([len(h) for h in held])
    before = -phrases % SYMBOL
    after = -(before + sizes) % SYMBOL
    text = b"".join([bytes(b) + h + bytes(a) for b, h, a in zip(before.tolist(), held, after.tolist())])
    words = np.frombuffer(text, "<u8")
    symbols = np.append(np.unique(words, return_inverse=True)[1] + 1, 0)
    order = suffix_array(symbols)
    counts = sizes - window + 1
    begin = np.cumsum(before + sizes + after) - sizes - after
    owner = np.repeat(np.arange(len(held)), counts)
    start = begin[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    head = -start % SYMBOL
    whole, tail = np.divmod(window - head, SYMBOL)
    place = (start + head) // SYMBOL
    alike = np.ones(len(order) - 1, bool)
    padded = np.append(symbols, np.zeros(window // SYMBOL, np.int64))
    shared = np.zeros(len(owner), np.int64)
    for depth in range(window // SYMBOL + 1):
        if (now := whole == depth).any():
            classes = np.empty(len(order), np.int64)
            classes[order] = np.cumsum(np.append(True, ~alike))
            shared[now] = classes[place[now]]
        alike &= padded[order[:-1] + depth] == padded[order[1:] + depth]
    raw = np.frombuffer(text + bytes(SYMBOL), "<u8")
    ahead = np.where(head > 0, raw[place - (head > 0)] >> (8 * (SYMBOL - np.maximum(head, 1))).astype(np.uint64), 0)
    behind = raw[place + whole] & ((np.uint64(1) << (8 * tail).astype(np.uint64)) - np.uint64(1))
    key = mix(mix((shared * SYMBOL + head).astype(np.uint64)) ^ ahead.astype(np.uint64)) ^ mix(behind)
    by_key = np.lexsort((ids[owner], key))
    new = np.diff(key[by_key], prepend=~key[by_key[:1]]) != 0
    result = np.empty(len(owner), ids.dtype)
    result[by_key] = ids[owner][by_key][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return result


def _bucket(phrase: np.ndarray, buckets: int) -> np.ndarray:
    return ((phrase >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32)


def _among(codes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which codes are in ``ordered``, at a cost that hardly depends on its size."""
    if not len(ordered):
        return np.zeros(len(codes), bool)
    return ordered[np.minimum(np.searchsorted(ordered, codes), len(ordered) - 1)] == codes


def _phrases(buckets: int, window: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The phrases of a block by bucket, and those that two of its documents hold."""
    def run(key: tuple, block: pa.Table) -> pa.Table:
        owner, _, _, phrase, _ = _all_stretches(utf8(block["text"].combine_chunks()), window)
        order = np.lexsort((owner, phrase))
        phrase, owner = phrase[order], owner[order]
        new = np.diff(phrase, prepend=~phrase[:1]) != 0
        codes = phrase[new]
        twice = np.zeros(len(codes), bool)
        twice[np.cumsum(new)[1:][~new[1:] & (owner[1:] != owner[:-1])] - 1] = True
        # half of the hash does: a chance match only brings a stretch that later turns out single
        bucket, codes = _bucket(codes, buckets), codes.astype(np.uint32)
        used = np.unique(bucket)
        return pa.table([pa.array([key[0].as_py()] * len(used), pa.int32()), pa.array(used, pa.int32()),
                         pa.array([codes[bucket == b].tobytes() for b in used], pa.binary()),
                         pa.array([codes[(bucket == b) & twice].tobytes() for b in used], pa.binary())],
                        names=["block", "bucket", "phrases", "twice"])
    return run


def _recurring(common: int) -> Callable[[pa.Table], pa.Table]:
    """For each block, which of its phrases another document holds, and which are common."""
    def run(bucket: pa.Table) -> pa.Table:
        codes, blocks = np.unique(_codes(bucket["phrases"]), return_counts=True)
        found = np.union1d(codes[blocks > 1], _codes(bucket["twice"])), codes[blocks > common]
        own = [np.frombuffer(p, np.uint32) for p in bucket["phrases"].to_pylist()]
        return pa.table([bucket["block"], *[
            pa.array([p[_among(p, some)].tobytes() for p in own], pa.binary()) for some in found]],
            names=["block", "wanted", "common"])
    return run


STRETCH = "bucket int, block int, id long, start long, windows long, phrase long, held binary"


def _recurring_stretches(buckets: int, window: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The stretches of a block that may repeat, each text once with the smallest id.

    Further copies within the block come without their text: all of their windows repeat.
    """
    def run(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        texts, ids = utf8(block["text"].combine_chunks()), block["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        texts, ids = [texts[k] for k in order], ids[order]
        found = _all_stretches(texts, window)
        recurs = np.isin(found[3].astype(np.uint32), _codes(asked["wanted"]))
        owner, start, windows, phrase, offset = (c[recurs] for c in found)
        common = np.isin(phrase.astype(np.uint32), _codes(asked["common"]))
        if common.any():  # one stretch for every window, filed under its own text
            times = np.where(common, windows, 1)
            row = np.repeat(np.arange(len(owner)), times)
            step = np.where(common[row], np.arange(len(row)) - (np.cumsum(times) - times)[row], 0)
            owner, start, offset, phrase = owner[row], start[row] + step, offset[row] - step, phrase[row]
            windows = np.where(common, 1, windows)[row]
            common = common[row]
        bucket = _bucket(phrase, buckets)
        seen: dict[bytes, int] = {}
        held: list[bytes | None] = []
        for k, (o, s, e) in enumerate(zip(owner.tolist(), start.tolist(), (start + windows + window - 1).tolist())):
            text = texts[o][s:e]
            first = seen.setdefault(text, o)
            held.append(text if first == o else None)
            if common[k]:
                bucket[k] = crc32(text) % buckets
        # copies that follow one another in a text travel as one
        copy = np.array([h is None for h in held], bool)
        goes_on = copy[1:] & copy[:-1] & (owner[1:] == owner[:-1]) & (start[1:] == (start + windows)[:-1])
        rows = np.flatnonzero(np.append(np.ones(min(1, len(owner)), bool), ~goes_on))
        windows = np.add.reduceat(windows, rows) if len(rows) else windows
        bucket, owner, start, offset, held = bucket[rows], owner[rows], start[rows], offset[rows], [held[k] for k in rows]
        return pa.table([pa.array(bucket, pa.int32()), pa.array(np.full(len(owner), key[0].as_py()), pa.int32()),
                         pa.array(ids[owner], pa.int64()), *map(pa.array, (start, windows, offset)),
                         pa.array(held, pa.binary())],
                        names=["bucket", "block", "id", "start", "windows", "phrase", "held"])
    return run


def _repeats(window: int) -> Callable[[pa.Table], pa.Table]:
    """Byte ranges of the stretches of a bucket that a smaller id holds too."""
    def run(bucket: pa.Table) -> pa.Table:
        known = bucket["held"].is_valid().to_numpy()
        settled = bucket.filter(pa.array(~known))
        rows = bucket.filter(pa.array(known))
        ids, start, windows, phrase = (rows[c].to_numpy() for c in ("id", "start", "windows", "phrase"))
        number: dict[bytes, int] = {}
        text = np.array([number.setdefault(h, len(number)) for h in rows["held"].to_pylist()], np.int64)
        held = list(number)
        one = np.unique(text, return_index=True)[1]
        lowest = np.full(len(held), np.iinfo(np.int64).max)
        np.minimum.at(lowest, text, ids)
        phrases = [h[p:p + PHRASE] for h, p in zip(held, phrase[one].tolist())]
        times: dict[bytes, int] = {}
        for p in phrases:
            times[p] = times.get(p, 0) + 1
        mixed = np.array([times[p] > 1 for p in phrases], bool)
        counts = windows[one]
        first = np.repeat(lowest, counts)
        if mixed.any():
            some = np.flatnonzero(mixed)
            first[np.repeat(mixed, counts)] = earliest_ids(
                [held[k] for k in some], phrase[one][some], lowest[some], window)
        row = np.repeat(np.arange(len(rows)), windows)
        step = np.arange(len(row)) - (np.cumsum(windows) - windows)[row]
        gone = first[(np.cumsum(counts) - counts)[text[row]] + step] < ids[row]
        begins = gone & (np.append(True, ~gone[:-1]) | (step == 0))
        closes = gone & (np.append(~gone[1:], True) | (step == windows[row] - 1))
        begins, closes = np.flatnonzero(begins), np.flatnonzero(closes)
        found = row[begins]
        repeated = [rows["block"].to_numpy()[found], ids[found], start[found] + step[begins],
                    start[found] + step[closes] + window]
        whole = [settled[c].to_numpy() for c in ("block", "id", "start", "windows")]
        whole[3] = whole[2] + whole[3] + window - 1
        return pa.table([pa.array(np.concatenate(c)) for c in zip(repeated, whole)],
                        schema=pa.schema([("block", pa.int32()), *[(c, pa.int64()) for c in ("id", "start", "end")]]))
    return run


def _cut(block: pa.Table, ranges: pa.Table) -> pa.Table:
    order = np.argsort(ranges["id"].to_numpy(), kind="stable")
    owner, start, end = (ranges[c].to_numpy()[order] for c in ("id", "start", "end"))
    ids = block["id"].to_numpy()
    lows, highs = np.searchsorted(owner, ids), np.searchsorted(owner, ids, "right")
    rows = []
    for text, low, high in zip(utf8(block["text"].combine_chunks()), lows.tolist(), highs.tolist()):
        if low == high:
            rows.append((len(text), 0, 0, text))
            continue
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, start[low:high], 1)
        np.add.at(change, end[low:high], -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
        rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    sizes, removed, spans, kept = zip(*rows) if rows else ((),) * 4
    return pa.table([block["id"], *[pa.array(c, pa.int64()) for c in (sizes, removed, spans)],
                     pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Drop every byte inside a string of ``window`` bytes that also begins in a smaller id's text.

    Texts count as UTF-8 and strings are judged on the input, not on what is left.  Returns
    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed stretches) and ``kept``, the
    remaining bytes, which may begin or end within a character.  A NULL text is empty.  Ids are whole
    numbers, unique and not NULL; ``window`` is 28 at least.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")

    def blocks():
        """The texts by block; the same shuffle serves every use."""
        return texts.select(block, "id", "text").toDF("block", "id", "text").groupBy("block")

    phrases = blocks().applyInArrow(_phrases(buckets, window),
                                    "block int, bucket int, phrases binary, twice binary")
    recurring = phrases.groupBy("bucket").applyInArrow(
        _recurring(COMMON), "block int, wanted binary, common binary")
    found = blocks().cogroup(recurring.groupBy("block")).applyInArrow(
        _recurring_stretches(buckets, window), STRETCH)
    ranges = found.groupBy("bucket").applyInArrow(
        _repeats(window), "block int, id long, start long, end long")
    return blocks().cogroup(ranges.groupBy("block")).applyInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("id", id_col)
