"""Vectorised word splitting and hashing shared by the corpus operators.

A word is a run of characters other than space and the control characters tab to carriage
return.  Texts are hashed a chunk at a time over their UTF-8 bytes, so no Python object is
made per word and the working arrays stay small whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
WORD_BASE = 0xD1342543DE82EF95 | 1

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below at least ``size``."""
    known = _powers.get(base)
    if known is None or len(known[0]) < size:
        size = max(size, CHUNK_BYTES + 1)
        tables = []
        for step in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        known = (tables[0], tables[1])
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each window of ``width`` consecutive word hashes (none if too few)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(WORD_BASE, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[width:] - sums[:n]) * inverse[:n])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span [start, end) of the word hashes."""
    power, inverse = _power_tables(WORD_BASE, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _chunk_hashes(texts: list[bytes]) -> list[np.ndarray]:
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(BASE, len(joined) + 1)
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * power[:len(joined)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, limits[:-1]))


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``limit`` bytes (a longer text stands alone)."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def word_hashes(texts: list[bytes], lower: bool = False) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order; ``lower`` folds A-Z only."""
    for chunk in chunks(texts):
        yield from _chunk_hashes([t.lower() for t in chunk] if lower else chunk)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column in UTF-8; NULL counts as the empty text."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()
