"""Best items for many sparse vectors at once, without a row for every pair.

Requests and items meet in pairs of blocks of bounded size.  A task scores its items against all
requests of its block and passes on only the best of them, so what is shuffled follows the number
of requests and items, not the number of pairs.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.topk import top_k

REQUEST_BLOCK = 32_768
ITEM_BLOCK = 131_072
#: Smaller tables are split further, down to ``LEAST_ITEMS`` a block, until there are so many tasks.
TASKS, LEAST_ITEMS = 24, 8_192
#: Requests, and items, that are scored in one step within a task, and pairs whose exact score is found at once.
REQUEST_STEP, ITEM_STEP, PAIR_STEP = 1_024, 256, 65_536
#: Longest results, over all requests of a step.
HELD = 4_000_000
#: Scores are rounded to this part of one.
UNIT = 1_000_000
NOTHING = -(1 << 62)


def add_best(best: np.ndarray, owner: np.ndarray, key: np.ndarray) -> None:
    """Merge keys into the descending lists of their owners, the rows of ``best``."""
    touched, width = np.unique(owner), best.shape[1]
    owners = np.concatenate([np.repeat(touched, width), owner])
    keys = np.concatenate([best[touched].ravel(), key])
    order = np.lexsort((-keys, owners))
    first = np.searchsorted(owners[order], touched)
    best[touched] = keys[order][first[:, None] + np.arange(width)]


def _entries(table: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, term and weight over the norm of every entry of the vectors."""
    vectors = table["vector"].combine_chunks()
    row = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    flat, norm = vectors.flatten(), table["norm"].to_numpy()[row]
    weight = np.divide(flat.field("weight").to_numpy(), norm, out=np.zeros(len(row)), where=norm > 0)
    return row, flat.field("term"), weight


def _products(item: np.ndarray, who: np.ndarray, ends: np.ndarray, at: np.ndarray, by: np.ndarray,
              wanted: np.ndarray) -> np.ndarray:
    """The exact inner product of each pair of an item and a request."""
    out = np.empty(len(item))
    for low in range(0, len(item), PAIR_STEP):
        some, asker = item[low:low + PAIR_STEP], who[low:low + PAIR_STEP]
        sizes = ends[some + 1] - ends[some]
        pair = np.repeat(np.arange(len(some)), sizes)
        entry = np.arange(len(pair)) + np.repeat(ends[some] - np.cumsum(sizes) + sizes, sizes)
        out[low:low + PAIR_STEP] = np.bincount(pair, by[entry] * wanted[at[entry], asker[pair]], len(some))
    return out


def _search(depth: int, keep: str, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(requests: pa.Table, items: pa.Table) -> pa.Table:
        if not (len(requests) and len(items)):
            return schema.empty_table()
        items = items.take(pc.sort_indices(items["code"], null_placement="at_start"))
        n = len(items)
        asker, asked, ask_weight = _entries(requests)
        terms = asked.unique()
        asked = pc.index_in(asked, terms).to_numpy()
        row, term, weight = _entries(items)
        term = pc.index_in(term, terms).fill_null(-1).to_numpy()
        codes, names = items["code"].to_numpy(), requests["request"].to_numpy()
        code = items["code"].combine_chunks().dictionary_encode()
        itself = pc.index_in(requests["request"], code.dictionary).fill_null(-1).to_numpy()
        code = code.indices.fill_null(-2).to_numpy()
        step, found = max(1, min(REQUEST_STEP, HELD // depth)), []
        for start in range(0, len(requests), step):
            size = min(step, len(requests) - start)
            mine = (asker >= start) & (asker < start + size)
            used = np.unique(asked[mine])
            place = np.full(len(terms) + 1, -1)  # the last one stands for terms nobody asks for
            place[used] = np.arange(len(used))
            wanted = np.bincount(place[asked[mine]] * size + asker[mine] - start, ask_weight[mine],
                                 len(used) * size).reshape(len(used), size)
            at = place[term]
            shared = at >= 0
            at, by = at[shared], weight[shared]
            ends = np.searchsorted(row[shared], np.arange(n + 1))
            # Short floats rule out nearly all pairs; ``slack`` is the most by which they can be wrong.
            short_wanted, short_by = wanted.astype(np.float32), by.astype(np.float32)
            longest = np.sqrt(np.bincount(row[shared], by * by, 1).max())
            slack = 2.0 ** -23 * (np.diff(ends).max() + 4) * longest * np.sqrt((wanted * wanted).sum(0)) + 1e-12
            best, waiting = np.full((size, depth), NOTHING), []
            low, many = 0, 16  # few at first, as all of them are among the best so far
            while low < n:
                scores = np.zeros((min(many, n - low), size), np.float32)
                for i in range(len(scores)):
                    a, b = ends[low + i], ends[low + i + 1]
                    if a < b:
                        np.dot(short_by[a:b], short_wanted.take(at[a:b], 0), out=scores[i])
                # items come in order of code, so a later one must score more than the last one held
                able = scores >= ((best[:, -1] // n + 0.5) / UNIT - slack).astype(np.float32)
                item, who = np.divmod(np.flatnonzero(able if keep == "all" else able & (scores != 0)), size)
                item += low
                other = code[item] != itself[who + start]
                item, who = item[other], who[other]
                exact = _products(item, who, ends, at, by, wanted)
                score = np.floor(exact * UNIT + 0.5).astype(np.int64)
                keys = score * n + (n - 1 - item)
                fits = keys > best[who, -1]
                if keep == "nonzero":
                    fits &= score != 0
                waiting.append((who[fits], keys[fits]))
                low, many = low + len(scores), min(2 * many, ITEM_STEP)
                if low >= n or sum(len(w) for w, _ in waiting) > best.size // 4:
                    add_best(best, *(np.concatenate(x) for x in zip(*waiting)))
                    waiting = []
            who, rank = np.nonzero(best > NOTHING)
            key = best[who, rank]
            found.append(pa.table([pa.array(names[who + start], pa.string()),
                                   pa.array(codes[n - 1 - key % n], pa.string()),
                                   pa.array(key // n / UNIT)], schema=schema))
        return pa.concat_tables(found)
    return run


def best_matches(requests: DataFrame, items: DataFrame, depth: int, keep: str = "nonzero"
                 ) -> DataFrame:
    """The ``depth`` items with the greatest inner product for each request, then by code.

    ``requests`` (request, norm, vector) and ``items`` (code, norm, vector) hold vectors as arrays of
    structs (term, weight), which are divided by the norm (all 0 where that is).  Both are read more than once, so they should be stored tables.  Scores are
    rounded to 6 decimals.  ``keep`` is "nonzero" for scores that are not 0 after rounding, "shared"
    for those that were not 0 before it, or "all".  A request never finds the item of its own name.
    Names and codes may repeat: the best score of a pair counts.

    Returns ``request``, ``code``, ``score`` and ``rank``.
    """
    def size(df: DataFrame, name: str) -> tuple[int, int]:
        rows, most = df.groupBy(name).count().agg(F.sum("count"), F.max("count")).first()
        return rows or 0, most or 1

    (asked, same_name), (total, same_code) = size(requests, "request"), size(items, "code")
    request_blocks = asked // REQUEST_BLOCK + 1
    item_blocks = max(total // ITEM_BLOCK, min(TASKS // request_blocks, total // LEAST_ITEMS)) + 1
    blocks = {"request_block": request_blocks, "item_block": item_blocks}

    def block(df: DataFrame, name: str, own: str, other: str) -> DataFrame:
        def each(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        # new names for the columns keep both sides apart where they stem from one table
        placed = df.select(name, "norm", "vector", F.pmod(F.xxhash64(name), F.lit(blocks[own])).cast("int"),
                           each(blocks[other]))
        # four partitions for each pair of blocks, so that few pairs share a task
        return placed.toDF(name, "norm", "vector", own, other).repartition(4 * request_blocks * item_blocks, *pair)

    pair = ["request_block", "item_block"]
    schema = pa.schema([("request", pa.string()), ("code", pa.string()), ("score", pa.float64())])
    found = block(requests, "request", *pair).groupBy(*pair).cogroup(
        block(items, "code", *reversed(pair)).groupBy(*pair)).applyInArrow(
        _search(max(depth, 1) * same_code, keep, schema), "request string, code string, score double")
    if same_name > 1 or same_code > 1:
        found = found.groupBy("request", "code").agg(F.max("score").alias("score"))
    return top_k(found, ["request"], [F.col("score").desc(), F.col("code")], depth, depth)
