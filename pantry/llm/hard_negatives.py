"""Hard negatives: for an anchor and one of its nearest relatives, the closest rows of other labels.

Anchors are clustered by direction.  By the angle to a cluster's centre, no row can score more with
a member than its length times the cosine of that angle less the cluster's spread.  So the rows are
sorted once for a cluster by this bound, and every member walks the same list until the bound shows
that no later row can enter its result.  The result is exact.

Anchors and rows meet in pairs of blocks of bounded size, and blocks only pass on their best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.blocks import add_best
from pantry.operators.topk import top_k

ANCHOR_BLOCK = 65_536
ROW_BLOCK = 8_192
#: Rows of a shared list that are scored between two looks at the bound.
STEP = 512
CLUSTERING_ROUNDS = 4
NOTHING = -(1 << 62)

Walk = Callable[[np.ndarray, np.ndarray, np.ndarray], None]


def cluster(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre of each cluster of unit vectors, and the cluster of every vector."""
    count = max(1, int(len(directions) ** 0.5) // 2)
    centres = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    for _ in range(CLUSTERING_ROUNDS):
        nearest = (directions @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres, (directions @ centres.T).argmax(1)


def _angles(directions: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centre, -1, 1))


def walk_shared_lists(anchors: np.ndarray, rows: np.ndarray,
                      needed: Callable[[np.ndarray], np.ndarray], visit: Walk) -> None:
    """Score rows for each anchor until none that is left can reach what the anchor needs.

    ``needed`` gives the lowest score that can still enter the results of some anchors;
    ``visit`` takes anchors, rows and their scores.
    """
    lengths, sizes = np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1)
    to, away = (v / np.maximum(n, 1e-12)[:, None] for v, n in ((anchors, lengths), (rows, sizes)))
    centres, nearest = cluster(to)
    for k, centre in enumerate(centres):
        members = np.flatnonzero(nearest == k)
        if not len(members):
            continue
        spread = _angles(to[members], centre).max()
        bound = sizes * np.cos(np.maximum(_angles(away, centre) - spread, 0))
        order = np.argsort(-bound)
        for at in range(0, len(order), STEP):
            # scores are whole numbers, so one more makes up for rounding of the bound
            members = members[lengths[members] * bound[order[at]] + 1 >= needed(members)]
            if not len(members):
                break
            part = order[at:at + STEP]
            visit(members, part, np.rint(anchors[members] @ rows[part].T).astype(np.int64))


def _vectors(anchors: pa.Table, rows: pa.Table) -> Iterator[np.ndarray]:
    """Both sides' vectors; shorter ones end in zeros."""
    columns = [t["vector"].combine_chunks() for t in (anchors, rows)]
    sizes = [c.value_lengths().to_numpy() for c in columns]
    width = max(1, *(s.max() for s in sizes))
    for column, size in zip(columns, sizes):
        full = np.zeros((len(column), width))
        full[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
        yield full


def _same_label(count: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of a block that carry the label of the anchor."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not (len(anchors) and len(rows)):
            return schema.empty_table()
        rows = rows.sort_by("id")
        n = len(rows)
        itself = pc.index_in(anchors["id"], rows["id"].combine_chunks()).fill_null(-1).to_numpy()
        label, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        best = np.full((len(anchors), count), NOTHING)

        def visit(members: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
            keys = scores * n + (n - 1 - part)
            i, j = np.nonzero((label[members][:, None] == labels[part]) & (keys > best[members, -1:])
                              & (itself[members][:, None] != part))
            if len(i):
                add_best(best, members[i], keys[i, j])

        walk_shared_lists(*_vectors(anchors, rows), lambda m: best[m, -1] // n, visit)
        i, j = np.nonzero(best > NOTHING)
        key = best[i, j]
        return pa.table([anchors["id"].take(pa.array(i)), rows["id"].take(pa.array(n - 1 - key % n)),
                         pa.array(key // n)], schema=schema)
    return run


def _other_label(count: int, band: tuple[int, int], schema: pa.Schema
                 ) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of a block with another label whose scores lie in the band of a positive."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not (len(anchors) and len(rows)):
            return schema.empty_table()
        rows = rows.sort_by("id")
        n = len(rows)
        label, labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
        positives = anchors["positives"].combine_chunks()
        sizes, flat = positives.value_lengths().to_numpy(), positives.flatten()
        held = np.arange(sizes.max()) < sizes[:, None]
        score = np.zeros(held.shape, np.int64)
        score[held] = flat.field("score").to_numpy()
        low, high = -(-band[0] * score // 100), band[1] * score // 100
        open_band = held & (low <= high)
        low, high = np.where(open_band, low, -NOTHING), np.where(open_band, high, NOTHING)
        best = np.full((held.size, count), NOTHING)
        top = high.max(1)

        def needed(members: np.ndarray) -> np.ndarray:
            return np.maximum(low, best[:, -1].reshape(held.shape) // n)[members].min(1)

        def visit(members: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
            i, j = np.nonzero((scores <= top[members][:, None]) & (scores >= needed(members)[:, None])
                              & (label[members][:, None] != labels[part]))
            found, who = scores[i, j], members[i]
            keys = found * n + (n - 1 - part[j])
            for p in range(held.shape[1]):
                owner = who * held.shape[1] + p
                fits = (found >= low[who, p]) & (found <= high[who, p]) & (keys > best[owner, -1])
                if fits.any():
                    add_best(best, owner[fits], keys[fits])

        walk_shared_lists(*_vectors(anchors, rows), needed, visit)
        i, j = np.nonzero(best > NOTHING)
        key, place = best[i, j], np.cumsum(held.ravel())[i] - 1
        return pa.table([anchors["id"].take(pa.array(i // held.shape[1])),
                         flat.field("id").take(pa.array(place)), flat.field("score").take(pa.array(place)),
                         rows["id"].take(pa.array(n - 1 - key % n)), pa.array(key // n)], schema=schema)
    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Mine negatives for every row that ``is_anchor`` marks, against all rows.

    Components are multiplied by ``scale`` and rounded down, so scores (inner products) are whole
    numbers and exact below 2**53.  An anchor's positives are its ``positives`` best other rows of
    the same label; the negatives of a positive are the ``negatives`` best rows of other labels that
    score between ``band`` per cent of the positive's score.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a NULL label or vector, or a component that is NULL or not
    finite, take no part; vectors that are shorter than others end in zeros.  Ids are whole numbers,
    unique and not NULL.
    """
    marked = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("raw"),
        F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = marked.where(F.col("label").isNotNull() & F.forall(
        "raw", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).select(
        "id", "label", "anchor",
        F.transform("raw", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    total, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, anchor_blocks = total // ROW_BLOCK + 1, asked // ANCHOR_BLOCK + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    anchors = rows.where("anchor").drop("anchor")
    pair = ["row_block", "anchor_block"]
    # new names for the columns keep both sides of the joins below apart
    blocked = rows.select("id", "label", "vector", block(blocks), each(anchor_blocks)).toDF(
        "id", "label", "vector", *pair).groupBy(*pair)

    def meet(asking: DataFrame, search: Callable, *options, columns: list[str]) -> DataFrame:
        found = search(*options, pa.schema([(c, pa.int64()) for c in columns]))
        return asking.withColumn("anchor_block", block(anchor_blocks)).withColumn(
            "row_block", each(blocks)).groupBy(*pair).cogroup(blocked).applyInArrow(
            found, ", ".join(f"{c} long" for c in columns))

    related = top_k(meet(anchors, _same_label, positives, columns=["anchor_id", "id", "score"]),
                    ["anchor_id"], [F.desc("score"), F.asc("id")], positives, positives)
    asking = anchors.join(related.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "id")
    found = meet(asking, _other_label, negatives, band, columns=[
        "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return top_k(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")],
                 negatives, negatives).select("anchor_id", "positive_id", "rank", "negative_id",
                                              "positive_score", "negative_score")
