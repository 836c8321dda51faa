"""Hard negatives against scores of every pair of rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from pantry.llm import hard_negatives as module
from pantry.llm.hard_negatives import hard_negatives


def plain(rows, every=5, positives=5, negatives=3):
    """Every pair scored, in plain Python."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items())
        for score, p, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found |= {(a, p, k + 1, s[1], -score, -s[0]) for k, s in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("seed, row_block, anchor_block", [(1, 8192, 65536), (2, 37, 11), (3, 100, 1000)])
def test_equals_scores_of_all_pairs(spark, monkeypatch, seed, row_block, anchor_block):
    monkeypatch.setattr(module, "ROW_BLOCK", row_block)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", anchor_block)
    monkeypatch.setattr(module, "STEP", 16)
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(400):
        centre = rng.choice(centres)
        rows.append((i, [c + rng.gauss(0, 0.4) for c in centre], rng.randrange(3)))
    for i in range(0, 60, 3):  # copies tie, also with an anchor itself
        rows[i] = (i, rows[100][1], i % 2)
    rows[5], rows[6] = (5, None, 1), (6, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1)
    rows[7], rows[8] = (7, [math.nan] * 6, 1), (8, [math.inf] + [0.0] * 5, 2)
    rows[10], rows[15], rows[20] = (10, rows[10][1], None), (15, [0.0] * 6, 1), (20, [], 1)
    table = spark.createDataFrame([(*r, "x") for r in rows],
                                  "vec_id long, embedding array<double>, label int, id string")
    found = hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) > 100 and {tuple(r) for r in found} == plain(rows) and len(found) == len(plain(rows))


def test_lists_end_before_all_rows_are_scored():
    import numpy as np
    rng = np.random.default_rng(5)
    rows = np.rint(np.repeat(np.eye(8) * 200, 1000, 0) + rng.normal(0, 5, (8000, 8)))
    anchors, best, scored = rows[::100], np.full(80, -1e9), []

    def visit(members, part, scores):
        scored.append(scores.size)
        best[members] = np.maximum(best[members], scores.max(1))

    module.walk_shared_lists(anchors, rows, lambda m: best[m], visit)
    assert (best == (anchors @ rows.T).max(1)).all()
    assert sum(scored) < 0.5 * len(anchors) * len(rows)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.col("vec_id") % 50 == 0).isEmpty()
