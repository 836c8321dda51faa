"""Suffix arrays and the removal of repeated bytes against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pantry.llm import suffix_dedup
from pantry.llm.suffix_dedup import remove_repeated_bytes, suffix_array
from tests.llm.texts import frame, invented_texts


def test_suffixes_are_in_order():
    rng = random.Random(3)
    for size in [0, 1, 2, 3, 5, 9, 30, 200] * 20:
        text = rng.choices(range(1, rng.choice([2, 3, 4, 50])), k=size) if rng.random() < 0.8 else [
            1 + k % 3 for k in range(size)]
        text.append(0)
        assert suffix_array(np.array(text)).tolist() == sorted(range(size + 1), key=lambda i: text[i:])


def odd_texts(seed: int) -> dict[int, str | None]:
    """Made-up texts that share pieces around the length that counts."""
    rng = random.Random(seed)
    texts = invented_texts(seed, 40)
    shared = "".join(rng.choices("abcdé ", k=400))
    for i in range(200, 280):
        at, size = rng.randrange(300), rng.randint(40, 100)
        texts[i] = "".join(rng.choices("xyzß", k=rng.randrange(60))) + shared[at:at + size] + "".join(
            rng.choices("uvw", k=rng.randrange(60)))
    texts[300], texts[301] = "z" * 3000, "z" * 49
    return texts


@pytest.mark.parametrize("seed, common", [(1, 100_000), (2, 100_000), (3, 0), (4, 1)])
def test_bytes_of_repeated_strings_go(spark, monkeypatch, seed, common):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 40_000 * seed)
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    texts = odd_texts(seed)
    first = {}
    raw = {i: (t or "").encode() for i, t in sorted(texts.items())}
    for i, text in raw.items():
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], i)
    seen = 0
    for row in remove_repeated_bytes(frame(spark, texts)).collect():
        text = raw[row.doc_id]
        gone = {k + j for k in range(len(text) - 49) if first[text[k:k + 50]] < row.doc_id for j in range(50)}
        spans = sum(k - 1 not in gone for k in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(gone), spans), row.doc_id
        assert bytes(row.kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        seen += bool(gone)
    assert seen > 50


def test_empty_table(spark):
    assert remove_repeated_bytes(frame(spark, {1: "x"}).where("false")).isEmpty()
