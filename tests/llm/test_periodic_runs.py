"""Periodic runs against a plain search over every period."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from pantry.llm.periodic_runs import periodic_runs, summarise_runs
from tests.llm.texts import WORD, frame, invented_texts


def plain_runs(words: list[str], least: int = 24) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 3 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_texts(seed: int) -> dict[int, str | None]:
    """Made-up texts over few words, so that runs touch, overlap and nest."""
    rng = random.Random(seed)
    texts = invented_texts(seed, 30)
    for i in range(100, 160):
        words: list[str] = []
        while len(words) < rng.choice([20, 60, 200]):
            phrase = rng.choices("abc", k=rng.randint(1, 9))
            words += phrase * rng.randint(1, 9) + phrase[:rng.randint(0, len(phrase))]
        if i % 3 == 0:
            words = words[:40] * 4 + words[:7]
        texts[i] = rng.choice([" ", "\n"]).join(words)
    texts[160], texts[161] = "a " * 24, "a " * 23
    return texts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_run_is_found_once(spark, seed):
    texts = repetitive_texts(seed)
    found = periodic_runs(frame(spark, texts))
    tops = {r.doc_id: r for r in summarise_runs(found).collect()}
    seen = 0
    for row in found.collect():
        words = WORD.findall(texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs, row.doc_id
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert row.collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        shown = tops[row.doc_id]
        assert (shown.n_runs, shown.start, shown.length, shown.period) == (len(runs), *top)
        assert shown.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        seen += len(runs)
    assert seen > 50


def test_empty_table(spark):
    assert summarise_runs(periodic_runs(frame(spark, {1: "x"}).where("false"))).isEmpty()
