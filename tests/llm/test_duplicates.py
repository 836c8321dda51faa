"""Near copies, repeated passages and repeated lines against plain Python versions."""

from __future__ import annotations

import random

import pytest

from pantry.llm.line_dedup import dedup_lines
from pantry.llm.ngram_join import similar_groups
from pantry.llm.substring_dedup import remove_repeats
from tests.llm.texts import WORD, frame, invented_texts, lower


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_hold_every_link(spark, seed):
    texts = invented_texts(seed)
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_words_of_repeated_windows_go(spark):
    texts = invented_texts()
    first = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    for row in remove_repeats(frame(spark, texts)).collect():
        words = WORD.findall(texts[row.doc_id] or "")
        gone = {k + j for k in range(len(words) - 49)
                if first[tuple(words[k:k + 50])] < row.doc_id for j in range(50)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_and_nearly_repeated_lines_go(spark):
    line = "A line that is long enough to be compared by edits"
    texts = {1: f"{line}\nshort\n\nown text of the first", 2: f"{line.replace('long', 'lon')}\nshort",
             3: f"{line.replace('edits', 'edots')}\n \nshor", 4: line.replace("long", "wide"), 5: None, 6: ""}
    found = {r.doc_id: r for r in dedup_lines(frame(spark, texts)).collect()}
    assert {i: r.text for i, r in found.items()} == {
        1: texts[1], 2: "", 3: " \nshor", 4: texts[4], 5: None, 6: ""}
    assert found[2].n_removed_lines == 2 and found[3].lang == "en"


def test_longer_lines_may_differ_in_more_words(spark):
    rng = random.Random(11)
    lines, gone = [], {}
    for size in (11, 12, 13, 40, 62, 63, 64, 65, 100, 254, 256, 258, 400):
        for edits in range(5):
            words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(size)]
            copy = list(words)
            for place in sorted(rng.sample(range(0, size, 2), edits), reverse=True):
                copy[place:place + 1] = rng.choice([["replaced"], [copy[place], "added"], []])
            allowed = sum(max(len(copy), size) >= least for least in (12, 64, 256))
            gone[len(lines) + 1] = int(edits <= allowed)
            lines += [" ".join(words), " ".join(copy)]
    found = {r.doc_id: r.n_removed_lines for r in dedup_lines(frame(spark, dict(enumerate(lines)))).collect()}
    assert found == {i: gone.get(i, 0) for i in range(len(lines))}


def test_near_copies_equal_a_comparison_of_all_lines(spark):
    """Made-up lines in groups, so that chains of copies end at lines that are no copies of the first."""
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(4)
    lines = []
    for _ in range(12):
        words = ["".join(rng.choices("abcde", k=rng.randint(2, 6))) for _ in range(rng.choice([6, 12, 20]))]
        for _ in range(rng.randint(2, 9)):
            lines.append(" ".join(words))
            words[rng.randrange(len(words))] = "".join(rng.choices("abcde", k=rng.randint(2, 6)))
    rng.shuffle(lines)
    gone = {i: int(any(a == b or (min(len(a), len(b)) >= 20 and distance(a, b) <= 1) or distance(
        a.split(), b.split()) <= (max(a.count(" "), b.count(" ")) >= 11) for a in lines[:i])) for i, b in enumerate(lines)}
    docs = frame(spark, dict(enumerate(lines))).selectExpr("*", "1 AS _id", "2 AS _gone", "3 AS _kept", "4 AS line_ids")
    assert {r.doc_id: r.n_removed_lines for r in dedup_lines(docs).collect()} == gone and 0 < sum(gone.values()) < len(gone)


def test_near_copies_of_very_long_lines_go(spark):
    apples, letters = "ten apples " * 3_100, "t" * 65_535 + "x" * 20
    texts = {0: apples, 1: apples.replace("ten", "tin", 1), 2: letters, 3: "t" + letters}
    found = {r.doc_id: r.n_removed_lines for r in dedup_lines(frame(spark, texts)).collect()}
    assert found == {i: i % 2 for i in texts}


@pytest.mark.parametrize("operator", [similar_groups, remove_repeats, dedup_lines])
def test_empty_table(spark, operator):
    assert operator(frame(spark, {1: "x"}).where("false")).isEmpty()
