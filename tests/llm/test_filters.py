"""Encoding, decontamination, quality rules and toxicity against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from pantry.llm.bpe import LONG_WORD, WordBpe, encode_and_decode
from pantry.llm.decontamination import find_items
from pantry.llm.quality_rules import apply_rules
from pantry.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import WORD, frame, invented_texts, lower


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary)
    texts = invented_texts() | {900: "<|startoftext|>Hi<|endoftext|> <|endof", 901: "é ΑΣ İ a\x00b\x1cc",
                                902: "ab" * 3 * LONG_WORD, 903: "They'LL 12345 ½ ¿qué?"}
    rows = encode_and_decode(frame(spark, texts), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False)
        assert row.token_ids == expected.ids
        assert row.decoded == library.decode(expected.ids, skip_special_tokens=False)


def test_both_merge_procedures_agree(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choices("aeinrst", k=rng.randint(1, 40)))
        assert bpe.merge(word) == bpe._merge_long(word)


def test_items_are_found_and_mapped_to_the_original(spark):
    item = "Which river, of the 12 named here, flows past the OLD stone bridge at dawn?"
    texts = invented_texts() | {500: f"Intro -- {item.upper()}!! end", 501: "short item", 502: "A shorter one"}
    items = spark.createDataFrame([(1, item), (2, "Short, item"), (3, ""), (4, None), (None, "x1 x1 x1")],
                                  "item_id int, text string")
    found = {r.doc_id: r for r in find_items(frame(spark, texts), items).collect()}
    assert len(found) == len(texts)
    assert found[500]["items"] == ["1"] and found[500].n_hit == 15
    start, end = found[500].spans[0]
    assert texts[500][start:end] == item.upper().rstrip("?")
    assert found[501]["items"] == ["2"] and found[502].n_hit == 0
    assert found[0].n_words == found[1].n_words == 0
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[20]))
    assert found[20].n_words == len(words)


def test_words_are_counted_without_a_benchmark(spark):
    items = spark.createDataFrame([(1, ""), (2, None)], "item_id int, text string")
    for benchmark in (items, items.where("false")):
        found = find_items(frame(spark, {1: "one, two three", 2: None}), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit) for r in found} == {1: (3, 0), 2: (0, 0)}


def test_quality_measures_equal_a_plain_count(spark):
    texts = invented_texts()
    docs = frame(spark, texts).withColumnRenamed("key", "n_words")
    for row in apply_rules(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                   for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.base_failed and row.kept)


def test_toxicity_is_learnt_and_odd_rows_get_a_score(spark):
    # The insults are made up for the test.
    rng = random.Random(5)
    plain = [w for t in invented_texts(n=30).values() for w in (t or "").split()]
    rows = [(i, " ".join(rng.choices(plain, k=40) + ["vile grumblewort"] * (i % 3 == 0)), int(i % 3 == 0))
            for i in range(600)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(data.where("doc_id < 400"))
    scores = dict(score_toxicity(data.where("doc_id >= 400"), model).collect())
    assert sum((s >= 0.3) == (i % 3 == 0) for i, s in scores.items()) >= 0.95 * len(scores)
    odd = score_toxicity(frame(spark, {1: None, 2: ""}), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    untrained = fit_toxicity(data.where("false"))
    assert score_toxicity(data, untrained).where("score < 0 or score > 1").isEmpty()
