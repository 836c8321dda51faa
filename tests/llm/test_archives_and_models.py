"""WARC round trips, pseudonyms and the language model."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pantry.llm.language_model import chance, parent_chance, score_texts, seat, unseen_chance
from pantry.llm.pseudonyms import luhn_sum, permute, pseudonymise
from pantry.llm.warc import encode_record, read_warc, records_in_range, write_warc
from pantry.session import work_path
from tests.llm.texts import WORD, frame, invented_texts, lower


def test_pages_survive_the_archive(spark):
    pages = {1: "<p>same</p>", 2: "other é", 3: "<p>same</p>", 4: None, 5: "", 6: "x" * 300_000, 7: "<p>same</p>"}
    table = spark.createDataFrame([(i, None if i == 2 else f"http://example.com/ä b\n{i}", h)
                                   for i, h in pages.items()], "page_id long, url string, html string")
    path = work_path(spark, "warc-test", unique=True)
    write_warc(table, path)
    for split in (100, 8 << 20):
        rows = {int(r.page_id): r for r in read_warc(spark, path, split).collect()}
        assert len(rows) == len(pages)
        for i, html in pages.items():
            payload = (html or "").encode()
            last = max(j for j, h in pages.items() if (h or "") == (html or ""))
            assert rows[i].payload_bytes == len(payload)
            assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert (rows[i].record_type, rows[i].refers_to) == (
                ("response", None) if i == last else ("revisit", str(last)))
            assert rows[i].payload == (payload if i == last else None)


def test_every_record_belongs_to_one_range():
    data = b"".join(encode_record(str(i), "u", b"\x1f\x8b\x08 text" * i, None, "2025-01-01T00:00:00Z")
                    for i in range(40))
    for step in (1, 7, 333, len(data)):
        with pa.BufferReader(data) as file:
            found = [r for a in range(0, len(data), step)
                     for r in records_in_range(file, len(data), a, min(a + step, len(data)))]
        assert len(found) == 40


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for the test.
    text = ("card 4111111111111111, bad 4111111111111112, call +1 (212) 555-0100 or jo.doe@example.com "
            "from 10.20.30.40 on 2001-02-28, not 2001-02-30 or 1.2.3; again 4111111111111111.")
    rows = pseudonymise(frame(spark, {1: text, 2: "so 4111111111111111", 3: None, 4: "", 5: "plain"}), "k").collect()
    changed = {r.doc_id: r for r in rows}
    card = changed[2].text.split()[1]
    assert re.fullmatch(r"4\d{15}", card) and card != "4111111111111111"
    assert changed[1].text.count(card) == 2 and "4111111111111112" in changed[1].text
    assert re.fullmatch(r"card \d{16}, bad \d{16}, call \+1 \(\d{3}\) \d{3}-\d{4} or [a-p]{6}@example.com from "
                        r"[\d.]+ on \d{4}-\d\d-\d\d, not 2001-02-30 or 1.2.3; again \d{16}\.", changed[1].text)
    assert "555-0100" not in changed[1].text and "2001-02-28" not in changed[1].text
    assert [changed[i].text for i in (3, 4, 5)] == [None, "", "plain"]
    assert spark.range(1).select(luhn_sum(F.lit(card)) % 10).first()[0] == 0


def test_pseudonyms_cover_common_spellings(spark):
    # All values are made up for the test.
    private = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111.1111.1111.1111", "3782 822463 10005",
               "212-555-0100", "(212) 555-0100", "212.555.0100", "+1 212 555 0100", "+12125550100",
               "+44 20 7946 0958", "+33 1 23 45 67 89", "020 7946 0958", "28.02.2001", "02/28/2001",
               "28/02/2001", "2001/02/28", "8-2-2001"]
    around = ["see {} now", "tel.{}", "id-{}.", "x_{},"]
    texts = {100 * i + k: a.format(v) for i, v in enumerate(private) for k, a in enumerate(around)}
    rows = {r.doc_id: r for r in pseudonymise(frame(spark, texts), "k").collect()}
    for i, value in enumerate(private):
        new = {rows[100 * i + k].pseudonyms[0] for k in range(len(around))}
        assert len(new) == 1 and value not in new, value
        for k, a in enumerate(around):
            assert rows[100 * i + k].text == a.format(*new)
        shape = [re.sub(r"\d+" if value == "8-2-2001" else r"\d", "0", x) for x in (value, *new)]
        assert shape[0] == shape[1]
    digits = {re.sub(r"\D", "", rows[100 * i].pseudonyms[0])[-10:] for i in range(4, 9)}
    assert len(digits) == 1


def test_numbers_beside_a_card_do_not_hide_it(spark):
    # All values are made up for the test.
    card, other = "4111 1111 1111 1111", "5500-0000-0000-0004"
    texts = {1: f"{card} 12/27", 2: f"order 5521 {card} 123", 3: f"{card} {other}", 4: f"{card} 2027",
             5: "4111111111111111,5500000000000004", 6: "pi 3.14159265358979 4111 1111 1111 1112",
             7: f"2001-02-28 {card}"}
    rows = {r.doc_id: r for r in pseudonymise(frame(spark, texts), "k").collect()}
    for i in (1, 2, 3, 4, 7):
        assert card not in rows[i].text and other not in rows[i].text
        assert len(rows[i].text) == len(texts[i])
    assert rows[1].text.endswith(" 12/27") and "2001-02-28" not in rows[7].text
    assert len(rows[3].pseudonyms) == len(rows[5].pseudonyms) == 2
    assert rows[6].text == texts[6]


def test_feistel_network_is_a_permutation(spark):
    pairs = spark.range(77).select(permute(F.floor(F.col("id") / 11), F.col("id") % 11, (7, 11), "k").alias("p"))
    assert pairs.distinct().count() == 77
    assert pairs.where("p.left >= 7 or p.right >= 11").isEmpty()


def test_model_scores_texts_it_never_saw_better_than_add_one(spark):
    texts = invented_texts(n=200)
    docs = frame(spark, texts).withColumn("learnt", F.col("doc_id") % 5 != 0)
    counts = Counter(w for i, t in texts.items() if i % 5 for w in [*WORD.findall(lower(t or "")), None])
    total, held = sum(counts.values()), [0.0, 0.0]
    for r in score_texts(docs, "learnt").collect():
        words = [*WORD.findall(lower(texts[r.doc_id] or "")), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        if r.doc_id % 5 == 0 and r.doc_id != 200:
            held[0] += r.base_score
            held[1] += r.score
    assert held[1] > held[0]


def test_probabilities_of_a_context_sum_to_one():
    random = np.random.default_rng(1)
    counts = random.geometric(0.3, (500, 5)) - 1
    counts = counts[counts.sum(1) > 0]
    tables = seat(counts, np.full(counts.shape, 0.4), 0.6, random)
    parent = parent_chance(tables.sum(1), tables.sum(), 0.5)
    unseen = unseen_chance(tables.sum(), len(counts), 0.5)
    totals = counts.sum(0), tables.sum(0)
    chances = chance(counts, tables, *totals, parent[:, None], 0.6).sum(0) + chance(0, 0, *totals, unseen, 0.6)
    assert np.allclose(chances, 1)


def test_words_in_their_usual_order_score_higher(spark):
    chain = [f"w{i}" for i in range(50)]
    texts = {i: " ".join(chain[i % 40:i % 40 + 10]) for i in range(80)}
    texts |= {100: " ".join(chain[5:20]), 101: " ".join(chain[19:4:-1])}
    docs = frame(spark, texts).withColumn("learnt", F.col("doc_id") < 100)
    found = {r.doc_id: r for r in score_texts(docs, "learnt").collect()}
    assert math.isclose(found[100].base_score, found[101].base_score)
    assert found[100].score > found[101].score + 5


def test_scores_do_not_depend_on_the_blocks(spark, monkeypatch):
    docs = frame(spark, invented_texts(n=200)).withColumn("learnt", F.col("doc_id") % 5 != 0)
    whole = {r.doc_id: r for r in score_texts(docs, "learnt").collect()}
    monkeypatch.setattr("pantry.llm.language_model.BLOCK_CHARS", 3_000)
    parts = {r.doc_id: r for r in score_texts(docs, "learnt").collect()}
    assert parts.keys() == whole.keys()
    for i, r in parts.items():
        assert r[1:4] == whole[i][1:4] and math.isclose(r.base_score, whole[i].base_score, rel_tol=1e-9)
        assert abs(r.score - whole[i].score) < 0.1 * r.n_tokens  # seatings are drawn anew
    assert math.isclose(sum(r.score for r in parts.values()), sum(r.score for r in whole.values()), rel_tol=0.01)
