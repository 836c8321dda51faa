"""Byte-pair encoding and decoding with a published vocabulary.

Words are merged on contiguous arrays: the parts of a word and the merge ranks of adjacent
parts lie side by side; the smallest rank is found by a scan, the boundary there deleted and
only the neighbouring ranks refreshed.  That beats pointer structures for words of everyday
length; words above ``LONG_WORD`` symbols use a heap instead, so that one endless "word" cannot
take quadratic time.

Text is normalised and split as the vocabulary file prescribes.  White space never becomes
part of a token, so texts are cut there first and each distinct piece is encoded once.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from pantry.llm.words import utf8

LONG_WORD = 200
CACHED_PIECES = 500_000
CACHED_WORDS = 250_000
NO_MERGE = 1 << 62

#: Printable ASCII without the marks that special tokens are spelt with.
_PLAIN = re.compile(r"[!-;=?-{}~]+")
_PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


class _Known(dict):
    """Encodings met so far, as packed 32-bit ids; it starts afresh after ``limit`` of them."""

    def __init__(self, encode: Callable[[str | bytes], bytes], limit: int):
        super().__init__()
        self._encode, self._limit = encode, limit

    def __missing__(self, text: str | bytes) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        ids = self[text] = self._encode(text)
        return ids


class WordBpe:
    """Encoder and decoder for one vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, content: str):
        import json

        from tokenizers import Tokenizer

        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Rank and result of a merge in one number, found by the ids of both parts in another:
        # the smallest number in a word's array is the next merge.
        self.merges = {self.ids[left] << 32 | self.ids[right]: rank << 32 | self.ids[left + right]
                       for rank, (left, right) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        rules = Tokenizer.from_str(content)
        self._normalise = rules.normalizer.normalize_str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self._pieces = _Known(self._encode_piece, CACHED_PIECES)
        self._words = _Known(lambda word: array("i", self.merge(word)).tobytes(), CACHED_WORDS)

    def merge(self, word: str) -> list[int]:
        """The token ids of one word."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        parts = self._symbols(word)
        merge = self.merges.get
        adjacent = [merge(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while adjacent and (least := min(adjacent)) != NO_MERGE:
            i = adjacent.index(least)
            del parts[i], adjacent[i]
            parts[i] = made = least & 0xFFFFFFFF
            if i:
                adjacent[i - 1] = merge(parts[i - 1] << 32 | made, NO_MERGE)
            if i < len(adjacent):
                adjacent[i] = merge(made << 32 | parts[i + 1], NO_MERGE)
        return parts

    def _symbols(self, word: str) -> list[int]:
        return [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.suffix]]

    def _merge_long(self, word: str) -> list[int]:
        parts: list[int | None] = self._symbols(word)
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                left, right = parts[i], parts[after[i]]
                if (found := self.merges.get(left << 32 | right)) is not None:
                    heapq.heappush(heap, (found, i, left, right))

        for i in range(size - 1):
            offer(i)
        while heap:
            found, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= size or parts[j] != right:
                continue
            parts[i], parts[j] = found & 0xFFFFFFFF, None
            after[i] = after[j]
            if after[j] < size:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode("utf-8", "replace")
        word_ids = self._words.__getitem__
        if _PLAIN.fullmatch(text):  # splits as the file's rules do, without their cost
            return b"".join(map(word_ids, _PLAIN_WORDS.findall(text.lower())))
        parts = [text]
        for mark in self.special:
            if mark in text:
                parts = [y for x in parts for y in (
                    [x] if x in self.special else _around(x, mark))]
        found: list[bytes] = []
        for part in parts:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
            elif part:
                found += [word_ids(word) for word, _ in self._split(self._normalise(part))]
        return b"".join(found)

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of a UTF-8 text, special tokens recognised where they are spelt out."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, text.split())), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by one space, word-end marks kept (the file names no decoder)."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _around(text: str, mark: str) -> list[str]:
    """``text`` cut at every ``mark``, the marks kept."""
    parts = text.split(mark)
    return [parts[0], *chain.from_iterable((mark, p) for p in parts[1:])]


@lru_cache(2)
def _loaded(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return WordBpe(file.read())


def _over_texts(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [bpe.encode(t) for t in utf8(part.column(1))]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array([bpe.decode(x.tolist()) for x in ids], pa.string()),
                ], ["id", "token_ids", "decoded"])
    return run


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text decoded from them.

    Returns ``id_col``, ``token_ids`` array<int> and ``decoded`` string, one row per input
    row.  A NULL or empty text has no tokens and decodes to the empty string; other columns
    are ignored.  ``vocabulary`` is the path of the vocabulary file on the submitting
    machine; Spark hands the file to the executors.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()
    out = docs.select(docs[id_col].alias("id"), docs[text_col]).mapInArrow(
        _over_texts(os.path.basename(vocabulary)),
        f"id {id_type}, token_ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)
