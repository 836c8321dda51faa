"""A hierarchical Pitman-Yor bigram model, sampled and applied block by block.

Each word is a Chinese restaurant whose customers are the words that follow it, and all of them
share one parent restaurant: a table opened after a word sends one customer there.  A new table
of the parent is a word never seen before, so unseen words get the mass that the training text
shows they deserve.

Neither the model nor the vocabulary ever lies on one machine.  Documents are dealt to blocks of
bounded size.  A block sends its distinct pairs of words to be merged with those of other blocks,
and gets back what it can't know by itself.  A pair seen once always has one table, so only pairs
seen more often are seated and sent back; of the others a block needs word only where it holds
them in texts that were not learnt from.

Several chains of seatings are sampled side by side, and their probabilities are averaged.  Pairs
are seated independently given the restaurants' totals, which are refreshed between rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.components import discard, stored
from pantry.llm.words import mix, utf8, word_hashes

BLOCK_CHARS = 16_000_000
#: Rounds that refresh the totals, and the chains of seatings that are averaged.
ROUNDS, CHAINS = 2, 3
STRENGTH = 1.0
#: The context under which single words are counted.
ALONE = np.uint64(0)
PAIR = ["id", "context", "word", "n", "blocks"]
#: The token that closes a text, and what the first word of a text follows.
END = np.uint64(1)


def tokens(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a text and the context of each: the word before it."""
    return np.append(words, END), np.append(END, words)


def pair_ids(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context) + word


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in order, where one of each stands, and the place of every id among them."""
    order = np.argsort(ids)
    new = np.append(True, ids[order[1:]] != ids[order[:-1]])
    place = np.empty(len(ids), np.int64)
    place[order] = np.cumsum(new) - 1
    first = order[new]
    return ids[first], first, place


class Block:
    """The distinct words and pairs of a block of texts, and how often its training texts have them."""

    def __init__(self, block: pa.Table):
        held = [tokens(w) for w in word_hashes(utf8(block["text"].combine_chunks()), lower=True)]
        self.sizes = np.array([len(word) for word, _ in held])
        word, context = (np.concatenate(x) for x in zip(*held))
        learnt = np.repeat(block["learnt"].to_numpy().astype(np.float64), self.sizes)
        self.words, _, self.word_at = distinct(word)
        self.word_n = np.bincount(self.word_at, learnt, len(self.words)).astype(np.int64)
        self.pairs, first, self.pair_at = distinct(pair_ids(context, word))
        self.pair_n = np.bincount(self.pair_at, learnt, len(self.pairs)).astype(np.int64)
        self.pair_word = self.word_at[first]
        starts = np.cumsum(self.sizes) - self.sizes
        context_at = np.append(0, self.word_at[:-1])
        context_at[starts] = np.searchsorted(self.words, END)
        self.pair_context = context_at[first]


def _count_pairs(n_blocks: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """The counts of a block, packed into one row for each of the parts in which pairs are merged."""
    def run(key: tuple, block: pa.Table) -> pa.Table:
        own = Block(block)
        context = np.concatenate([np.full(len(own.words), ALONE), own.words[own.pair_context]])
        word = np.concatenate([own.words, own.words[own.pair_word]])
        n = np.concatenate([own.word_n, own.pair_n]).astype(np.int32)
        part = pair_ids(context, word) % np.uint64(n_blocks)
        # Equal contexts stand together, as they then take little room.
        order = np.argsort((part << np.uint64(40)) | (context >> np.uint64(24)))
        part = part[order].astype(np.int32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        parts = part[starts]
        packed = [[x.tobytes() for x in np.split(column[order], starts[1:])] for column in (context, word, n)]
        return pa.table([pa.array(parts), pa.array(np.full(len(parts), key[0].as_py(), np.int32)),
                         *[pa.array(x, pa.binary()) for x in packed]],
                        names=["part", "block", "context", "word", "n"])
    return run


def _merge_pairs(blocks: pa.Table) -> pa.Table:
    """Add up the counts of one part, and list the blocks that have to be told about each pair.

    Rows without a word say how many distinct words follow ``context``, and those without a context
    how many distinct words ``word`` follows.
    """
    context, word, n = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in blocks[name]])
                        for name, kind in (("context", np.uint64), ("word", np.uint64), ("n", np.int32)))
    block = np.repeat(blocks["block"].to_numpy(), [len(x.as_buffer()) // 4 for x in blocks["n"]])
    ids = pair_ids(context, word)
    order = np.argsort(ids)
    ids, context, word, n, block = (x[order] for x in (ids, context, word, n, block))
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    total = np.add.reduceat(n.astype(np.int64), first)
    spread = np.repeat(total, np.diff(np.append(first, len(ids))))
    told = (spread > 1) | ((spread == 1) & (n == 0))
    n_told = np.add.reduceat(told.astype(np.int64), first)
    ids, context, word = ids[first], context[first], word[first]
    paired = (context != ALONE) & (total > 0)
    (after, n_after), (before, n_before) = (np.unique(x[paired], return_counts=True) for x in (context, word))
    kept = (n_told > 0) | ((context == ALONE) & (total > 0))

    def column(own: np.ndarray | None, *more: np.ndarray | None) -> pa.Array:
        sizes = (int(kept.sum()), len(after), len(before))
        return pa.concat_arrays([pa.nulls(size, pa.int64()) if x is None else pa.array(x.view(np.int64))
                                 for x, size in zip((own, *more), sizes)])

    ends = np.append(0, np.cumsum(n_told[kept])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(block[told]))
    return pa.table([column(ids[kept], None, None), column(context[kept], after, None),
                     column(word[kept], None, before), column(total[kept], n_after, n_before),
                     pa.concat_arrays([lists, pa.nulls(len(after) + len(before), lists.type)])],
                    names=["id", "context", "word", "n", "blocks"])


def seat(counts: np.ndarray, new_table: np.ndarray, discount: float,
         random: np.random.Generator) -> np.ndarray:
    """Tables taken by ``counts`` customers of one dish, the first of whom opens one.

    ``new_table`` is the weight of opening another.  Customers are seated in doubling groups;
    within a group the chance of a new table is held still.
    """
    tables = np.minimum(counts, 1).astype(np.float64)
    seated = 1
    while np.any(counts > seated):
        group = np.clip(counts - seated, 0, seated)
        open_one = new_table / (new_table + np.maximum(seated - discount * tables, 1e-9))
        tables += random.binomial(group, np.clip(open_one, 0, 1))
        seated *= 2
    return tables


def parent_chance(word_tables, tables, discount):
    """Probability of a word in the parent restaurant, for numbers or arrays."""
    return (word_tables - discount) / (STRENGTH + tables)


def unseen_chance(tables, words: int, discount: float):
    """Probability that the parent restaurant gives to all words never seen."""
    return (STRENGTH + discount * words) / (STRENGTH + tables)


def chance(n, tables, customers, context_tables, parent, discount):
    """Probability of a word after a context, for numbers or arrays.

    ``n`` and ``tables`` belong to the pair, ``customers`` and ``context_tables`` to the context.
    """
    return (n - discount * tables + (STRENGTH + discount * context_tables) * parent) / (
        STRENGTH + customers)


def _chains(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """The columns ``name0``, ``name1`` ... side by side."""
    return np.stack([batch[f"{name}{k}"].to_numpy(zero_copy_only=False) for k in range(CHAINS)], 1)


def _seat_pairs(discount: float, parent_discount: float, tables: np.ndarray
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            random = np.random.default_rng(abs(batch["id"][0].as_py()) if batch.num_rows else 0)
            weight = (STRENGTH + discount * _chains(batch, "after")) * parent_chance(
                _chains(batch, "before"), tables, parent_discount)
            counts = np.repeat(batch["n"].to_numpy()[:, None], CHAINS, 1)
            more = (seat(counts, weight, discount, random) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in PAIR], *[pa.array(x) for x in more.T.copy()]],
                [*PAIR, *[f"more{k}" for k in range(CHAINS)]])
    return run


def _tell_blocks(alone: bool, values: Callable[[pa.RecordBatch], np.ndarray]
                 ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack ids and their values into one row for each block that has to be told."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = pc.list_flatten(batch["blocks"]).to_numpy()
            order = np.argsort(block, kind="stable")
            row = pc.list_parent_indices(batch["blocks"]).to_numpy()[order]
            blocks, starts = np.unique(block[order], return_index=True)
            packed = [pa.array([x.tobytes() for x in np.split(column[row], starts[1:])][:len(blocks)], pa.binary())
                      for column in (batch["id"].to_numpy(), values(batch))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), pa.array(np.full(len(blocks), alone)), *packed],
                ["block", "alone", "ids", "values"])
    return run


def _score(n_train: int, n_words: int, discount: float, parent_discount: float, tables: np.ndarray
           ) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, told: pa.Table) -> pa.Table:
        own = Block(block)

        def find(alone: bool, held: np.ndarray, kind: type, width: int) -> tuple[np.ndarray, np.ndarray]:
            """The places in ``held`` of the ids that the block was told about, and their values."""
            rows = told.filter(pc.equal(told["alone"], alone))
            ids, values = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (
                ("ids", np.uint64), ("values", kind)))
            order = np.argsort(ids)
            at = np.searchsorted(held, ids[order])
            return at, values.reshape(-1, width)[order]

        # What the block was not told about is seen once, here, or never.
        totals = np.repeat(own.word_n[:, None], 1 + 2 * CHAINS, 1)
        at, values = find(True, own.words, np.int64, 1 + 2 * CHAINS)
        totals[at] = values
        n, after, before = totals[:, 0], totals[:, 1:1 + CHAINS], totals[:, 1 + CHAINS:]
        parent = np.where(n[:, None] > 0, parent_chance(before, tables, parent_discount),
                          unseen_chance(tables, n_words, parent_discount))
        seated = own.pair_n * (1 - discount)
        at, values = find(False, own.pairs, np.float32, 1)
        seated[at] = values[:, 0]
        # The mean over chains; a pair's own tables count linearly, so their mean will do.
        chances = sum(chance(seated, 0, n[own.pair_context], after[own.pair_context, k],
                             parent[own.pair_word, k], discount) for k in range(CHAINS)) / CHAINS
        base = np.log10((n + 1) / (n_train + n_words + 1))
        starts = np.cumsum(own.sizes) - own.sizes
        sums = [np.add.reduceat(x, starts) for x in (
            (n > 0).astype(np.int64)[own.word_at], base[own.word_at], np.log10(chances)[own.pair_at])]
        return pa.table([block["id"], pa.array(own.sizes.astype(np.int64)), pa.array(sums[0]),
                         pa.array(np.full(len(own.sizes), n_train)), pa.array(sums[1]), pa.array(sums[2])],
                        names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, learnt_col: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts marked in ``learnt_col``.

    Words are lower-cased (A-Z) and every text ends with one closing token.  Returns ``id_col``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (an
    add-one unigram model) and ``score``.  Words never seen in training count as one word.  A
    NULL text is empty; a NULL mark means not learnt from.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                        F.coalesce(docs[learnt_col], F.lit(False)).alias("learnt"))
    n_blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    counted = stored(blocks.groupBy("block").applyInArrow(
        _count_pairs(n_blocks), "part int, block int, context binary, word binary, n binary").groupBy("part")
        .applyInArrow(_merge_pairs, "id long, context long, word long, n long, blocks array<int>"), "counted-pairs")

    chains = range(CHAINS)
    found = counted.where("id is not null")
    single, pairs = found.where(F.col("context") == int(ALONE)), found.where(F.col("context") != int(ALONE))
    follow = counted.where("word is null").groupBy(F.col("context").alias("word")).agg(F.sum("n").alias("after"))
    lead = counted.where("context is null").groupBy("word").agg(F.sum("n").alias("before"))
    distinct = stored(single.where("n > 0").select("word", "n", "blocks").join(follow, "word").join(lead, "word"),
                      "distinct-words")
    n_words, n_train, n_pairs, alone, paired = (x or 0 for x in distinct.agg(
        F.count("*"), F.sum("n"), F.sum("before"), F.expr("count_if(before = 1)"),
        F.expr("count_if(before = 2)")).first())
    n_often, twice = pairs.agg(F.expr("count_if(n > 1)"), F.expr("count_if(n = 2)")).first()
    once = n_pairs - n_often
    discount = (once + 1) / (once + 2 * twice + 2)
    parent_discount = (alone + 1) / (alone + 2 * paired + 2)

    names = [f"{c}{k}" for c in ("after", "before") for k in chains]
    words = distinct.select("word", *[F.col(name[:-1]).alias(name) for name in names])
    tables, seated, former = np.full(CHAINS, float(n_pairs)), pairs, [counted]
    for _ in range(ROUNDS):
        contexts = words.select(F.col("word").alias("context"), *names[:CHAINS])
        seated = stored(seated.select(*PAIR).join(contexts, "context").join(
            words.select("word", *names[CHAINS:]), "word").mapInArrow(
            _seat_pairs(discount, parent_discount, tables),
            "id long, context long, word long, n long, blocks array<int>, "
            + ", ".join(f"more{k} long" for k in chains)), "seated-pairs")
        discard(*former)
        more = [seated.where("n > 1").groupBy(F.col(by).alias("word")).agg(
            *[F.sum(f"more{k}").alias(f"{name}_{k}") for k in chains])
            for by, name in (("context", "after"), ("word", "before"))]
        words = stored(distinct.join(more[0], "word", "left").join(more[1], "word", "left").select(
            "word", "n", "blocks", *[(F.col(name[:-1]) + F.coalesce(f"{name[:-1]}_{name[-1]}", F.lit(0))).alias(name)
                                     for name in names]), "words")
        former = [seated, words]
        tables = np.array([x or 0 for x in words.agg(*[F.sum(f"before{k}") for k in chains]).first()], np.float64)
    discard(distinct)

    def taken(batch: pa.RecordBatch) -> np.ndarray:
        """The customers of a pair less the discount of its tables."""
        return (batch["n"].to_numpy() - discount * (1 + _chains(batch, "more").mean(1))).astype(np.float32)

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([batch[name].to_numpy() for name in ("n", *names)], 1)

    packed = "block int, alone boolean, ids binary, values binary"
    told = seated.drop("context", "word").mapInArrow(_tell_blocks(False, taken), packed).union(
        words.where(F.size("blocks") > 0).withColumn("id", F.col("word")).mapInArrow(
            _tell_blocks(True, totals), packed))
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _score(int(n_train), n_words, discount, parent_discount, tables),
        f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, "
        "score double").withColumnRenamed("id", id_col)
