"""Removal of repeated and nearly repeated lines, in native Spark operations only.

Exact copies meet by grouping.  For near copies the classic partition argument is used: cut a
line into ``max_edits + 1`` segments, and any line within ``max_edits`` edits holds at least one
of them unchanged, near its old place.  Segments are indexed by line length, place and content;
every line probes the few substrings that could match, and candidates are verified with Spark's
banded edit distance.  Lines travel as hashes; only the texts of candidates are looked up again.

The same is done with words in place of characters, where the longer a line, the more words may
differ.  So a long line with a few changed words is a near copy, however long those words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.llm.components import stored

MAX_EDITS = 1
#: Shorter lines are only compared exactly: a few edits would turn one into another.
MIN_CHARS = 20
#: Words that may be changed, added or left out, and the words a line must have for that.
WORD_EDITS = {1: 12, 2: 64, 3: 256}
#: Letters counted to rule out pairs: an edit changes these counts by two in total at most.
COUNTED = ("e", "n", "a", "t")
#: Sketches of a line's words that rule out pairs in the same way.
SKETCHES = 3


def _places(max_edits: int) -> list[tuple[int, int, int]]:
    """How much shorter the other line is, the number of the segment, and how far it has moved."""
    return [(shorter, i, moved) for shorter in range(max_edits + 1) for i in range(max_edits + 1)
            for moved in range(-max_edits, max_edits + 1)
            if abs(moved) <= i and abs(shorter - moved) <= max_edits - i]


def probe_keys(line: Column, max_edits: int) -> tuple[list[Column], list[int]]:
    """Keys under which a line as long as this one, or shorter by up to ``max_edits``, may lie.

    A segment can move by the edits before it, and those after it must make up the rest of the
    difference in length, which leaves few places for each.  Also returned are the positions of
    the keys under which the line itself is indexed: its own segments in their own places.
    """
    keys, own = [], []
    for shorter, i, moved in _places(max_edits):
        if not shorter and not moved:
            own.append(len(keys))
        keys.append(_key(line, F.length(line) - shorter, i, F.lit(moved), max_edits))
    return keys, own


def _key(line: Column, length: Column, i: int, moved: Column, max_edits: int) -> Column:
    start = F.floor(length * i / (max_edits + 1)).cast("int")
    end = F.floor(length * (i + 1) / (max_edits + 1)).cast("int")
    return F.xxhash64(length, F.lit(i), F.substr(line, start + moved + 1, end - start))


def _words(line: Column) -> Column:
    return F.split(line, " ", -1)


def _allowed(n_words: Column) -> Column:
    """How many words may differ between a line of ``n_words`` words and a shorter one."""
    return sum(((n_words >= least).cast("int") for least in WORD_EDITS.values()), F.lit(0))


def _word_keys(line: Column) -> Column:
    """Keys of a line's runs of words: those it is indexed under are ``own``, the others ``probes``.

    As ``probe_keys``, with words for characters.  A line slightly too short for a number of edits
    is also indexed for it, as longer ones may probe for it.
    """
    def keys(words: Column) -> Column:
        size, found = F.size(words), {"own": [], "probes": []}
        none = F.array().cast("array<bigint>")
        for edits, least in WORD_EDITS.items():
            own, probes = [], []
            for shorter, i, moved in _places(edits):
                length = size - shorter
                start = F.floor(length * i / (edits + 1)).cast("int")
                end = F.floor(length * (i + 1) / (edits + 1)).cast("int")
                key = F.xxhash64(F.lit(edits), length, F.lit(i), F.slice(
                    words, start + moved + 1, end - start))
                (probes if shorter or moved else own).append(key)
            most = WORD_EDITS.get(edits + 1, 1 << 31) - 1
            found["own"].append(F.when(size.between(least - edits, most), F.array(*own)).otherwise(none))
            found["probes"].append(F.when(size.between(least, most), F.array(*probes)).otherwise(none))
        return F.struct(*[F.concat(*keys).alias(kind) for kind, keys in found.items()])
    return F.element_at(F.transform(F.array(_words(line)), keys), 1)


def _word_parities(line: Column) -> Column:
    """``SKETCHES`` times 64 bits that say whether an odd number of words fell on each.

    A changed word turns two bits of each sketch at most.  Words that fall on the same bit hide a
    change, which rarely happens in all sketches.
    """
    def sketch(hashes: Column, i: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * i).bitwiseAND(63).cast("int"))))
    hashes = F.array(F.transform(_words(line), lambda word: F.xxhash64(word)))
    return F.element_at(F.transform(hashes, lambda h: F.struct(
        *[sketch(h, i).alias(f"s{i}") for i in range(SKETCHES)])), 1)


def _word_codes(line: Column, seed: int) -> Column:
    """One character for each word, so that edits of words can be counted as those of characters."""
    codes = F.transform(_words(line), lambda w: F.hex(
        F.pmod(F.xxhash64(F.lit(seed), w), F.lit(0x9000)) + 0x1000))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _letter_counts(line: Column) -> Column:
    """How often each of ``COUNTED`` occurs, modulo 65,536; NULL where near copies don't count."""
    packed = F.lit(0).cast("long")
    for i, c in enumerate(COUNTED):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c), F.lit("")))
        packed = packed.bitwiseOR(F.shiftleft(n.cast("long").bitwiseAND(0xFFFF), 16 * i))
    return F.when(F.length(line) >= MIN_CHARS, packed)


def _near_copies(each: DataFrame, lines: DataFrame, own: list[int], max_edits: int) -> DataFrame:
    """Ids of lines within ``max_edits`` edits of a line that appears earlier.

    Candidates are found on the hashes in ``lines``; only their texts are fetched from ``each``.
    """
    keys = [c for c in lines.columns if c.startswith("key")]
    known = lines.where("counts is not null")

    def keyed(columns: list[str]) -> DataFrame:
        return known.select(F.explode(F.array(*columns)).alias("key"), "line_id", "doc_id", "counts")

    def count(side: str, i: int) -> Column:
        return F.shiftrightunsigned(f"{side}.counts", 16 * i).bitwiseAND(0xFFFF)

    def distance(i: int) -> Column:
        """The shorter way round the circle of 65,536 counts, never more than the true difference."""
        way = F.abs(count("a", i) - count("b", i))
        return F.least(way, 0x10000 - way)

    apart = sum((distance(i) for i in range(len(COUNTED))), F.lit(0))
    words, carried = F.size(_words(F.col("line"))), ["line_id", "doc_id", "parities", "allowed"]
    runs = each.where(words >= WORD_EDITS[1] - 1).select(
        "line_id", "doc_id", _word_parities(F.col("line")).alias("parities"), _allowed(words).alias("allowed"),
        _word_keys(F.col("line")).alias("keys")).join(
        lines.select("line_id", "doc_id"), ["line_id", "doc_id"], "left_semi")
    by_word = stored(runs.select(*carried, F.explode(F.concat(*[
        F.transform(f"keys.{kind}", lambda key: F.struct(key.alias("key"), F.lit(kind == "own").alias("own")))
        for kind in ("own", "probes")])).alias("k")).select("k.*", *carried), "word-keys")
    turned = F.greatest(*[F.bit_count(F.col(f"a.parities.s{i}").bitwiseXOR(F.col(f"b.parities.s{i}")))
                          for i in range(SKETCHES)])
    word_pairs = by_word.alias("a").join(by_word.where("own").alias("b"), (
        F.col("a.key") == F.col("b.key")) & (F.col("a.line_id") != F.col("b.line_id"))
        & (turned <= 2 * F.greatest("a.allowed", "b.allowed")))
    char_pairs = keyed(keys).alias("a").join(
        keyed([keys[i] for i in own]).alias("b"), (F.col("a.key") == F.col("b.key"))
        & (F.col("a.line_id") != F.col("b.line_id")) & (apart <= 2 * max_edits))
    ends = [F.struct(f"{side}.doc_id", f"{side}.line_id") for side in "ab"]
    pairs = stored(char_pairs.select(F.least(*ends).alias("first"), F.greatest(*ends).alias("later"))
                   .union(word_pairs.select(F.least(*ends), F.greatest(*ends))).distinct(), "line-pairs")
    wanted = stored(pairs.select("first.*").union(pairs.select("later.*")).distinct(), "line-ids")
    texts = stored(each.join(wanted, ["doc_id", "line_id"]).select("line_id", "line"), "line-texts")
    both = pairs.select(F.col("first.line_id").alias("one"), F.col("later.line_id").alias("other")
                        ).join(texts.toDF("one", "one_line"), "one"
                               ).join(texts.toDF("other", "other_line"), "other")
    sides = [F.col("one_line"), F.col("other_line")]
    allowed = _allowed(F.greatest(*[F.size(_words(line)) for line in sides]))
    # Two codes for each word, as different words may share one.
    few_words = [F.levenshtein(*[_word_codes(line, seed) for line in sides], max(WORD_EDITS))
                 .between(F.lit(0), allowed) for seed in (1, 2)]
    near = (F.levenshtein(*sides, max_edits) >= 0) | (few_words[0] & few_words[1] & (allowed > 0))
    return both.where(near).select(
        F.col("other").alias("line_id")).distinct()


def dedup_lines(docs: DataFrame, max_edits: int = MAX_EDITS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Drop every line that repeats an earlier one, exactly or nearly.

    Near copies differ by ``max_edits`` characters at most, or by as many words as ``WORD_EDITS``
    allows for the longer line; words are what stands between spaces.

    Earlier means in a document with a smaller id, or further up in the same one; of near
    copies that begin in one document, the smaller hash counts as earlier.  Lines without a
    letter, digit or other visible character always stay.  Near copies are looked for among
    lines of at least ``MIN_CHARS`` characters.

    Returns the input rows with ``text_col`` rebuilt from the kept lines, ``n_lines`` and
    ``n_removed_lines``.  A NULL text stays NULL without lines; a document that loses all its
    lines has the empty text.  Ids must be unique and not NULL.
    """
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    docs = docs.select(*others)
    each = docs.select(F.col(id_col).alias("doc_id"), F.explode(
        F.array_distinct(F.split(text_col, "\n", -1))).alias("line")).where(
        F.ltrim("line", F.lit(" \t\r\f\v")) != "")
    owned = each.withColumn("line_id", F.xxhash64("line"))
    keys, own = probe_keys(F.col("line"), max_edits)
    hashed = owned.select("doc_id", "line_id", _letter_counts(F.col("line")).alias("counts"),
                          *[k.alias(f"key{i}") for i, k in enumerate(keys)])
    # Copies of a line have equal hashes, so max() only carries them along.
    lines = stored(hashed.groupBy("line_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), F.max("counts").alias("counts"),
        *[F.max(f"key{i}").alias(f"key{i}") for i in range(len(keys))]), "lines")
    near = _near_copies(owned, lines, own, max_edits).withColumn("near", F.lit(True))
    marks = stored(lines.select("line_id", F.col("doc_id").alias("owner"), "n").join(
        near, "line_id", "left").where((F.col("n") > 1) | F.col("near")), "repeated-lines")
    gone = owned.select("line_id", "doc_id").join(marks, "line_id").where(
        (F.col("doc_id") != F.col("owner")) | F.col("near"))
    by_doc = gone.groupBy("doc_id").agg(F.collect_set("line_id").alias("line_ids")).alias("gone")
    split = F.split(F.col(f"docs.`{text_col}`"), "\n", -1)
    parts = F.transform(split, lambda x: F.struct(x.alias("line"), F.xxhash64(x).alias("id")))
    kept = F.filter(parts, lambda x: ~F.coalesce(F.array_contains("gone.line_ids", x["id"]), F.lit(False)))
    others.remove(text_col)
    return docs.alias("docs").join(by_doc, F.col(f"docs.`{id_col}`") == F.col("gone.doc_id"), "left").select(
        *[F.col(f"docs.`{c}`") for c in others], kept.alias(text_col), F.size(split).alias("n_lines")).select(
        *others, F.array_join(F.col(text_col)["line"], "\n").alias(text_col), "n_lines",
        (F.col("n_lines") - F.size(text_col)).alias("n_removed_lines"))
