"""Toxicity scores from a linear classifier over character n-grams.

Each text is the set of its hashed character n-grams.  A feature's value is its naive Bayes
log-count ratio (how much more often toxic texts hold it than clean ones), and a logistic
regression weighs the scaled features.  Spark counts the features of a bounded sample of
labelled texts; the regression itself sees only the telling ones and runs on the driver.  The
model is a single array of ``2**BUCKET_BITS`` weights, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.words import utf8

ORDERS = (4, 5)
BUCKET_BITS = 18
#: Expected number of labelled texts the model is fitted on, at most.
TRAINING_ROWS = 12_000
#: Tasks that count features, each returning one array of counts per class.
COUNTING_TASKS = 6
#: Features given to the regression, those that set the classes apart best.
KEPT_FEATURES = 8_000
#: Log-count ratio below which an n-gram is as common in toxic texts as in clean ones.
LEAST_RATIO = 0.7
SMOOTHING = 1.0
#: L2 penalty of the regression's weights.
PENALTY = 3.0
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of the n-gram buckets and the ``intercept`` of the log-odds."""

    weights: np.ndarray
    intercept: float


def ngram_buckets(text: bytes) -> np.ndarray:
    """Buckets of the character n-grams of a text in lower case, with repeats."""
    chars = np.frombuffer(f" {text.decode('utf-8', 'replace').lower()} ".encode("utf-32-le"),
                          np.uint32)
    found = []
    for order in ORDERS:
        n = len(chars) - order + 1
        if n > 0:
            mixed = np.full(n, order, np.uint32)
            for i in range(order):
                mixed = (mixed ^ chars[i:i + n]) * _MULTIPLIERS[i]
                mixed ^= mixed >> np.uint32(15)
            found.append(mixed >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int32)
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            counts[label, np.unique(ngram_buckets(text))] += 1
            counts[label, -1] += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array([counts[0].tobytes()]), pa.array([counts[1].tobytes()])], ["clean", "toxic"])


def _select_features(kept: np.ndarray
                     ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << BUCKET_BITS, -1, np.int32)
        place[kept] = np.arange(len(kept))
        for batch in batches:
            found = [np.unique(place[ngram_buckets(t)]) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[x >= 0].tobytes() for x in found])],
                ["label", "features"])
    return run


def fit_logistic(features: list[np.ndarray], labels: np.ndarray, scale: np.ndarray,
                 penalty: float = PENALTY) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression over sparse rows.

    Row i has the value ``scale[f]`` for each feature f in ``features[i]``.  Newton steps,
    each solved by conjugate gradients, so only products with the sparse rows are needed.
    """
    size = len(scale)
    scale = np.append(scale, 1.0)  # the intercept is a feature of every row
    lengths = np.array([len(f) + 1 for f in features])
    columns = np.concatenate([np.append(f, size) for f in features])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    damping = np.append(np.full(size, penalty), 1e-3)

    def times(w: np.ndarray) -> np.ndarray:
        return np.add.reduceat((w * scale)[columns], starts)

    def transposed(g: np.ndarray) -> np.ndarray:
        return np.bincount(columns, np.repeat(g, lengths), size + 1) * scale

    def loss(w: np.ndarray) -> float:
        odds = times(w)
        return np.sum(np.logaddexp(0, odds) - labels * odds) + np.sum(damping * w * w) / 2

    weights = np.zeros(size + 1)
    current = loss(weights)
    for _ in range(15):
        chance = 1 / (1 + np.exp(-times(weights)))
        spread = chance * (1 - chance)
        gradient = transposed(chance - labels) + damping * weights
        step, rest = np.zeros(size + 1), gradient.copy()
        towards, norm = rest.copy(), rest @ rest
        for _ in range(20):
            curved = transposed(spread * times(towards)) + damping * towards
            length = norm / (towards @ curved)
            step += length * towards
            rest -= length * curved
            before, norm = norm, rest @ rest
            if norm < 1e-4 * (gradient @ gradient):
                break
            towards = rest + norm / before * towards
        share = 1.0
        while (reached := loss(weights - share * step)) > current and share > 1e-3:
            share /= 2
        weights, gained = weights - share * step, current - reached
        current = reached
        if gained < 1e-4 * abs(current):
            break
    return weights[:-1] * scale[:-1], float(weights[-1])


def fit_toxicity(labelled: DataFrame, label_col: str = "toxic", text_col: str = "text",
                 id_col: str = "doc_id") -> ToxicityModel:
    """Fit on rows of ``text_col`` and a 0/1 ``label_col``; rows without a label are ignored.

    About ``TRAINING_ROWS`` rows are used, chosen by a hash of the unique id, so that many equal or
    missing texts don't all come along.  With no labelled
    rows, or none of one class, every text gets the smoothed share of toxic rows.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("dealt"), F.col(label_col).cast("int").alias("label"),
                           F.col(text_col).alias("text")).where(F.col("label").isin(0, 1))
    n_rows = rows.count()
    sample = rows.where(F.pmod("dealt", F.lit(max(n_rows, 1))) < TRAINING_ROWS
                        ).drop("dealt").repartition(COUNTING_TASKS)
    counted = sample.mapInArrow(_count_features, "clean binary, toxic binary").collect()
    clean, toxic = (np.sum([np.frombuffer(r[k], np.int32) for r in counted]
                           or [np.zeros((1 << BUCKET_BITS) + 1)], axis=0, dtype=np.float64)
                    for k in ("clean", "toxic"))
    n_clean, n_toxic = clean[-1], toxic[-1]
    clean, toxic = clean[:-1], toxic[:-1]
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not (n_clean and n_toxic):
        share = (n_toxic + 0.01) / (n_clean + n_toxic + 1)
        return ToxicityModel(weights, float(np.log(share / (1 - share))))

    ratio = (np.log((toxic + SMOOTHING) / (n_toxic + 2 * SMOOTHING))
             - np.log((clean + SMOOTHING) / (n_clean + 2 * SMOOTHING)))
    telling = np.where(np.abs(ratio) < LEAST_RATIO, 0, np.abs(ratio) * np.sqrt(toxic + clean))
    kept = np.argsort(-telling, kind="stable")[:KEPT_FEATURES]
    kept = kept[telling[kept] > 0]
    if not len(kept):
        return ToxicityModel(weights, float(np.log(n_toxic / n_clean)))
    held = sample.mapInArrow(_select_features(kept), "label int, features binary").collect()
    weights[kept], intercept = fit_logistic(
        [np.frombuffer(r["features"], np.int32) for r in held],
        np.array([r["label"] for r in held], float), ratio[kept])
    return ToxicityModel(weights, intercept)


def _score(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = model.value.weights, model.value.intercept
        used = weights != 0
        for batch in batches:
            odds = np.empty(batch.num_rows)
            for i, text in enumerate(utf8(batch.column(1))):
                buckets = ngram_buckets(text)
                odds[i] = intercept + weights[np.unique(buckets[used[buckets]])].sum()
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability that each whole text is toxic.

    A NULL text is scored as an empty one, by the model's intercept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col]).mapInArrow(
        _score(shared), f"id {id_type}, score double").withColumnRenamed("id", id_col)
