"""Quality classifier: a factorisation machine over words and text statistics.

Every word is a feature by its hash, and the text's length, casing, symbols and
repetition are features of their own.  Each feature has a weight and a short vector;
all pairs of features interact by the products of their vectors.  As the square of
the vectors' sum holds all pairs at once, a score takes one pass over the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.samples import Adam, fold, labelled_texts
from pulsegrid.llm.text import text_slices, word_hashes

BITS, RANK = 14, 6
#: Documents of each label that the model is fitted on.
FIT_DOCS = 2_000
EPOCHS, BATCH = 12, 64

_KINDS = np.zeros((256, 6), np.float32)
_KINDS[ord("A"):ord("Z") + 1, 0] = 1
_KINDS[ord("0"):ord("9") + 1, 1] = 1
_KINDS[list(b"#*$%&|<>{}[]=_~^\\/@"), 2] = 1
_KINDS[list(b".,;:!?'\"()-"), 3] = 1
_KINDS[list(b" \t\n\x0b\x0c\r"), 4] = 1
_KINDS[128:, 5] = 1


def features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, their offsets by row, and the statistics of each row."""
    hashes, offsets = word_hashes(data, ends)
    sums = lambda x, at: np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[at])
    size, words = np.diff(ends), np.diff(offsets)
    again = np.append(False, hashes[1:] == hashes[:-1])
    shares = [sums(_KINDS[:, k][data] > 0, ends) / np.maximum(size, 1) for k in range(_KINDS.shape[1])]
    stats = np.stack([*map(np.sqrt, shares), np.log1p(size), np.log1p(words), np.log1p(size / np.maximum(words, 1)),
                      sums(again, offsets) / np.maximum(words, 1)], 1)
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), offsets, stats


class FactorisationMachine:
    """weights: w (features) and v (features x rank); words come first, then statistics."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(5)
        count = (1 << BITS) + len(centre)
        self.centre, self.spread, self.bias = centre, spread, np.zeros(1)
        self.w, self.v = np.zeros(count), rng.normal(0, 0.05, (count, RANK))

    def scores(self, buckets, offsets, stats):
        """Logits, and what their gradients need.  A word weighs 1 / sqrt(words of its text)."""
        words = np.diff(offsets)
        weight = 1 / np.sqrt(np.maximum(words, 1))
        z = np.clip((stats - self.centre) / self.spread, -4, 4)
        total = lambda x: np.diff(np.concatenate([np.zeros((1, *x.shape[1:])), np.cumsum(x, 0)])[offsets], axis=0)
        own, dense = slice(0, 1 << BITS), slice(1 << BITS, None)
        squares = (self.v ** 2).sum(1)
        summed = total(self.v[own][buckets]) * weight[:, None] + z @ self.v[dense]
        alone = total(squares[own][buckets]) * weight ** 2 + (z ** 2) @ squares[dense]
        linear = total(self.w[own][buckets]) * weight + z @ self.w[dense]
        return self.bias + linear + ((summed ** 2).sum(1) - alone) / 2, (weight, z, summed)

    def gradients(self, buckets, offsets, stats, labels):
        logits, (weight, z, summed) = self.scores(buckets, offsets, stats)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        row = np.repeat(np.arange(len(labels)), np.diff(offsets))
        count = lambda x: np.bincount(buckets, x, 1 << BITS)
        w = np.append(count((error * weight)[row]), error @ z)
        first = np.stack([count((error * weight * summed[:, k])[row]) for k in range(RANK)], 1)
        own = np.append(count((error * weight ** 2)[row]), error @ z ** 2)
        v = np.concatenate([first, (z * error[:, None]).T @ summed]) - self.v * own[:, None]
        return [error.sum(keepdims=True), w + 1e-5 * self.w, v + 1e-5 * self.v]


def fit(texts: pa.Array, labels: np.ndarray) -> FactorisationMachine:
    """Fit on labelled texts; without both labels every score is the same."""
    docs = []
    for _, data, ends in text_slices(texts):
        buckets, offsets, stats = features(data, ends)
        docs += [(buckets[a:b], s) for a, b, s in zip(offsets, offsets[1:], stats)]
    stats = np.array([s for _, s in docs]).reshape(len(docs), -1) if docs else features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[2]
    model = FactorisationMachine(stats.mean(0), stats.std(0) + 0.01)
    optimiser, rng = Adam([model.bias, model.w, model.v], 0.01), np.random.default_rng(7)
    for _ in range(EPOCHS):
        order = rng.permutation(len(docs))
        for batch in np.array_split(order, -(-len(order) // BATCH) or 1):
            if len(batch):
                words = [docs[i][0] for i in batch]
                optimiser.step(model.gradients(np.concatenate(words), np.append(0, np.cumsum(list(map(len, words)))), stats[batch], labels[batch]))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    ``labels`` has doc_id and quality (0 or 1); those of the held-out fold are never
    learnt.  A score from 0.5 on predicts 1.  Null and empty texts get the score of a
    text without words.
    """
    known = labels.where(fold(F.col("doc_id"), folds) != held_out).select("doc_id", F.col("quality").alias("label"))
    sample = labelled_texts(docs, known.where("label IN (0, 1)"), FIT_DOCS)
    model = fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy().astype(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [model.scores(*features(data, ends))[0] for _, data, ends in text_slices(batch.column(1))]
            if logits:
                score = 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
