"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document from 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """(text, label): up to ``per_label`` whole documents of each label.

    ``labels`` has doc_id and label; rows without either are left out, and an id with
    several labels has its smallest.  Ids are chosen by hash first, so that only the
    chosen texts leave the executors.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("doc_id", "label"))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
            .select("text", "label", F.xxhash64("doc_id").alias("key"), "doc_id")
            .toArrow().sort_by([("key", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]).select(["text", "label"]))


class Adam:
    """Adam updates for a list of numpy arrays, in place."""

    def __init__(self, weights, rate):
        self.weights, self.rate, self.t = weights, rate, 0
        self.m, self.v = [0 * w for w in weights], [0 * w for w in weights]

    def step(self, gradients):
        self.t += 1
        for w, g, m, v in zip(self.weights, gradients, self.m, self.v):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9 ** self.t)) / ((v / (1 - 0.999 ** self.t)) ** 0.5 + 1e-8)
