"""Language identification by a bidirectional gated recurrent network over bytes.

One network reads a text forwards, one backwards; together they label every byte,
and a document's probabilities are the mean over its bytes.  Texts are read in
windows, many at a time.  The network is trained here by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.samples import Adam, fold, labelled_texts
from pulsegrid.llm.text import text_slices

WINDOW, UNITS = 64, 8
#: Documents of each language that the network is fitted on.
FIT_DOCS = 500
STEPS, BATCH = 500, 96
UNKNOWN = "und"


def _sigmoid(x, out=None):
    out = np.negative(x, out=out)
    np.minimum(out, 60, out=out)
    np.exp(out, out=out)
    out += 1
    return np.reciprocal(out, out=out)


class Reader:
    """A gated recurrent layer; units come first and windows last in all arrays."""

    def __init__(self, rng):
        self.look = rng.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32)
        self.turn = rng.normal(0, 0.3, (3 * UNITS, UNITS)).astype(np.float32)
        self.weights = [self.look, self.turn]

    def read(self, steps: np.ndarray, inside: np.ndarray) -> list[tuple]:
        """States after each row of ``steps`` (bytes of all windows), with what led to them.

        The state is zero where a window isn't ``inside`` its text.
        """
        h, seen, u = np.zeros((UNITS, steps.shape[1]), np.float32), [], UNITS
        for byte, live in zip(steps, inside):
            x, t = self.look.take(byte, 1), self.turn @ h
            gate = _sigmoid(x[:2 * u] + t[:2 * u])
            new = 2 * _sigmoid(2 * (x[2 * u:] + gate[:u] * t[2 * u:])) - 1
            seen.append((byte, h, gate, new, t[2 * u:]))
            h = (new + gate[u:] * (h - new)) * live
        return [*seen, (None, h, None, None, None)]

    def gradients(self, seen: list[tuple], wanted: np.ndarray, inside: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time; ``wanted`` are the gradients of the states."""
        u, back = UNITS, 0
        look, turn = np.zeros_like(self.look), np.zeros_like(self.turn)
        changes, read = [], []
        for (byte, h, gate, new, t), want, live in zip(seen[-2::-1], wanted[::-1], inside[::-1]):
            back = (back + want) * live
            r, z = gate[:u], gate[u:]
            d_new = back * (1 - z) * (1 - new * new)
            d_gate = np.concatenate([d_new * t, back * (h - new)]) * gate * (1 - gate)
            d_t = np.concatenate([d_gate, d_new * r])
            turn += d_t @ h.T
            back = back * z + self.turn.T @ d_t
            changes.append(np.concatenate([d_gate, d_new]))
            read.append(byte)
        changes, read = np.concatenate(changes, 1), np.concatenate(read)
        for k in range(3 * u):
            look[k] = np.bincount(read, changes[k], 256)
        return [look, turn]


class Network:
    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(11)
        self.languages, self.ahead, self.behind = languages, Reader(rng), Reader(rng)
        self.out = np.zeros((len(languages), 2 * UNITS + 1), np.float32)
        self.weights = [*self.ahead.weights, *self.behind.weights, self.out]

    def _labels(self, first, second):
        """Probabilities of the languages at each byte, and the states below them."""
        both = np.concatenate([np.stack([x[1] for x in first[1:]]), np.stack([x[1] for x in second[:0:-1]])], 1)
        logits = self.out[:, :-1] @ both + self.out[:, -1:]
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits, both

    def label(self, steps: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return self._labels(self.ahead.read(steps, inside), self.behind.read(steps[::-1], inside[::-1]))[0]

    def gradients(self, steps: np.ndarray, inside: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        first, second = self.ahead.read(steps, inside), self.behind.read(steps[::-1], inside[::-1])
        error, both = self._labels(first, second)
        error[:, language, np.arange(len(language))] -= 1
        error *= inside[:, None, :] / np.float32(inside.sum())
        out = np.concatenate([np.einsum("tcb,tub->cu", error, both), error.sum((0, 2))[:, None]], 1)
        down = self.out[:, :-1].T @ error
        return [*self.ahead.gradients(first, down[:, :UNITS], inside), *self.behind.gradients(second, down[::-1, UNITS:], inside[::-1]), out]


def _windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows into windows: their first byte, their length and their row."""
    count = -(-np.diff(ends) // WINDOW)
    rows = np.repeat(np.arange(len(count)), count)
    first = ends[:-1][rows] + WINDOW * (np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count))
    return first, np.minimum(ends[1:][rows] - first, WINDOW), rows


def _inside(size: np.ndarray) -> np.ndarray:
    """Which steps of all windows lie in their own text."""
    return np.arange(WINDOW)[:, None] < size


def _steps(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bytes of all windows by step; 0 beyond the end of their text."""
    return data[np.minimum(first + np.arange(WINDOW)[:, None], len(data) - 1)] * _inside(size)


def fit(texts: pa.Array, languages: list[str]) -> Network:
    """Train on random windows of whole texts, equally many of each language."""
    names = sorted(set(languages))
    network, rng = Network(names), np.random.default_rng(13)
    pools = {x: [] for x in range(len(names))}
    for row, data, ends in text_slices(texts):
        first, size, rows = _windows(data, ends)
        if len(first):
            # The last row holds the windows' lengths.
            steps = np.concatenate([_steps(data, first, size), size[None].astype(np.uint8)])
            known = np.array([names.index(languages[row + r]) for r in rows])
            for x in pools:
                pools[x].append(steps[:, known == x])
    pools = {x: np.concatenate(p, 1) for x, p in pools.items() if p}
    pools = {x: p for x, p in pools.items() if p.shape[1]}
    optimiser = Adam(network.weights, 0.02)
    for step in range(STEPS if pools else 0):
        optimiser.rate = 0.02 * (1 - step / STEPS) + 0.001
        share = -(-BATCH // len(pools))
        steps = np.concatenate([p[:, rng.integers(0, p.shape[1], share)] for p in pools.values()], 1)
        optimiser.step(network.gradients(steps[:-1], _inside(steps[-1]), np.repeat(list(pools), share)))
    return network


def pooled(network: Network, data: np.ndarray, ends: np.ndarray, together: int = 1024) -> np.ndarray:
    """Mean probabilities over all bytes of each row."""
    first, size, rows = _windows(data, ends)
    total = np.zeros((len(ends) - 1, len(network.languages)))
    for low in range(0, len(first), together):
        part = slice(low, low + together)
        inside = _inside(size[part])
        labels = network.label(_steps(data, first[part], size[part]), inside)
        labels *= inside[:, None, :]
        for k, x in enumerate(labels.sum(0)):
            total[:, k] += np.bincount(rows[part], x, len(total))
    return total / np.maximum(np.diff(ends), 1)[:, None]


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document.

    Languages are learnt from ``lang`` outside the held-out fold; ``score`` is the
    predicted one's probability.  A text that is null or has no letter gets ``und``
    with 0, as do all if no language is known.
    """
    known = docs.where(fold(F.col("doc_id"), folds) != held_out).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_texts(docs, known, FIT_DOCS)
    network = fit(sample.column("text").combine_chunks(), sample.column("label").to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if not network.languages:
                best, score = pa.nulls(batch.num_rows, pa.string()), np.zeros(batch.num_rows)
            else:
                mean = np.concatenate([pooled(network, data, ends) for _, data, ends in text_slices(batch.column(1))])
                best, score = pa.array(network.languages).take(pa.array(mean.argmax(1))), mean.max(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), best, pa.array(np.minimum(score, 1.0))],
                                             ["doc_id", "letters", "lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    read = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), letters.alias("letters"))
            .mapInArrow(run, "doc_id long, letters boolean, lang string, score double"))
    sure = F.col("letters") & F.col("lang").isNotNull()
    return read.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                       F.when(sure, F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(sure, F.col("score")).otherwise(0.0).alias("score"))
