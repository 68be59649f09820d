"""Pack whole documents into as few training sequences as possible.

Only lengths matter for the packing, and there are no more of them than a sequence has
places.  So the documents are encoded and counted by length first.  The plan is then
made for the counts, however many documents they stand for:

1. Dominance reduction: a set of up to three documents is fixed as a sequence if it
   provably dominates every other set that holds its first document, so that some best
   packing contains it.  Fixed sets leave a smaller problem.
2. Best fit: what remains goes by descending length, each document to the fullest
   sequence that still has room for it.

Every document of a length gets a running number, and with it its place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import shared_encoder, text_runs

CONTEXT = 4096
END_ID = 1
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, turn long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def dominant_set(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Sizes of a set with one document of ``size`` that dominates all others with it, if one is known.

    ``counts`` has the number of documents of each size from 0 to the sequence length.
    A set dominates another if the other's documents, partly joined, fit one by one into
    the places of its own.
    """
    room = len(counts) - 1 - size
    others = counts[:room + 1].copy()
    if size <= room:
        others[size] -= 1
    present = np.flatnonzero(others)
    if not len(present):
        return (size,)
    largest = int(present[-1])
    least = np.repeat(present[:3], np.minimum(others[present[:3]], 3))[:3]
    if largest == room or least[:2].sum() > room or len(least) < 2:
        return size, largest
    if len(least) == 3 and least.sum() <= room:
        return None
    # At most two more fit: look for the pair that fills most.
    upto = np.zeros(room + 1, np.int64)
    upto[present] = present
    upto = np.maximum.accumulate(upto)
    partner = upto[np.minimum(room - present, present)]
    single = (partner == present) & (others[present] < 2)
    partner[single] = upto[np.maximum(present[single] - 1, 0)]
    fill = np.where(partner > 0, present + partner, 0)
    if largest >= fill.max():
        return size, largest
    if fill[-1] < fill.max():
        return None
    second = int(partner[-1])
    above = present[present > second]
    above = np.repeat(above[:2], np.minimum(others[above[:2]], 2))[:2]
    # A pair without any document up to the second one's size would not be dominated.
    return (size, largest, second) if len(above) < 2 or above.sum() > room else None


def plan_sequences(counts: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Sequences for ``counts`` documents of each size: ([(size, how many), ...], times)."""
    counts, plan, fixed = counts.astype(np.int64), [], True
    context = len(counts) - 1
    while fixed:
        fixed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (chosen := dominant_set(counts, size)):
                parts = [(x, chosen.count(x)) for x in dict.fromkeys(chosen)]
                # Using up copies of the set leaves it dominant, as long as all its sizes last.
                times = min(int(counts[x]) // n for x, n in parts)
                for x, n in parts:
                    counts[x] -= times * n
                plan.append((parts, times))
                fixed = True

    #: Sequences with room, by their free places.
    free: list[list] = [[] for _ in range(context + 1)]
    is_free = np.zeros(context + 1, bool)
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            near = size + int(is_free[size:].argmax())
            room, (parts, times) = (near, free[near].pop()) if is_free[near] else (context, ([], left))
            fit = min(room // size, left)
            used = min(times, left // fit)
            free[room - fit * size].append((parts + [(size, fit)], used))
            is_free[room - fit * size] = True
            if parts and used < times:
                free[room].append((parts, times - used))
            is_free[room] = bool(free[room])
            left -= used * fit
    return plan + [x for group in free for x in group]


def _places(plan, context: int) -> tuple[np.ndarray, ...]:
    """Where the documents of each size go, by (size, running number): key, fit, sequence, offset."""
    rows, turn, sequence = [], np.zeros(context + 1, np.int64), 0
    for parts, times in plan:
        offset = 0
        for size, fit in parts:
            rows.append(((size << 48) + int(turn[size]), fit, sequence, offset))
            turn[size] += fit * times
            offset += fit * size
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def encoded_pieces(docs: DataFrame, tokenizer: str, context: int = CONTEXT, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token counts, the longer ones cut into pieces of ``context`` tokens.

    ``turn`` counts the pieces of a length within the task ``part``.
    """
    shared = shared_encoder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = shared(), np.zeros(context + 1, np.int64)
        for batch in batches:
            for rows, texts in text_runs(batch, 1):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                cuts = -(-sizes // context)
                doc = np.repeat(np.arange(len(sizes)), cuts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * context
                length = np.minimum(sizes[doc] - start, context)
                first = (np.cumsum(sizes) - sizes)[doc] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(first, first + length)]
                order = np.argsort(length, kind="stable")
                turn = np.empty_like(length)
                turn[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
                turn += seen[length]
                seen += np.bincount(length, minlength=context + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[rows].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.array(crc, pa.int64()), pa.array(np.full(len(doc), TaskContext.get().partitionId(), np.int32)), pa.array(turn)],
                    [x.split()[0] for x in _PIECES.split(", ")])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, _PIECES)


def pack_best_fit(docs: DataFrame, tokenizer: str, context: int = CONTEXT, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its ids by the tokenizer file and ``end_id``; null and empty texts have
    the latter alone.  Documents of up to ``context`` tokens stay whole.  Repeated rows
    and rows without an id are packed each; an empty table gives an empty one.  The driver
    gets one count for each length, never a document.
    """
    pieces = encoded_pieces(docs, tokenizer, context, end_id, id_col, text_col).checkpoint()
    held = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(context + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    key, fit, sequence, offset = _places(plan_sequences(counts), context)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, turn = batch.column("length").to_numpy(), batch.column("turn").to_numpy()
            at = np.searchsorted(key, (length << 48) + turn, "right") - 1
            nth = (length << 48) + turn - key[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + nth // fit[at]), pa.array(offset[at] + nth % fit[at] * length)],
                [x.split()[0] for x in _PLACED.split(", ")])

    return (pieces.join(held, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("turn")).alias("turn"))
            .mapInArrow(place, _PLACED))
