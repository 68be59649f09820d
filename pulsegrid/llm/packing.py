"""Pack documents into training sequences with balanced attention cost.

Every task packs the documents it reads, in groups of about two million tokens, so
nothing is shuffled and memory is bounded.  A group gets exactly as many places as it
has tokens: full sequences, and for the rest sequences whose lengths are powers of
two, which need no padding.  Documents go in by descending length, each to the
sequence with the lowest cost that still has room; one that fits nowhere is cut.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import shared_encoder, text_runs

CONTEXT = 4096
END_ID = 2
GROUP_TOKENS = 1 << 21
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def attention_cost(length: int, context: int = CONTEXT) -> float:
    """Relative cost of a piece: linear layers, and attention within the piece."""
    return length + length * length / context


def pack(lengths: np.ndarray, context: int = CONTEXT) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: (document, start, length, sequence, offset).

    Sequences are numbered from 0 and filled without gaps.  Those that a long
    document fills alone come first.
    """
    pieces, rest, sequence = [], [], 0
    for k, n in enumerate(map(int, lengths)):
        for start in range(0, n - context + 1, context):
            pieces.append((k, start, context, sequence, 0))
            sequence += 1
        if n % context:
            rest.append((-(n % context), k, n - n % context))
    full, tail = divmod(-sum(x[0] for x in rest), context)
    room = np.array([context] * full + [1 << b for b in range(context.bit_length(), -1, -1) if tail >> b & 1], np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    heapq.heapify(rest)
    while rest:
        n, k, start = heapq.heappop(rest)
        n = -n
        to = int(np.where(room >= n, cost, np.inf).argmin())
        if room[to] < n:
            to = int(room.argmax())
            heapq.heappush(rest, (int(room[to]) - n, k, start + int(room[to])))
            n = int(room[to])
        pieces.append((k, start, n, sequence + to, int(size[to] - room[to])))
        room[to] -= n
        cost[to] += attention_cost(n, context)
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, context: int = CONTEXT, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a piece: its document, tokens, checksum, sequence and place there.

    A document is its ids by the tokenizer file and ``end_id``; null and empty texts
    have the latter alone.  Every id lies in one piece.  Sequence ids are unique.
    Repeated rows are packed each.
    """

    shared = shared_encoder(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        base = TaskContext.get().partitionId() << 32
        names, ids, sizes = [], [], []

        def flush():
            nonlocal base
            tokens, lengths, docs = np.concatenate(ids), np.concatenate(sizes), pa.chunked_array(names).combine_chunks()
            first = np.cumsum(lengths) - lengths
            k, start, n, sequence, offset = np.array(pack(lengths, context), np.int64).T
            crc = [zlib.crc32(tokens[a:a + b].astype("<u4").tobytes()) for a, b in zip(first[k] + start, n)]
            out = [docs.take(pa.array(k)), *map(pa.array, (start, n, np.array(crc, np.int64), lengths[k], base + sequence, offset))]
            base += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(out, [x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            for rows, texts in text_runs(batch, 1):
                found, offsets = encoder.encode(texts)
                names.append(batch.column(0)[rows.start:rows.stop])
                ids.append(np.insert(found, offsets[1:], end_id).astype(np.uint32))
                sizes.append(np.diff(offsets) + 1)
                if sum(map(len, ids)) >= GROUP_TOKENS:
                    yield flush()
                    names, ids, sizes = [], [], []
        if ids:
            yield flush()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, PIECES)
