"""Exact top-k search by inner product.

Blocks of queries meet shards of vectors.  Within a shard, vectors come by
descending length, so that a query is done once its best scores exceed what the
remaining lengths allow.  For the others a singular value decomposition turns the
shard so that the first few components carry most of each product; a partial sum
over them plus the Cauchy-Schwarz bound of the rest rules out most vectors.  What
remains is scored exactly in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
QUERY_BLOCK = 2048
SHARD = 16384
_CHUNK = 1024
_HEAD = 16


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, v): components floor(scale * x).

    Vectors that are null or have a null or non-finite component take no part, nor do
    rows without an id.  Of rows with the same id, the greatest vector counts.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & finite)
            .groupBy(F.col(id_col).cast("long").alias("vec_id"))
            .agg(F.max(F.transform(x, lambda c: F.floor(c * scale).cast("long"))).alias("v")))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Rows as float64, which holds integer products below 2**53 exactly; short vectors end in zeros."""
    column = table.column("v").combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int):
    """The ``top`` best (score, id) of each query in a shard."""
    norms = np.sqrt((vectors * vectors).sum(1))
    order = np.lexsort((ids, -norms))
    vectors, ids, norms = vectors[order], ids[order], norms[order]
    turn = np.linalg.svd(vectors.T @ vectors)[0]
    turned, asked = vectors @ turn, queries @ turn
    head = min(_HEAD, vectors.shape[1])
    rest = lambda x: np.sqrt((x[:, head:] ** 2).sum(1))
    rest_v, rest_q, lengths = rest(turned), rest(asked), np.sqrt((queries * queries).sum(1))
    # Bounds are floats; the slack keeps them on the safe side.
    slack = 1 + 1e-9 * norms[0] * lengths
    best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
    least = np.full(len(queries), -np.inf)
    for low in range(0, len(vectors), _CHUNK):
        part = slice(low, low + _CHUNK)
        open_ = np.flatnonzero(lengths * norms[low] + slack >= least)
        if not len(open_):
            break
        most = asked[open_, :head] @ turned[part, :head].T + np.outer(rest_q[open_], rest_v[part])
        hopeful = most + slack[open_, None] >= least[open_, None]
        near = np.flatnonzero(hopeful.any(1))
        scores = queries[open_[near]] @ vectors[part].T
        hopeful = hopeful[near] & (scores >= least[open_[near], None])
        for row, q in enumerate(open_[near]):
            at = np.flatnonzero(hopeful[row] & (ids[part] != query_ids[q]))
            if len(at):
                score, name = np.append(best[q][0], scores[row, at]), np.append(best[q][1], ids[part][at])
                keep = np.lexsort((name, -score))[:top]
                best[q] = score[keep], name[keep]
                if len(keep) == top:
                    least[q] = score[keep[-1]]
    return best


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's best inner products.

    ``vectors`` has vec_id and v, as ``whole_vectors`` returns them; a query doesn't
    find itself.  Equal scores go by the smaller vec_id.  Fewer candidates give fewer
    rows.  Both sides are copied in blocks only: a vector once for 2,048 queries.
    """
    vectors = vectors.checkpoint()
    n, asked, width = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1)), F.max(F.size("v"))).first()
    shards, blocks, width = -(-n // SHARD) or 1, -(-asked // QUERY_BLOCK) or 1, width or 0
    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(shard) and width:
            names = queries.column("vec_id").to_numpy()
            found = [(q, i, s) for q, (scores, ids) in zip(names, _search(
                _matrix(queries, width), names, _matrix(shard, width), shard.column("vec_id").to_numpy(), top))
                for s, i in zip(scores, ids)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(np.array(x, np.int64)) for x in columns], ["query_id", "vec_id", "score"])

    queries = vectors.where(is_query).select("vec_id", "v", place(blocks, 1).alias("block"), every(shards).alias("shard"))
    others = vectors.select("vec_id", "v", every(blocks).alias("block"), place(shards, 2).alias("shard"))
    found = (queries.groupBy("block", "shard").cogroup(others.groupBy("block", "shard"))
             .applyInArrow(run, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
