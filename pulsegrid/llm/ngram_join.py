"""Similarity join of documents on their sets of word n-grams.

Two documents are linked when the Jaccard similarity of their sets reaches a
threshold.  The join is exact and proceeds in four steps:

1. Every text becomes a set of hashed n-grams; texts with equal sets are one
   set from here on, so exact copies cost nothing more.
2. An inverted index, dealt out by ranges of the hash, counts in how many sets
   each n-gram occurs.  N-grams of a single set can't be shared and are dropped.
   The others get a rank: rare ones first, one order for all sets.
3. Similar sets share an n-gram in the first quarter of that order.  Sets whose
   first quarter holds only n-grams of their own have no partner.
4. The remaining sets meet over their first n-grams, unless their sizes or short
   digests already show that they differ too much.  The partners of a set are
   stored in a prefix tree of their ranked n-grams, which the set traverses once:
   partners with the same beginning share its overlap, and a subtree goes as soon
   as its remaining lengths can't reach the threshold.

Groups of many similar sets don't produce all their pairs: each n-gram first
compares its sets with one of them, its hub, and then with a few more.  Only sets that
are still in different groups after that are compared further, and links count once
for two groups.

N-grams are told apart by 64 bits at first and by 32 bits and their block in the index,
so two unequal ones of very long texts may count as shared, a few in a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.llm.text import mix, shingle_sets, text_slices

NGRAM_WORDS = 5
PERCENT = 75
#: N-grams that one task of the inverted index holds on average.
BLOCK_NGRAMS = 1 << 20
#: Text bytes that a task turns into n-grams at once.
SLICE_BYTES = 1 << 20
#: Sets of an n-gram, its hubs, that all its others are compared with, by round.
HUBS = (1, 16)
#: Words of 64 bits that sum up a set's shared n-grams.
DIGEST_WORDS = 4
_TOP = (1 << 23) - 1


def _prefix(n, percent):
    """How many n-grams, in a common order, hold one of every similar set's."""
    return n - (percent * n + 99) // 100 + 1


def _set_ids(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D)), out=sums[1:])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text; a null id is one of its own."""
    return F.xxhash64(F.col(id_col).isNull(), id_col, F.col(text_col).isNull(), text_col)


def ngram_set_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = NGRAM_WORDS) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_id) of every row; equal sets have equal ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for _, data, ends in text_slices(batch.column(2), SLICE_BYTES):
                grams, offsets = shingle_sets(data, ends, words)
                sizes.append(np.diff(offsets))
                ids.append(_set_ids(grams, offsets))
            if sizes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(ids))],
                    ["doc_id", "row_key", "n_shingles", "set_id"])

    return (docs.select(F.col(id_col).cast("long"), _row_key(id_col, text_col), F.col(text_col).cast("string"))
            .mapInArrow(run, "doc_id long, row_key long, n_shingles long, set_id long"))


def by_place(values: np.ndarray) -> bytes:
    """The values' first bytes, then all second ones and so on, as those that agree compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_places(data: bytes, kind) -> np.ndarray:
    """The values that :func:`by_place` has packed."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class _Packer:
    """Collects (set, n-gram) entries and packs them into one blob a block.

    A blob holds the sets once, each with its size and its number of n-grams, and
    then the n-grams, which keeps an entry near the bytes of its n-gram.  The more
    blocks there are, the fewer n-grams a set has in each, so sizes and numbers are
    packed to compress well.
    """

    schema = "block long, sets binary, sizes binary, counts binary, grams binary"

    @staticmethod
    def pack(block, sets, sizes, grams, width) -> pa.RecordBatch:
        """Entries by set; ``block`` says where each goes."""
        order = np.argsort(block, kind="stable")
        block, sets, sizes, grams = (x[order] for x in (block, sets, sizes, grams))
        new = np.ones(len(block), bool)
        new[1:] = (block[1:] != block[:-1]) | (sets[1:] != sets[:-1])
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(block))).astype(np.uint32)
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        stop = np.append(first[1:], len(block))
        inner = np.searchsorted(at, np.append(first, len(block)))
        cut = lambda x, a, b: by_place(x[a:b])
        spans = list(zip(inner[:-1], inner[1:]))
        return pa.RecordBatch.from_arrays([
            pa.array(block[first].astype(np.int64)),
            pa.array([cut(sets[at], a, b) for a, b in spans], pa.binary()),
            pa.array([cut(sizes[at].astype(np.uint32), a, b) for a, b in spans], pa.binary()),
            pa.array([cut(counts, a, b) for a, b in spans], pa.binary()),
            pa.array([cut(grams.astype(width), a, b) for a, b in zip(first, stop)], pa.binary()),
        ], ["block", "sets", "sizes", "counts", "grams"])

    @staticmethod
    def unpack(table: pa.Table, width):
        """(sets, sizes, grams) by entry; a set that came from two tasks counts once."""
        read = lambda name, kind: [from_places(x, kind) for x in table.column(name).to_pylist()]
        sets, sizes, counts = (np.concatenate(read(*x)) for x in (("sets", np.int64), ("sizes", np.uint32), ("counts", np.uint32)))
        return sets, sizes, counts, np.concatenate(read("grams", width))


def _index(docs: DataFrame, text_col: str, words: int, blocks: int) -> DataFrame:
    """Every set's n-grams, packed by block of the hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries, packed = [], 0, np.zeros(0, np.int64)

        def flush():
            sets, sizes, grams = (np.concatenate(x) for x in zip(*held))
            grams, block = grams >> np.uint64(32), grams % np.uint64(blocks)
            return _Packer.pack(block, sets, sizes, grams, np.uint32)

        for batch in batches:
            for _, data, ends in text_slices(batch.column(0), SLICE_BYTES):
                grams, offsets = shingle_sets(data, ends, words)
                sizes, ids = np.diff(offsets), _set_ids(grams, offsets)
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                # A blob holds a set once, also if copies lie in several slices.
                once &= ~np.isin(ids, packed)
                packed = np.append(packed, ids[once])
                keep = np.repeat(once, sizes)
                held.append((np.repeat(ids, sizes)[keep], np.repeat(sizes, sizes)[keep], grams[keep]))
                entries += len(held[-1][0])
                if entries >= BLOCK_NGRAMS:
                    yield flush()
                    held, entries, packed = [], 0, packed[:0]
        if entries:
            yield flush()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, _Packer.schema)


def _shared_ngrams(index: DataFrame, blocks: int) -> DataFrame:
    """Rank the n-grams that several sets share, and pack them by set."""

    def run(table: pa.Table) -> pa.Table:
        sets, sizes, counts, grams = _Packer.unpack(table, np.uint32)
        once = np.zeros(len(sets), bool)
        once[np.unique(sets, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(sets)), counts)
        keep = once[owner]
        grams, owner = grams[keep], owner[keep]
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        times = np.diff(np.append(first, len(grams)))
        times = np.repeat(times, times)
        shared = times > 1
        grams, owner, times = grams[shared], owner[shared], times[shared]
        block = np.uint64(table.column("block")[0].as_py())
        name = mix((grams.astype(np.uint64) << np.uint64(32)) ^ block) >> np.uint64(24)
        rank = (np.minimum(times, _TOP).astype(np.uint64) << np.uint64(40)) | name
        order = np.argsort(owner, kind="stable")
        owner, rank = owner[order], rank[order]
        if not len(rank):
            return pa.table([pa.array([], x) for x in (pa.int64(), *[pa.binary()] * 4)], ["block", "sets", "sizes", "counts", "grams"])
        out = _Packer.pack(sets[owner].view(np.uint64) % np.uint64(blocks), sets[owner], sizes[owner], rank, np.uint64)
        return pa.Table.from_batches([out])

    return index.groupBy("block").applyInArrow(run, _Packer.schema)


def _digests(ranks: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each set, the parity of how many n-grams fall on each of its digest's bits.

    Two digests differ in no more bits than their sets differ in n-grams.
    """
    bit = np.uint64(1) << (ranks & np.uint64(63))
    word = (ranks >> np.uint64(6)) % np.uint64(DIGEST_WORDS)
    return [np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), offsets[:-1]).view(np.int64)
            for w in range(DIGEST_WORDS)]


def _candidate_sets(shared: DataFrame, percent: int) -> DataFrame:
    """(set_id, n, k, grams, d0, d1, ...): sets with a shared n-gram among their first ones.

    ``grams`` are the set's shared n-grams in rank order; the first ``k`` belong to
    the part in which every similar set has one of them.  The rest is their digest.
    """
    digest = [f"d{w}" for w in range(DIGEST_WORDS)]

    def run(table: pa.Table) -> pa.Table:
        sets, sizes, counts, ranks = _Packer.unpack(table, np.uint64)
        order = np.lexsort((ranks, np.repeat(sets, counts)))
        ranks = ranks[order]
        ids, first, back = np.unique(sets, return_index=True, return_inverse=True)
        n = sizes[first].astype(np.int64)
        total = np.bincount(back, counts, len(ids)).astype(np.int64)
        offsets = np.append(0, np.cumsum(total))
        k = np.minimum(_prefix(n, percent) - (n - total), total)
        keep = np.flatnonzero(k > 0)
        grams = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ranks.view(np.int64))).take(pa.array(keep))
        return pa.table([pa.array(ids[keep]), pa.array(n[keep]), pa.array(k[keep], pa.int32()), grams,
                         *(pa.array(x[keep]) for x in _digests(ranks, offsets))],
                        ["set_id", "n", "k", "grams", *digest])

    return shared.groupBy("block").applyInArrow(
        run, ", ".join(["set_id long, n long, k int, grams array<long>", *(f"{d} long" for d in digest)]))


def tree_overlaps(probe: np.ndarray, n: int, members: list[np.ndarray], sizes: np.ndarray,
                  percent: int = PERCENT) -> np.ndarray:
    """Which members' sets are similar to the probe's, by one walk over their prefix tree.

    Sets are sorted arrays of ranks; ``n`` and ``sizes`` are full set sizes.  The tree
    is held as the members in sorted order with the lengths of their common beginnings;
    a node is a run of members.  Ranks are read from the most frequent n-gram on, as
    copies differ in their rare ones.
    """
    paths = [x[::-1] for x in members]
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">i8").tobytes())
    paths, sizes = [paths[i] for i in order], np.asarray(sizes)[order]
    lengths = np.array([len(x) for x in paths])
    common = np.zeros(len(paths) + 1, np.int64)
    for i in range(1, len(paths)):
        m = min(lengths[i - 1], lengths[i])
        differ = paths[i - 1][:m] != paths[i][:m]
        common[i] = differ.argmax() if differ.any() else m
    found = np.zeros(len(paths), bool)
    stack = [(0, len(paths), 0, 0)]
    while stack:
        low, high, depth, overlap = stack.pop()
        end = lengths[low] if high - low == 1 else common[low + 1:high].min()
        part = paths[low][depth:end]
        at = np.minimum(np.searchsorted(probe, part), len(probe) - 1)
        overlap += int((probe[at] == part).sum())
        # 100 * overlap >= percent * union, with union = n + size - overlap.
        most = overlap + np.minimum(lengths[low:high].max() - end, len(probe) - overlap)
        if (100 + percent) * most < percent * (n + sizes[low:high].min()):
            continue
        if high - low == 1:
            found[low] = True
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1:high] == end)), high]
        stack += [(a, b, end, overlap) for a, b in zip(cuts, cuts[1:])]
    out = np.zeros(len(paths), bool)
    out[order] = found
    return out


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): groups that are linked by one of ``pairs`` (a, b, part_a, part_b) of similar sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n_a, n_b = (batch.column(k).to_numpy() for k in range(4))
            if not len(a):
                continue
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
            found = np.zeros(len(a), bool)
            for low, high in zip(first, np.append(first[1:], len(a))):
                members = [batch.column(5)[int(i)].values.to_numpy() for i in range(low, high)]
                found[low:high] = tree_overlaps(batch.column(4)[int(low)].values.to_numpy(), n_a[low], members, n_b[low:high], percent)
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(found)) for k in (6, 7)], ["a", "b"])

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("grams").alias(f"grams_{x}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .select("a", "b", "n_a", "n_b", "grams_a", "grams_b", "part_a", "part_b").mapInArrow(run, "a long, b long").distinct())


def _merged(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """(node, component): the group of every linked set, after ``links`` (a, b) between groups."""
    merged = connected_components(links)
    if groups is None:
        return merged
    new = merged.toDF("old", "new")
    moved = groups.join(new, groups.component == new.old, "left").select("node", F.coalesce("new", "component").alias("component"))
    # A group is named after one of its sets, so the sets without a group so far are all in ``merged``.
    return moved.union(merged).distinct().checkpoint()


def _labelled(posted: DataFrame, groups: DataFrame | None) -> DataFrame:
    """(gram, x, part): each set's group so far, at first the set itself."""
    if groups is None:
        return posted.withColumn("part", F.col("x.set_id"))
    return (posted.join(groups, F.col("x.set_id") == groups.node, "left")
            .select("gram", "x", F.coalesce("component", "x.set_id").alias("part")))


def _grouped_rows(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, part) of every row; linked rows have the same part."""
    ids = ngram_set_ids(docs, id_col, text_col, words).checkpoint()
    total = ids.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_NGRAMS))
    shared = _shared_ngrams(_index(docs, text_col, words, blocks), blocks)
    sets = _candidate_sets(shared, percent).checkpoint()

    # No pair shares more than what is left from its first common n-gram on, and it
    # differs in its unshared n-grams and in at least as many others as its digests do.
    digest = [f"d{w}" for w in range(DIGEST_WORDS)]
    posted = (sets.select("set_id", "n", *digest, F.size("grams").alias("shared"), F.posexplode(F.slice("grams", 1, F.col("k"))).alias("at", "gram"))
              .select("gram", F.struct("set_id", "n", (F.col("shared") - F.col("at")).alias("left"),
                                       (F.col("n") - F.col("shared")).alias("own"), *digest).alias("x")))
    differ = " + ".join(["x.own + y.own", *(f"bit_count(x.{d} ^ y.{d})" for d in digest)])
    near = F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) AND "
                  f"{100 + percent} * least(x.left, y.left) >= {percent} * (x.n + y.n) AND "
                  f"{100 + percent} * ({differ}) <= {100 - percent} * (x.n + y.n)")
    groups = None
    for turn, most in enumerate(HUBS):
        rows = _labelled(posted, groups)
        # At first all n-grams of a group choose the same hub, then each one its own.
        chance = F.xxhash64("x.set_id", F.col("gram") if turn else F.lit(0), F.lit(turn))
        hubs = (rows.withColumn("nth", F.row_number().over(Window.partitionBy("gram").orderBy(chance))).where(F.col("nth") <= most)
                .select("gram", F.col("x").alias("y"), F.col("part").alias("part_y")))
        pairs = (rows.join(hubs, "gram").where(near & F.expr("part <> part_y"))
                 .select(F.col("y.set_id").alias("a"), F.col("x.set_id").alias("b"), F.col("part_y").alias("part_a"), F.col("part").alias("part_b")).distinct())
        groups = _merged(groups, _links(pairs, sets, percent).checkpoint())

    # What is left are pairs of different groups; one of the two isn't in its n-gram's main group.
    rows = _labelled(posted, groups).checkpoint()
    main = (rows.groupBy("gram", "part").agg(F.count(F.lit(1)).alias("c")).groupBy("gram")
            .agg(F.max_by("part", F.struct("c", "part")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    rows = rows.join(main, "gram").select("gram", "x", "part", (F.col("part") == F.col("main")).alias("inner"))
    other = rows.select("gram", F.col("x").alias("y"), F.col("part").alias("part_y"), F.col("inner").alias("inner_y"))
    pairs = (rows.where("NOT inner").join(other, "gram").where(near & F.expr("part <> part_y AND (inner_y OR part < part_y)"))
             .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"), F.col("part").alias("part_a"), F.col("part_y").alias("part_b")).distinct())
    groups = _merged(groups, _links(pairs, sets, percent).checkpoint())

    return (ids.join(groups, ids.set_id == groups.node, "left")
            .select("doc_id", "row_key", "n_shingles", F.coalesce("component", "set_id").alias("part")))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at least ``percent``
    per cent Jaccard similarity reach, the document itself included.  A text without
    words, or null, has no shingles and no links.  Rows without a doc_id keep a null
    component unless linked rows have an id.  Repeated rows give repeated rows.
    """
    labelled = _grouped_rows(docs, id_col, text_col, words, percent)
    least = labelled.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("least"))
    return (labelled.join(least, "part", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of linked rows: one with the smallest id, null last.

    Rows without words have no links; those that repeat an id and text count once.
    """
    # A text without words is a group of its own.
    group = [F.col("n_shingles") > 0, F.when(F.col("n_shingles") > 0, F.col("part")).otherwise(F.col("row_key"))]
    chosen = (_grouped_rows(docs, id_col, text_col, words, percent).groupBy(*group)
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least")).select("least.row_key"))
    turn = F.row_number().over(Window.partitionBy("row_key").orderBy(F.xxhash64("document")))
    once = docs.select(F.struct(*docs.columns).alias("document"), _row_key(id_col, text_col).alias("row_key")).withColumn("turn", turn).where("turn = 1")
    return once.join(chosen, "row_key", "left_semi").select("document.*")
