"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
texts can be cut for both; between two such places lies a group of tokens that belong
together.  Tokens of a group whose bytes overlap are linked, and how often two ids are
linked in the whole corpus tells which of them stand for the same thing.

Blank-separated words are aligned once and looked up from then on, as no token of
either tokenizer reaches over the blank after a word.  The corpus-wide counts go back
to blocks of documents with only the pairs that occur there, so that no task needs
them all.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tokens import text_runs, worker_object
from pulsegrid.session import scratch_path

#: Text bytes of a block of documents; a longer text makes a block of its own.
BLOCK_BYTES = 4 << 20
#: Links that a worker remembers before it starts anew, with their words about 50 MB.
#: Texts that are aligned as a whole count with all their links.
REMEMBERED = 500_000
#: New words that are aligned as one text.
JOINED = 256
_SPACE = "[\\s\\v\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{2581}]"
#: Texts with such blanks aren't cut into words.
_UNEVEN = rf"^{_SPACE}|{_SPACE}\z|{_SPACE}{_SPACE}"


def common_groups(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, slice, slice]]:
    """Cut two lists of tokens where tokens of both end: (end, tokens of a, tokens of b)."""
    at_a, at_b = ({end: i for i, end in enumerate(ends)} for ends in (ends_a, ends_b))
    a = b = 0
    for end in sorted(at_a.keys() & at_b.keys()):
        yield end, slice(a, at_a[end] + 1), slice(b, at_b[end] + 1)
        a, b = at_a[end] + 1, at_b[end] + 1


def overlaps(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of tokens of one group whose bytes overlap."""
    i = j = 0
    while i < len(ends_a):
        yield i, j
        a, b = ends_a[i], ends_b[j]
        i, j = i + (a <= b), j + (b <= a)


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordAligner(dict):
    """Aligns words, numbered in the order in which they came.

    ``model_a`` is the text of a byte-level tokenizer file, ``model_b`` the bytes of a
    SentencePiece model that puts a blank before a text.
    """

    def __init__(self, model_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(model_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model_b)
        alphabet = byte_level_alphabet()
        pieces = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(alphabet[c] for c in x) if all(c in alphabet for c in x) else x.encode() for x in pieces]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)]
        if any(re.search(r"\S ", x.decode(errors="ignore")) for x in self.bytes_a + self.bytes_b):
            raise ValueError("a token reaches over the blank after a word")
        self.forget()

    def forget(self):
        self.clear()
        # The empty word is never aligned: it stands for texts without words and those that aren't cut.
        self[""] = 0
        self.new, self.told = [], [""]
        self.n_a, self.n_b, self.n_groups, self.n_links = (array("q", [x]) for x in (0, 0, -1, 0))
        self.links = array("q")

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.told) + len(self.new)
        self.new.append(word)
        return number

    def _tokens(self, text: str):
        """Ids and ends of both tokenizers, or None if their bytes aren't those of the text."""
        ids_a, ids_b, plain = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text, num_threads=1), f" {text}".encode()
        bytes_a, bytes_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if b"".join(bytes_a) == plain == b"".join(bytes_b):
            return ids_a, list(accumulate(map(len, bytes_a))), ids_b, list(accumulate(map(len, bytes_b)))

    def align(self, words: list[str]) -> int:
        """Align the words, or one whole text, and return the last one's number; -1 groups mark different bytes."""
        found = self._tokens(" ".join(words))
        if found is None and len(words) > 1:
            return [self.align([x]) for x in words][-1]
        groups, told, n_a, n_b = 0, [], 0, 0
        ids_a, ends_a, ids_b, ends_b = found or ([], [], [], [])
        bounds = iter([*accumulate(len(x.encode()) + 1 for x in words)])
        stop, held = next(bounds), len(self.links)

        def store(groups):
            self.told.append(";".join(told))
            for kept, n in ((self.n_a, n_a), (self.n_b, n_b), (self.n_groups, groups), (self.n_links, len(self.links) - held)):
                kept.append(n)

        if found is None:
            store(-1)
        for end, a, b in common_groups(ends_a, ends_b):
            a_ids, b_ids = ids_a[a], ids_b[b]
            told.append(f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}")
            self.links.extend((a_ids[i] << 32) + b_ids[j] for i, j in overlaps(ends_a[a], ends_b[b]))
            groups, n_a, n_b = groups + 1, n_a + len(a_ids), n_b + len(b_ids)
            if end == stop:
                store(groups)
                groups, told, n_a, n_b, held, stop = 0, [], 0, 0, len(self.links), next(bounds, None)
        return len(self.told) - 1

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, and each text's offsets into them; none if the bytes differ."""
        if len(self.links) > REMEMBERED:
            self.forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        coded, offsets = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        known = np.fromiter(map(self.__getitem__, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        for k in range(0, len(self.new), JOINED):
            self.align(self.new[k:k + JOINED])
        self.new = []
        words = known[coded.indices.to_numpy()]
        parts = [words[a:b] for a, b in zip(offsets, offsets[1:])]
        # Texts whose words don't keep their bytes are looked at as a whole.
        odd = np.flatnonzero(whole | (np.add.reduceat(np.array(self.n_groups)[words] < 0, offsets[:-1]) > 0))
        for i in odd.tolist():
            number = self.align([texts[i].as_py()]) if len(texts[i].as_py()) else -1
            parts[i] = np.array([number] if number >= 0 and self.n_groups[number] > 0 else [], np.int64)
        return np.concatenate(parts), np.append(0, np.cumsum([len(x) for x in parts]))


_BLOCK = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, sha array<string>, "
          "words binary, ends binary, links binary, link_ends binary, pairs array<long>, counts array<long>")
_DOCS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums between successive ``ends``, which begin with 0."""
    return np.diff(np.append(0, np.cumsum(values))[ends])


def aligned_blocks(docs: DataFrame, model_a: str, model_b: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a block of documents: their figures, words, and how often they link each pair of ids."""
    key = f"align-{zlib.crc32(model_a.encode())}-{zlib.crc32(model_b)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_object(key, lambda: WordAligner(model_a, model_b))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in text_runs(batch, 1, BLOCK_BYTES):
                words, ends = aligner.numbers(texts)
                figures = [_sums(np.array(x)[words], ends) for x in (aligner.n_a, aligner.n_b, aligner.n_groups, aligner.n_links)]
                told = [";".join(map(aligner.told.__getitem__, words[a:b].tolist())) for a, b in zip(ends, ends[1:])]
                sha = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in told]
                used, words, times = np.unique(words, return_inverse=True, return_counts=True)
                sizes = np.array(aligner.n_links)
                first = (np.cumsum(sizes) - sizes)[used]
                sizes = sizes[used]
                at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
                pairs, links = np.unique(np.array(aligner.links, np.int64)[at], return_inverse=True)
                counts = np.bincount(links, np.repeat(times, sizes), len(pairs)).astype(np.int64)
                one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), one(batch.column(0)[rows]), *(one(pa.array(x, pa.int64())) for x in figures), one(pa.array(sha, pa.string())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (words.astype(np.uint32), ends.astype(np.int64), links.astype(np.uint32),
                                                                      np.append(0, np.cumsum(sizes)).astype(np.int64))),
                     one(pa.array(pairs)), one(pa.array(counts))], [x.split()[0] for x in _BLOCK.split(", ")])
                block += 1

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, _BLOCK)


def link_counts(blocks: DataFrame) -> DataFrame:
    """(pair, total, best): links of each pair of ids in the corpus, and whether no other id has more with its second one.

    A second id has at most as many pairs as the first tokenizer has ids.
    """
    totals = (blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x"))
              .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("total")))
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    return totals.withColumn("best", (F.col("total") == most).cast("long"))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures of every document's alignment.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).
    ``n_best`` are links that no other id of the first tokenizer beats for their second
    id, ``count_sum`` adds up the corpus-wide counts of all links, and the digest is of
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those whose bytes a tokenizer
    changes, have zeros and an empty digest.  Repeated rows count each.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        model_a, model_b = a.read(), b.read()
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "aligned-blocks")
    aligned_blocks(docs, model_a, model_b, id_col, text_col).write.parquet(path)
    blocks = spark.read.parquet(path)
    asked = blocks.select("block", F.explode("pairs").alias("pair")).join(link_counts(blocks), "pair")
    # A block's own pairs, in the order in which it has them.
    known = asked.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "total", "best"))).alias("known"))
    known = known.select("block", F.col("known.total").alias("total"), F.col("known.best").alias("best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                read = lambda name, kind: np.frombuffer(row[name].as_py(), kind)
                words, ends, links, link_ends = read("words", np.uint32), read("ends", np.int64), read("links", np.uint32), read("link_ends", np.int64)
                added = []
                for name in ("best", "total"):
                    values = row[name].values.to_numpy() if row[name].is_valid else np.zeros(0, np.int64)
                    added.append(pa.array(_sums(_sums(values[links], link_ends)[words], ends)))
                flat = [row[name].values for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays([*flat, *added, row["sha"].values], [x.split()[0] for x in _DOCS.split(", ")])

    return blocks.drop("pairs", "counts").join(known, "block", "left").mapInArrow(run, _DOCS)
