"""Alignment of two tokenizers, on texts made up for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsegrid.llm import alignment
from pulsegrid.llm.queries import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_alignment(rows):
    """Groups and links of whole texts, by comparing all tokens."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    bytes_a = lambda i: bytes(alphabet[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, read):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(read(i))))
            at = out[-1][2]
        return out, b"".join(map(read, ids))

    found, counts = [], Counter()
    for doc_id, text in rows:
        groups, links = [], []
        if text:
            (x, joined_a), (y, joined_b) = spans(a.encode(" " + text, add_special_tokens=False).ids, bytes_a), spans(b.encode(text), bytes_b)
            if joined_a == joined_b == f" {text}".encode():
                low = 0
                for end in sorted({t[2] for t in x} & {t[2] for t in y}):
                    groups.append(tuple([t for t in z if low <= t[1] < end] for z in (x, y)))
                    low = end
                links = [(s[0], t[0]) for g in groups for s in g[0] for t in g[1] if s[1] < t[2] and t[1] < s[2]]
        counts.update(links)
        found.append((doc_id, groups, links))
    most = defaultdict(int)
    for (_, t), n in counts.items():
        most[t] = max(most[t], n)
    for doc_id, groups, links in found:
        told = ";".join("|".join(",".join(str(t[0]) for t in side) for side in g) for g in groups)
        yield (doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(told.encode()).hexdigest() if told else "")


def test_figures_match_whole_texts(spark):
    rng = random.Random(4)
    words = ["the", "The", "café", "café", "don't", "x\ny", "1234", "中文", "end.", "(a)", "\U0001f600", "<s>", "</s>", "<|endoftext|>", "<0x0A>", "\tq", "a\r\nb", "unhappiness"]
    texts = [None, "", " ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "\n", "▁", "a ▁b", "x　y", "x  y", "\x00", "a\n\n\nb", " ", "word " * 50, "a\tb\t c"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["".join(rng.choices([*words, " ", "  ", "\n"], k=rng.randint(1, 30))) for _ in range(60)]
    rows = [*enumerate(texts), (3, "a"), (None, "the end.")]
    table = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, text string, pairs string").repartition(3)
    key = lambda r: (r[0] is None, *r[(r[0] is None):])
    got = sorted(map(tuple, alignment.align_tokenizers(table, *FILES).collect()), key=key)
    assert got == sorted(plain_alignment(rows), key=key)


def test_forgotten_words_are_aligned_again(spark, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 2)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20)
    rows = [(i, f"one two three w{i % 7} end") for i in range(40)]
    got = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), *FILES).collect()
    assert sorted(map(tuple, got)) == sorted(plain_alignment(rows))


def test_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_whole_texts_are_forgotten_by_their_links(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 200)
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = alignment.WordAligner(a.read(), b.read())
    held = []
    for k in range(6):
        aligner.numbers(pa.array([f"{k}  " + "word " * 120 + "end"]))
        held.append(len(aligner.links))
    assert max(held) < 3 * held[0]
