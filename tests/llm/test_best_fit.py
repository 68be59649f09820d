"""Packing into as few sequences as possible, on rows made up for these tests."""

import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsegrid.llm import best_fit
from pulsegrid.llm.queries import tokenizer_file


def fewest(sizes, context):
    """The fewest sequences for a few documents, by trying every set for the largest one."""

    @lru_cache(None)
    def best(left):
        if not left:
            return 0
        found = len(left)
        for mask in range(1 << (len(left) - 1)):
            chosen = [i for i in range(len(left) - 1) if mask >> i & 1]
            if left[-1] + sum(left[i] for i in chosen) <= context:
                found = min(found, 1 + best(tuple(x for i, x in enumerate(left[:-1]) if i not in chosen)))
        return found

    return best(tuple(sorted(sizes)))


def planned(sizes, context):
    plan = best_fit.plan_sequences(np.bincount(sizes, minlength=context + 1))
    assert sorted(x for parts, times in plan for s, n in parts for x in [s] * n * times) == sorted(sizes)
    assert all(sum(s * n for s, n in parts) <= context for parts, _ in plan)
    return sum(times for _, times in plan)


def test_plans_against_all_packings():
    rng, worse = random.Random(2), 0
    for _ in range(250):
        context = rng.choice([10, 20, 30])
        sizes = [rng.randint(1, context) for _ in range(rng.randint(1, 8))]
        worse += planned(sizes, context) - fewest(sizes, context)
    assert worse <= 2


def test_fixed_sets_belong_to_a_best_packing():
    rng, seen = random.Random(5), set()
    for _ in range(400):
        context = rng.choice([12, 20, 31])
        sizes = [rng.randint(context // 5, context) for _ in range(rng.randint(1, 8))]
        size = rng.choice(sizes)
        chosen = best_fit.dominant_set(np.bincount(sizes, minlength=context + 1), size)
        if chosen:
            rest = list(sizes)
            for x in chosen:
                rest.remove(x)
            assert size in chosen and sum(chosen) <= context
            assert 1 + fewest(rest, context) == fewest(sizes, context)
            seen.add(len(chosen))
    assert seen == {1, 2, 3}


def test_many_documents_fill_their_sequences():
    counts = np.random.default_rng(1).integers(0, 50, 4097) * 1000
    counts[[0, 1]] = 0, 10 ** 9
    plan = best_fit.plan_sequences(counts)
    total = int((counts * np.arange(4097)).sum())
    assert sum(times for _, times in plan) <= 1.001 * -(-total // 4096)


@pytest.mark.parametrize("parts", [1, 7])
def test_pieces_hold_the_plain_ids(spark, parts):
    rng = random.Random(parts)
    texts = [None, "", "\n", "one", "one", "word, " * 9000, "end " * 4095] + [" ".join(rng.choices(["a", "bc", "def.", "G"], k=rng.randint(1, 3000))) for _ in range(60)]
    rows = [(i, x, i) for i, x in enumerate(texts)] + [(3, "one", 0), (None, "none", 0)]
    # The clashing columns stay out of the way.
    table = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(parts)
    got = best_fit.pack_best_fit(table, tokenizer_file(), context=1024).toPandas()
    assert len(got.groupby(["sequence_id", "offset"])) == len(got)
    for _, x in got.sort_values("offset").groupby("sequence_id"):
        assert list(x.offset) == list(x.length.cumsum() - x.length) and x.length.sum() <= 1024
    plain, want = Tokenizer.from_file(tokenizer_file()), []
    for i, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 1024):
            want.append((-1 if i is None else i, k // 1024, k, len(ids[k:k + 1024]), zlib.crc32(np.array(ids[k:k + 1024], "<u4").tobytes())))
    got["doc_id"] = got.doc_id.fillna(-1).astype(int)
    assert sorted(map(tuple, got[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist())) == sorted(want)
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 1024) + 1


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_best_fit(table, tokenizer_file()).count() == 0
