"""Token ids of whole text columns, by a public tokenizer file.

Tokenizers that drop white space encode each blank-separated chunk on its own, and
a corpus repeats most chunks.  Each Python worker therefore encodes a chunk once and
looks it up from then on, in later tasks too; the ids equal those of the whole text.
Tokenizers that keep white space encode whole texts.

The file is read where the job is planned and travels with the tasks, so that neither
it nor this package needs to lie on the executors.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Callable
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks that a worker remembers before it starts anew, about 150 MB.
REMEMBERED = 500_000
#: New chunks that are encoded as one text.
JOINED = 256


def worker_object(key: str, make: Callable):
    """``make()``, called once in a Python worker and kept for its later tasks.

    Tasks get functions by value, so their own modules' variables don't last.
    """
    kept = vars(sys.modules.setdefault("_kept_by_worker", ModuleType("_kept_by_worker")))
    if key not in kept:
        kept[key] = make()
    return kept[key]


class ChunkEncoder(dict):
    """Encodes texts with a tokenizer, given as the text of its file."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        ids = lambda x: self.tokenizer.encode(x, add_special_tokens=False).ids
        self.drops_blanks = all(ids(f"{x}a{x}{x}b{x}") == ids("a") + ids("b") for x in " \n")
        self.forget()

    def forget(self):
        self.clear()
        self.new, self.parts = [], []
        self.offsets, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.new.append(chunk)
        return number

    def _learn(self):
        step = JOINED if self.drops_blanks else 1
        texts = [" ".join(self.new[k:k + step]) for k in range(0, len(self.new), step)]
        sizes = []
        for k, text in enumerate(self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            chunks = self.new[k * step:(k + 1) * step]
            # A token belongs to the chunk in which it starts.
            starts = np.cumsum([0, *(len(x) + 1 for x in chunks)])
            at = np.fromiter((x[0] for x in text.offsets), np.int64, len(text))
            sizes.append(np.diff(np.searchsorted(at, starts)))
            self.parts.append(np.array(text.ids, np.uint32))
        self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(np.concatenate(sizes)))
        self.ids, self.parts = np.concatenate([self.ids, *self.parts]), []
        self.new = []

    def numbers(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Chunk numbers of all texts, and each text's offsets into them."""
        # Whole texts seldom repeat, so they aren't remembered.
        if len(self) > REMEMBERED or not self.drops_blanks:
            self.forget()
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        if self.drops_blanks:
            split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            chunks, offsets = split.flatten(), split.offsets.to_numpy().astype(np.int64)
        else:
            chunks, offsets = texts, np.arange(len(texts) + 1)
        coded = chunks.dictionary_encode()
        known = np.fromiter(map(self.__getitem__, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        if self.new:
            self._learn()
        return known[coded.indices.to_numpy()], offsets - offsets[0]

    def lengths(self, texts: pa.Array | list[str | None]) -> np.ndarray:
        """Number of ids of each text; none for null."""
        if not len(texts):
            return np.zeros(0, np.int64)
        numbers, offsets = self.numbers(texts)
        sums = np.append(0, np.cumsum(np.diff(self.offsets)[numbers]))
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and each text's offsets."""
        numbers, offsets = self.numbers(texts)
        sizes = np.diff(self.offsets)[numbers]
        ends = np.append(0, np.cumsum(sizes))
        at = np.arange(ends[-1]) + np.repeat(self.offsets[numbers] - ends[:-1], sizes)
        return self.ids[at], ends[offsets]


def shared_encoder(path: str) -> Callable[[], ChunkEncoder]:
    """A function for tasks: the encoder of the tokenizer file that all tasks of a worker share."""
    with open(path, encoding="utf-8") as file:
        model = file.read()
    key = f"{os.path.basename(path)}-{zlib.crc32(model.encode())}"
    return lambda: worker_object(key, lambda: ChunkEncoder(model))


def text_runs(batch: pa.RecordBatch, column: int, size: int = 2 << 20):
    """Cut a batch into runs of rows with about ``size`` bytes of text: (rows, texts)."""
    texts = batch.column(column)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = min(len(texts), int(np.searchsorted(ends, before + size)) + 1)
        yield slice(low, high), texts[low:high]
        low = high
