"""Words and their hashes, for whole Arrow batches of texts at once.

A word is a run of characters other than space and the control characters
tab to carriage return; A-Z count as a-z.  Texts are read as UTF-8 bytes, so no
Python object is made for a word: one polynomial hash runs over the bytes of a
batch and each word's hash is the difference of two of its running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows with about ``limit`` bytes each.

    Yields (first row, bytes, offsets); a null text has no bytes.  A text longer
    than the limit makes a slice of its own and is never cut.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def _power(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice, and the offsets of each row's words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BLANK[data]
    # A text's end also ends its last word.
    edge = inside[1:] != inside[:-1]
    starts, stops = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    cuts = ends[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts, stops = np.sort(np.append(starts, cuts)), np.sort(np.append(stops, cuts))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, ends)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, with the row it belongs to.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    counts = np.diff(offsets)
    weights = mix(np.arange(1, size + 2, dtype=np.uint64) * _BASE) | np.uint64(1)
    long = np.maximum(counts - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), long)
    first = np.arange(long.sum()) + np.repeat(offsets[:-1] - (np.cumsum(long) - long), long)
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total += words[k:k + len(total)] * weights[k]
    total = total[first]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        whole[has] += words[offsets[short[has]] + k] * weights[k]
    whole += counts[short].astype(np.uint64) * weights[size]
    return np.append(mix(total), mix(whole)), np.append(rows, short)


def shingle_sets(data: np.ndarray, ends: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row of a slice, sorted, and each row's offsets."""
    hashes, rows = shingle_hashes(*word_hashes(data, ends), size)
    # Rows fill the top bits, so that one plain sort groups and orders them.
    shift = np.uint64(max(1, len(ends).bit_length()))
    order = np.argsort((rows.astype(np.uint64) << (np.uint64(64) - shift)) | (hashes >> shift))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(ends)))
