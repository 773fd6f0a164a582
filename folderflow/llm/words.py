"""Words and word shingles of whole text columns, as numpy arrays over UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Those six never occur inside a multi-byte UTF-8
character, so words can be cut and hashed on the Arrow buffer of a text column
without creating one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_random = np.random.default_rng(20240301)
_BYTE_CODES = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWERED_CODES = _BYTE_CODES[_LOWER]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, text: str = "text", slice_bytes: int = SLICE_BYTES,
                max_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``slice_bytes`` of text each.

    Working memory then follows the slice (or the longest single text), not
    the number of rows Spark puts into a batch.
    """
    _, offsets = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + max_rows, batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the index of its first word.

    The third array has one entry more than there are rows. ``between`` tells for
    each of the 256 bytes whether it separates words.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(between[data], out=inside[:-1])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    codes = (_LOWERED_CODES if lower else _BYTE_CODES)[data[within + np.repeat(starts, lengths)]]
    return mix(np.add.reduceat(codes * powers[within], first))


def shingle_hashes(words: np.ndarray, first_word: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each row's first shingle.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle. Repeats within a row are kept.
    """
    counts = np.diff(first_word)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(n)))
    row = np.repeat(np.arange(len(counts)), n)
    at = np.arange(first[-1]) - first[row] + first_word[row]
    length = np.minimum(counts, size)[row]
    hashes = length.astype(np.uint64)
    for k in range(size):
        here = k < length
        word = words[np.where(here, at + k, at)] if len(at) else words[:0]
        hashes = np.where(here, mix(hashes * _STEP + word), hashes)
    return hashes, first
