"""Whole columns of text as numpy arrays of bytes, words and word shingles.

A batch of texts stays one UTF-8 byte array with the offsets of its rows, so words and
shingles of all rows are found and hashed together, with no Python object per word. A
word is a run of characters other than space and the control characters 9 to 13; both
kinds are single bytes in UTF-8. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """The first n powers of the hash base and of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.ones((2, size), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers[:, :n]


class Texts(NamedTuple):
    """UTF-8 bytes of several texts; text i is data[offsets[i]:offsets[i + 1]]."""
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of several texts in order; text i has words[first[i]:first[i + 1]]."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def as_texts(column: pa.Array) -> Texts:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about size bytes of text, so that memory stays bounded."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def find_words(texts: Texts) -> Words:
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[texts.data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # a word also ends where its text does
    edges = texts.offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


class SpanHashes:
    """64-bit hashes of any parts of data, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverses = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each data[start:end], equal for equal bytes wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def rolling(self, size: int) -> np.ndarray:
        """A hash of size bytes from every place that has as many."""
        return (self.sums[size:] - self.sums[:-size]) * self.inverses[:len(self.sums) - size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHashes(data).of(starts, ends)


def hash_shingles(word_hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of k words of each text, and the text of each run.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(first)
    per_text = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    text_of = np.repeat(np.arange(len(counts)), per_text)
    begins = np.arange(len(text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[text_of]
    ends, padded = first[text_of + 1], np.append(word_hashes, np.zeros(k, np.uint64))
    hashes = np.zeros(len(begins), np.uint64)
    for j in range(k):
        word = padded[begins + j]
        if j:
            word = np.where(begins + j < ends, word, np.uint64(0))
        hashes = mix(hashes * _BASE + word + np.uint64(j + 1))
    return hashes, text_of
