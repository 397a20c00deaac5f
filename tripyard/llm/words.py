"""Words of many texts at once, as numpy arrays over one Arrow batch.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of them are single bytes in UTF-8, so a
batch of texts is cut, lower-cased and hashed as one byte array, with no
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 512

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(20240607))
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES[SPACE] = 0
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: byte ranges, and for text ``i`` the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes in every batch."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lo = int(self.starts[0])
        data = self.data[lo:]
        gaps = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(len(data)) - np.repeat(self.starts - lo, gaps)
        powers = np.cumprod(np.full(int(gaps.max()), BASE, np.uint64))
        return mix(np.add.reduceat(BYTE_CODES[data] * powers[place], self.starts - lo))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Words of the texts between ``bounds``; a word is also cut before every byte marked in ``cuts``."""
    inside = ~SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    finishes[edges[1:] - 1] = inside[edges[1:] - 1]
    if cuts is not None:
        begins |= cuts
        finishes[:-1] |= cuts[1:]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))


def chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``most`` bytes of text, or one longer text, and few rows each.

    Working arrays are several times as large as the text they describe;
    slices keep them small however long the texts of a batch are.
    """
    _, bounds = text_bytes(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, min(lo + CHUNK_ROWS, int(np.searchsorted(bounds, bounds[lo] + most, side="right")) - 1))
        yield batch.slice(lo, hi - lo)
        lo = hi


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles of each text, sorted, and where each text's set begins.

    A text with fewer words has its whole word sequence as its one
    shingle; a text without words has an empty set.
    """
    hashes = words.hashes()
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(hashes) - size + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for i in range(size):
        if n > 0:
            rolled += hashes[i : i + n] * weights[i]
    rolled = mix(rolled)
    sets = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= size:
            sets.append(np.unique(rolled[lo : hi - size + 1]))
        elif hi > lo:
            short = (hashes[lo:hi] * weights[: hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets) if sets else rolled, np.cumsum([0, *map(len, sets)])
