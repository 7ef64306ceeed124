"""Vectorised hashing of words and byte strings over whole batches of texts.

Python tasks receive texts as Arrow columns.  The helpers here read the column's bytes in
place and hash every word, or every run of ``k`` bytes, with a handful of numpy passes, so a
task spends no interpreter time per word.

Hashes are 64-bit polynomial hashes over random byte values (sums modulo 2**64, finished by a
mixer).  They depend only on the content, never on the process, so different executors agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 3
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 19
"""Texts are hashed in slices of about this many bytes; one longer text forms its own slice."""

_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + (1 << 16)), base, dtype=np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the splitmix64 finisher)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`range_hashes` takes the hash of any byte range."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * _powers_of(BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hashes of the byte ranges ``[starts, ends)``."""
    inverse = _powers_of(BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class TextSlice:
    """Consecutive rows of a text column: their joined bytes and each row's byte offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string or binary column into slices of whole rows; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    joined = column.buffers()[2]
    data = np.frombuffer(joined, dtype=np.uint8) if joined is not None and joined.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_hashes(rows: TextSlice, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every row, with A-Z lower-cased; words never cross rows.

    Returns the hashes in text order and, per row, where its words begin in them (one more
    entry closes the last row).
    """
    lowered = ASCII_LOWER[rows.data]
    inside = ~separators[lowered]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = rows.offsets[:-1][rows.offsets[:-1] < len(inside)]
    begins[row_starts] = inside[row_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    row_ends = rows.offsets[1:][rows.offsets[1:] > 0] - 1
    ends[row_ends] = inside[row_ends]
    starts = np.flatnonzero(begins)
    hashes = range_hashes(prefix_sums(lowered), starts, np.flatnonzero(ends) + 1)
    return hashes, np.searchsorted(starts, rows.offsets)


@dataclass
class Shingles:
    """Word shingles of consecutive rows: hashes in text order and each row's bounds in them."""

    hashes: np.ndarray
    bounds: np.ndarray
    first_word: np.ndarray
    """Index of each shingle's first word, or -1 where a short row's whole text is one shingle."""

    def rows(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Per row, the sorted distinct ``values`` of its shingles."""
        for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            yield np.unique(values[a:b])


def word_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> Shingles:
    """Hash every run of ``size`` words.

    A row with fewer words, but not none, has one shingle: its whole word sequence.
    """
    n_words = np.diff(bounds)
    counts = np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(n_words.dtype))
    row_bounds = np.concatenate([[0], np.cumsum(counts)])
    first_word = np.arange(row_bounds[-1]) + np.repeat(bounds[:-1] - row_bounds[:-1], counts)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    hashes = np.zeros(len(first_word), dtype=np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(BASE) + padded[first_word + k]
    for row in np.flatnonzero((n_words > 0) & (n_words < size)):
        h = int(n_words[row])
        for word in words[bounds[row] : bounds[row + 1]].tolist():
            h = (h * BASE + word) % (1 << 64)
        hashes[row_bounds[row]] = h
        first_word[row_bounds[row]] = -1
    return Shingles(mix(hashes), row_bounds, first_word)
