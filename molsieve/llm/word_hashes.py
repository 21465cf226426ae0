"""Vectorised words of UTF-8 texts: 64-bit word hashes and shingle sets, for use inside Arrow batches.

A word is a run of characters other than the ASCII white space characters
(blank, tab, line feed, vertical tab, form feed, carriage return). All work is
done on the byte buffer of a whole batch, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (multiply and xor-shift)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _byte_values() -> np.ndarray:
    """A random odd value per byte; A-Z have those of a-z and white space has 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    out = []
    for base in (_MULTIPLIER, inverse):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES):
    """Ranges of rows that together hold at most ``limit`` bytes (or one longer row), so temporary arrays stay small."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(rows, max(stop, start + 1))
        yield start, stop
        start = stop


def release_memory() -> None:
    """Give memory that this worker no longer needs back to the system; tasks end with this, as workers are reused.

    Arrow and the C library keep freed blocks for later, which adds up over the workers of an executor.
    """
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z lower-cased, and the number of words before each row.

    ``offsets`` are the row starts in ``data``; words never cross rows. A
    word's hash is a difference of running sums of byte values times powers of
    the place, divided by the power of the word's start.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    edges = np.zeros(size + 1, dtype=bool)
    edges[offsets] = True
    word = ~_SPACES[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edges[1:size]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edges[1:size]
    at, to = np.flatnonzero(starts), np.flatnonzero(ends)
    powers, inverses = _powers(max(BLOCK_BYTES, 1 << (size - 1).bit_length()))
    values = _VALUES[data]
    values *= powers[:size]
    sums = np.cumsum(values, dtype=np.uint64)
    hashes = sums[to]
    hashes -= sums[at] - values[at]
    hashes *= inverses[at]
    return mix(hashes), np.searchsorted(at, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """For each row, the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words than ``size`` has its whole word sequence as its one
    shingle; a row without words has none.
    """
    words, before = word_hashes(data, offsets)
    multiplier = np.uint64(_MULTIPLIER)
    whole = max(len(words) - size + 1, 0)
    shingles = np.full(whole, size, dtype=np.uint64)
    for k in range(size):
        shingles = mix(shingles * multiplier + words[k:k + whole])
    sets = []
    for first, last in zip(before[:-1].tolist(), before[1:].tolist()):
        if last - first >= size:
            own = np.sort(shingles[first:last - size + 1])
            new = np.empty(len(own), dtype=bool)
            new[0] = True
            np.not_equal(own[1:], own[:-1], out=new[1:])
            sets.append(own[new])
        elif last > first:
            short = np.full(1, last - first, dtype=np.uint64)
            for word in words[first:last]:
                short = mix(short * multiplier + word)
            sets.append(short)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
