"""Vectorised pre-tokenisation: cut texts into the slices that byte-level BPE merges within, without a regex.

The split pattern is that of the common byte-level vocabularies: English
contractions, runs of letters, numbers or other characters with one optional
blank in front, and runs of white space that leave their last character to the
next slice. It is a small automaton over character classes. Each character acts
as a function from state to state; these functions form a finite monoid, so a
product table turns the sequential scan into an associative one that numpy
evaluates column by column over many stretches of text at once.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

LETTER, NUMBER, OTHER, SPACE_INSIDE, BLANK_LAST, SPACE_LAST, SHORT_CONTRACTION, LONG_CONTRACTION = range(8)
# What the slice in progress is: a run, a blank that joins what follows, a contraction with 1 or 2 letters to come, or
# a slice that nothing can continue.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_BLANK, ONE_TO_COME, TWO_TO_COME, CLOSED = range(8)
ROWS_OF_SCAN = 256
# Unicode has no letters or numbers in the planes from this code point on.
LAST_LETTER_PLANE = 0x40000


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether this character starts a slice."""
    if state == TWO_TO_COME:
        return ONE_TO_COME, False
    if state == ONE_TO_COME:
        return CLOSED, False
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, AFTER_BLANK)
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return (ONE_TO_COME if symbol == SHORT_CONTRACTION else TWO_TO_COME), True
    if symbol == SPACE_INSIDE:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_BLANK if symbol == BLANK_LAST else CLOSED), True


@lru_cache(maxsize=1)
def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Product table, the element of each symbol (and of each symbol at a text's start), and which elements start a slice.

    A state is paired with the flag "the last character started a slice"; an
    element lists the state that each of the 16 states is taken to.
    """
    def function(symbol: int, from_start: bool) -> tuple[int, ...]:
        out = []
        for state in range(16):
            after, starts = _step(CLOSED if from_start else state % 8, symbol)
            out.append(after + 8 * starts)
        return tuple(out)

    symbols = [function(s, first) for first in (False, True) for s in range(8)]
    elements = {tuple(range(16)): 0}
    waiting = [tuple(range(16))]
    while waiting:
        f = waiting.pop()
        for g in symbols:
            product = tuple(g[x] for x in f)
            if product not in elements:
                elements[product] = len(elements)
                waiting.append(product)
    functions = np.array(list(elements), dtype=np.int64)
    digits = np.uint64(16) ** np.arange(16, dtype=np.uint64)
    codes = functions.astype(np.uint64) @ digits
    order = np.argsort(codes)
    table = np.stack([order[np.searchsorted(codes[order], functions[:, f].astype(np.uint64) @ digits)]
                      for f in functions]).astype(np.uint16)
    starts = functions[:, CLOSED] >= 8
    return table, np.array([elements[s] for s in symbols], dtype=np.uint16), starts


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_INSIDE for every code point."""
    out = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for point in range(LAST_LETTER_PLANE):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            out[point] = LETTER
        elif kind == "N":
            out[point] = NUMBER
    out[WHITE_SPACE] = SPACE_INSIDE
    return out


def slice_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Indices of the characters that start a slice; ``text_starts`` are the first characters of non-empty texts."""
    table, element_of, starts = _monoid()
    size = len(points)
    if not size:
        return np.empty(0, np.int64)
    symbols = _classes()[points]
    first = np.zeros(size + 1, dtype=bool)
    first[text_starts] = True
    first[size] = True
    space = symbols == SPACE_INSIDE
    last = space & (first[1:] == 0)
    last[:-1] &= ~space[1:]
    at = np.flatnonzero(last)
    symbols[at] = np.where(points[at] == 0x20, BLANK_LAST, SPACE_LAST)
    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        padded = np.concatenate([points[:], np.zeros(2, points.dtype)])
        ends = np.concatenate([first, [True]])
        one = np.where(ends[marks + 1], 0, padded[marks + 1])
        two = np.where((one == 0) | ends[marks + 2], 0, padded[marks + 2])
        for text in CONTRACTIONS:
            if len(text) == 2:
                symbols[marks[one == ord(text[1])]] = SHORT_CONTRACTION
            else:
                symbols[marks[(one == ord(text[1])) & (two == ord(text[2]))]] = LONG_CONTRACTION
    elements = element_of[symbols + 8 * first[:-1].astype(np.uint8)]
    # Stretches of text side by side: row r of the grid holds character r of every stretch.
    length = min(ROWS_OF_SCAN, size)
    stretches = -(-size // length)
    grid = np.zeros(stretches * length, dtype=np.uint16)
    grid[:size] = elements
    grid = np.ascontiguousarray(grid.reshape(stretches, length).T)
    flat, width = table.ravel(), np.int32(len(table))
    for r in range(1, length):
        grid[r] = flat[grid[r - 1] * width + grid[r]]
    # Products of whole stretches, by doubling.
    before = grid[-1].copy()
    shift = 1
    while shift < stretches:
        before[shift:] = flat[before[:-shift] * width + before[shift:]]
        shift *= 2
    before = np.concatenate([np.zeros(1, np.uint16), before[:-1]])
    for r in range(length):
        grid[r] = flat[before * width + grid[r]]
    return np.flatnonzero(starts[grid.T.ravel()[:size]])


def slices_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The slices of UTF-8 texts as one binary array over ``data``, and the number of slices before each text."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    firsts = np.searchsorted(lead, offsets[:-1][offsets[:-1] < offsets[1:]])
    cuts = lead[slice_starts(points, firsts)]
    bounds = np.append(cuts, len(data)).astype(np.int64)
    array = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts),
                                             [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return array, np.searchsorted(cuts, offsets)
