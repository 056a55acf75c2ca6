"""Words of whole Arrow text columns as numpy arrays, without a Python loop per word.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so word
boundaries are found on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.Generator(np.random.PCG64(7))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """``start``/``end``: byte range of each word; ``first``: index of each row's first word, one more at the end."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) over runs of rows of at most ``limit`` bytes, or of one longer row.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def _power(n: int, inverse: bool) -> np.ndarray:
    if len(_powers[inverse]) < n:
        steps = np.full(n, _INVERSE if inverse else _BASE, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:n]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are ``inside``; a row's edge ends a run."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def find(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Words of some rows' bytes with a 64-bit code each; ``fold_case`` lower-cases A-Z."""
    start, end = runs(~IS_SPACE[data], offsets)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(start, end, first, np.zeros(0, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * _power(len(data), False), out=sums[1:])
    code = mix((sums[end] - sums[start]) * _power(len(data), True)[start])
    return Words(start, end, first, code)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct codes of its runs of ``width`` words.

    A row with fewer words has one code for its whole sequence, a row without words none.
    """
    count = np.diff(words.first)
    total = len(words.code)
    factor = np.uint64(0xD6E8FEB86659FD93)
    padded = np.concatenate((words.code, np.zeros(width, np.uint64)))
    code = padded[:total].copy()
    for k in range(1, width):
        code = code * factor + padded[k:total + k]
    for k in range(1, width):
        at = words.first[:-1][count == k]
        short = padded[at].copy()
        for j in range(1, k):
            short = short * factor + padded[at + j]
        code[at] = short + np.uint64(k)
    code = mix(code)
    sets = []
    for begin, n in zip(words.first.tolist(), count.tolist()):
        own = np.sort(code[begin:begin + (max(1, n - width + 1) if n else 0)])
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if n else own)
    return sets
