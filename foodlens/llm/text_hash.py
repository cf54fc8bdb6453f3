"""Vectorised word and n-gram hashes over Arrow string columns.

Words are runs of bytes other than the six ASCII white-space characters, so splitting works on
UTF-8 bytes directly.  Every function handles one bounded slice of a batch at a time; hashes
depend on the words alone and agree in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = values ^ (values >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=_U))
_CODES[_IS_SPACE] = 0
_powers = np.ones(1, dtype=_U)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(2 * length, _BASE, dtype=_U)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=_U)
    return _powers


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their text bytes and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column without NULLs into runs of rows of about ``max_bytes`` each."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(len(column), max(first + 1, last))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class Words(NamedTuple):
    """Words of a slice: hash and byte range of each, and the first word of every row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(part: Slice, lower: bool = False) -> Words:
    """Find and hash the words of every row; ``lower`` folds A-Z before hashing."""
    data = _LOWER[part.data] if lower else part.data
    size = len(data)
    solid = ~_IS_SPACE[data]
    filled = part.offsets[:-1] < part.offsets[1:]
    row_starts, row_ends = part.offsets[:-1][filled], part.offsets[1:][filled] - 1
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    begins[row_starts] = solid[row_starts]
    stops[row_ends] = solid[row_ends]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if not len(starts):
        return Words(np.empty(0, _U), starts, ends, np.zeros(len(part.offsets), np.int64))
    spans = np.diff(np.append(starts, size))
    place = np.arange(starts[0], size) - np.repeat(starts, spans)
    weighted = _CODES[data[starts[0]:]] * _power_table(int(spans.max()) + 1)[place]
    sums = np.add.reduceat(weighted, starts - starts[0])
    hashes = mix(sums + (ends - starts).astype(_U))
    return Words(hashes, starts, ends, np.searchsorted(starts, part.offsets))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` consecutive values that start at each position."""
    total = len(values) - width + 1
    if total <= 0:
        return np.empty(0, _U)
    result, done = np.zeros(total, _U), 0
    block, size, rest = values, 1, width
    while rest:
        step = _U(pow(_BASE, size, _WRAP + 1))
        if rest & 1:
            result = result * step + block[done:done + total]
            done += size
        rest >>= 1
        if rest:
            block = block[:-size] * step + block[size:]
            size *= 2
    return mix(result)
