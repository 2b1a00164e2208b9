"""Word and word-window hashes of many texts at once, on Arrow buffers with numpy.

Words are the runs of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z.
Texts are taken in slices of about half a megabyte, so that memory does not depend on
the batch; a longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_TEXTS = 2000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 7)
_WINDOW_CODES = mix(np.arange(64, dtype=np.uint64), 11) | np.uint64(1)


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 2), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


class Slice(NamedTuple):
    """Some consecutive texts: their bytes, and where each begins and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array) -> Iterator[Slice]:
    """The texts of a string column in order; null texts have no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(column))
        own = offsets[first:last + 1]
        yield Slice(first, data[own[0]:own[-1]], own - own[0])
        first = last


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes, from which the hash of any stretch follows."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes) + 1)[:len(codes)], out=sums[1:], dtype=np.uint64)
    return sums


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``prefix_sums`` of bytes."""
    return prefix_sums(BYTE_CODES[data])


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of the stretches [start, end) of what ``sums`` was made from."""
    inverse = _power_table(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """The words of a slice: hashes, byte ranges, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(part: Slice, fold_case: bool = True) -> Words:
    data = _LOWER[part.data] if fold_case else part.data
    inside = np.ones(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = stretch_hashes(prefix_hashes(data), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, part.offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of ``width`` consecutive values from each position that has as many."""
    count = max(0, len(hashes) - width + 1)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _WINDOW_CODES[k]
    return mix(total)


def shingle_sets(part: Slice, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct windows of ``width`` words, sorted; a shorter text
    is one window, a text without words has none."""
    found = words(part)
    all_windows = windows(found.hashes, width)
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if end - start >= width:
            own = np.sort(all_windows[start:end - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif end > start:
            yield windows(found.hashes[start:end], end - start)
        else:
            yield np.empty(0, dtype=np.uint64)
