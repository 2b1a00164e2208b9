"""Suffix arrays of small blocks of text, and the earlier matches that they give.

In suffix order, the longest earlier match of what starts at a position belongs to one
of two neighbours: the nearest suffix before it and the nearest one after it that start
at a smaller position (Crochemore and Ilie, 2008).
"""

from __future__ import annotations

import numpy as np

#: Bytes that fit in one integer of 63 bits, with 0 for the end of a text.
_PACKED = 7


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and the rank of each from 1; equal keys have equal ranks."""
    order = np.argsort(keys)
    ordered = keys[order]
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.cumsum(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return order, rank


def _ahead(values: np.ndarray, steps: int) -> np.ndarray:
    """The values ``steps`` further on, 0 beyond the end."""
    return np.concatenate((values[steps:], np.zeros(min(steps, len(values)), dtype=values.dtype)))


def suffix_array(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of the texts that end at ``ends``, sorted by their first ``length``
    bytes at least, and for each whether it shares ``length`` bytes with the one before.

    Suffixes shorter than ``length`` (7 or more) share nothing.
    """
    codes = np.zeros(len(data) + len(ends), dtype=np.int64)
    place = np.arange(len(data)) + np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    codes[place] = data.astype(np.int64) + 1
    keys = codes
    for step in range(1, _PACKED):
        keys = keys << 9 | _ahead(codes, step)
    order, rank = _ranks(keys)
    known, known_width = rank, _PACKED
    width = _PACKED
    while width < length:
        known, known_width = rank, width
        # Two or three ranks side by side order twice or three times as many bytes.
        bits = int(rank.max()).bit_length()
        keys = rank << bits | _ahead(rank, width)
        width *= 2
        if 3 * bits < 64:
            keys = keys << bits | _ahead(rank, width)
            width += known_width
        order, rank = _ranks(keys)
    same = np.ones(len(order) - 1, dtype=bool)
    for start in [*range(0, length - known_width, known_width), length - known_width]:
        part = _ahead(known, start)[order]
        same &= part[1:] == part[:-1]
    # Each text has an end mark of its own place here; marks are no suffixes.
    marks = ends + np.arange(len(ends))
    left = marks[np.searchsorted(marks, order)] - order
    shares = np.concatenate(([False], same)) & (left >= length)
    real = left > 0
    origin = np.empty(len(codes), dtype=np.int64)
    origin[place] = np.arange(len(data))
    return origin[order[real]], shares[real]


def _nearest_smaller(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the nearest smaller value before each one is, from ``first`` on; else -1."""
    index = np.arange(len(values))
    furthest = int((index - first).max(initial=0))
    least = [values]
    while 1 << len(least) <= furthest:
        step = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-step], least[-1][step:]))
    at = index.copy()
    for level in reversed(range(len(least))):
        back = at - (1 << level)
        larger = np.flatnonzero(back >= first)
        larger = larger[least[level][back[larger]] > values[larger]]
        at[larger] = back[larger]
    return np.where(at > first, at - 1, -1)


def earlier_matches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose longest previous factor has ``length`` bytes or more, and the places
    of such earlier matches: for each position the nearest smaller ones in suffix order.

    The first of several equal strings is never in the first array, and always in the second.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    suffixes, shares = suffix_array(data, ends, length)
    # Suffixes between two breaks share ``length`` bytes; most are alone there.
    near = shares | np.concatenate((shares[1:], [False]))
    place, head = suffixes[near], np.flatnonzero(~shares[near])
    group = np.cumsum(~shares[near]) - 1
    tail = np.concatenate((head[1:], [len(place)])) - 1 if len(head) else head
    before = _nearest_smaller(place, head[group])
    after = _nearest_smaller(place[::-1], (len(place) - 1 - tail[group])[::-1])[::-1]
    after = np.where(after >= 0, len(place) - 1 - after, -1)
    return place[(before >= 0) | (after >= 0)], place[np.concatenate((before[before >= 0], after[after >= 0]))]
