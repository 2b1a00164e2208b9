"""Stretches of text that repeat themselves word by word, as broken generators write them.

A *run* is a stretch of words with a period: words that far apart are equal. It counts if
it is long enough for its period, and reaches as far as the period holds. A run of period
q agrees with itself, moved by q words, over its length less q words. Runs are found from
seeds and extended along the diagonal of their lag:

1. For a range of lags, all runs that count have a least agreement of k words. The
   k-grams of a document are indexed by hash. In a run, one k-gram recurs next exactly one
   period later, because k is at least twice the largest lag of the range less one: a
   nearer copy would give the run a smaller period. So only next occurrences are paired.
2. Each pair is extended to both sides as long as the words agree. A table keeps how far
   each lag is covered, and pairs inside that are skipped.

Longer k-grams serve larger lags, each range half as large again as the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .hashing import Slice, prefix_sums, slices, stretch_hashes, words

RUN_LIST = "array<struct<start:long,length:long,period:long>>"
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many values agree from the start, looking at ever larger pieces."""
    count = min(len(left), len(right))
    left, right, done, piece = left[:count], right[:count], 0, 16
    while done < count:
        differ = left[done:done + piece] != right[done:done + piece]
        if differ.any():
            return done + int(differ.argmax())
        done, piece = done + len(differ), 2 * piece
    return done


def _lag_ranges(longest: int, least_length: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """(first lag, last lag, k): runs of these periods agree with themselves over k words
    at least, and k is large enough to tell their periods."""
    agreement = lambda lag: max(least_length, repeats * lag) - lag
    lag = 1
    while lag + agreement(lag) <= longest:
        last, gram = lag, agreement(lag)
        while (least := min(gram, agreement(last + 1))) >= 2 * last + 1:
            last, gram = last + 1, least
        yield lag, last, gram
        lag = last + 1


def _seeds(codes: np.ndarray, text: np.ndarray, longest: int, least_length: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of k-grams that recur, ordered by lag and place, one for each
    stretch of neighbouring places."""
    sums = prefix_sums(codes)
    places, lags = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    recurs = None
    for first_lag, last_lag, gram in _lag_ranges(longest, least_length, repeats):
        at = np.arange(len(codes) - gram + 1)
        if recurs is None:
            shortest = gram
        else:  # Every shorter k-gram inside one that recurs does so too.
            inside = gram - shortest + 1
            at = at[recurs[at + inside] - recurs[at] == inside]
        hashes = stretch_hashes(sums, at, at + gram)
        order = np.argsort(hashes, kind="stable")
        hashes, at = hashes[order], at[order]
        follows = (hashes[1:] == hashes[:-1]) & (text[at[1:]] == text[at[:-1]])
        if recurs is None:
            again = np.zeros(len(codes), dtype=np.int64)
            again[at[1:][follows]] = again[at[:-1][follows]] = 1
            recurs = np.concatenate(([0], np.cumsum(again)))
        distance = at[1:] - at[:-1]
        near = follows & (distance >= first_lag) & (distance <= last_lag)
        places.append(at[:-1][near])
        lags.append(distance[near])
    place, lag = np.concatenate(places), np.concatenate(lags)
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    fresh = np.ones(len(place), dtype=bool)
    fresh[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
    return place[fresh], lag[fresh]


def find_runs(part: Slice, least_length: int = 6, repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """For each text of a slice, its runs (start, length, period) in order, in words."""
    found = words(part, fold_case=False)
    count = np.diff(found.first)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in count]
    if not len(found.hashes):
        return runs
    text = np.repeat(np.arange(len(count)), count)
    covered: dict[tuple[int, int], int] = {}
    for place, lag in zip(*(x.tolist() for x in _seeds(found.hashes, text, int(count.max()), least_length, repeats)), strict=True):
        owner = int(text[place])
        if place < covered.get((owner, lag), 0):
            continue
        first, last = int(found.first[owner]), int(found.first[owner + 1])
        own = found.hashes[first:last]
        at = place - first
        end = at + _agreement(own[at:], own[at + lag:])
        start = at - _agreement(own[:at][::-1], own[lag:at + lag][::-1])
        covered[owner, lag] = first + end
        if end + lag - start >= max(least_length, repeats * lag):
            runs[owner].append((start, end + lag - start, lag))
    return [sorted(own) for own in runs]


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    """The words of ``text`` with one period left of each run."""
    own = text.split()
    if runs:
        keep = np.ones(len(own), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        own = compress(own, keep.tolist())
    return b" ".join(own).decode()


def periodic_runs(documents: DataFrame, least_length: int = 6, repeats: int = 4) -> DataFrame:
    """Find the runs of every text and leave one period of each.

    Takes ``doc_id`` and ``text`` and returns, for each row: doc_id, runs (start, length
    and period in words, by start and period) and collapsed, the words that stay, joined by
    one space: all but those after the first period of a run. A run has at least
    ``least_length`` words and ``repeats`` (3 or more) times its period. Words are what
    stands between ASCII white space; a null text has none. Rows are judged one by one,
    so that repeated rows or ids don't matter, and other columns are ignored.
    """
    if repeats < 3 or least_length < 4:
        raise ValueError("runs need 3 or more repeats and 4 or more words")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for part in slices(batch.column(1)):
                runs, data, edges = find_runs(part, least_length, repeats), part.data.tobytes(), part.offsets.tolist()
                rest = [_collapsed(data[a:b], own) for a, b, own in zip(edges, edges[1:], runs, strict=False)]
                listed = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(runs)), pa.array(listed, pa.list_(_RUN_TYPE)), pa.array(rest, pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(batches, f"doc_id {id_type}, runs {RUN_LIST}, collapsed string")
