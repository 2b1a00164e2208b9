"""Removal of long passages that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts elsewhere:
where its longest previous factor (the longest earlier match of what starts at a
position) reaches ``length``. The previous and next smaller positions in a suffix array
tell that. A corpus has no room for one suffix array, so small ones are built, each over
all the places that could match one another:

1. Every string of ``length`` bytes contains one *anchor*, the smallest-hashed stretch
   of ``ANCHOR_BYTES`` in it. Equal strings have equal anchors. Consecutive strings
   with the same anchor make a *run*; there is about one run for 75 bytes of text.
2. Runs with equal bytes are grouped, with their first place and their number: the
   later ones repeat as a whole, and one run of each kind is enough for the next step.
3. Where one anchor has runs of different bytes (the borders of a repeated passage),
   a block takes one run of each kind, for many anchors, and sorts their suffixes. An
   anchor with more kinds than ``MOST_KINDS`` has its strings compared by their hashes
   across the cluster instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bit_table import may_be_in
from .hashing import Slice, prefix_hashes, slices, stretch_hashes
from .store import read_table, stored
from .suffix_order import earlier_matches

ANCHOR_BYTES = 100
#: Kinds of runs of one anchor that a block has room for: about 3 MB of text, 200 MB of ranks.
MOST_KINDS = 4000
#: Runs in one block of comparisons, about.
BLOCK_RUNS = 2000
_LOW = np.uint64(0xFFFFFFFF)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    count, done = len(values) - width + 1, 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:count], values[width - done:width - done + count])


def anchored_runs(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """The runs of a slice: text number, first string's start, number of strings less
    one, hash of the anchor and hash of all bytes."""
    size = len(part.data)
    if size < length:
        return tuple(np.empty(0, dtype) for dtype in (np.int64,) * 3 + (np.uint64,) * 2)
    sums = prefix_hashes(part.data)
    starts = np.arange(size - ANCHOR_BYTES + 1, dtype=np.int64)
    stretches = stretch_hashes(sums, starts, starts + ANCHOR_BYTES)
    least = _sliding_least((stretches & ~_LOW) | starts.astype(np.uint64), length - ANCHOR_BYTES + 1)
    anchor = (least & _LOW).astype(np.int64)
    whole = np.zeros(len(anchor) + 2, dtype=np.int64)
    long = np.flatnonzero(np.diff(part.offsets) >= length)
    np.add.at(whole, part.offsets[long] + 1, 1)
    np.add.at(whole, part.offsets[long + 1] - length + 2, -1)
    inside = np.concatenate((np.cumsum(whole)[:-1] > 0, [False]))
    turn = np.concatenate(([True], anchor[1:] != anchor[:-1], [True]))
    first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | turn[:-1]))
    last = np.flatnonzero(inside[1:-1] & (~inside[2:] | turn[1:]))
    text = np.searchsorted(part.offsets, first, side="right") - 1
    return (text, first - part.offsets[text], last - first, stretches[anchor[first]],
            stretch_hashes(sums, first, last + length))


def _run_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                text, *numbers, anchor, body = anchored_runs(part, length)
                rows = pa.array(text + part.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, numbers),
                     pa.array(anchor.view(np.int64)), pa.array(body.view(np.int64))],
                    names=["doc_id", "text_key", "start", "more", "anchor", "body"])
    return run


def _context_batches(length: int):
    """The bytes of the runs (anchors, starts, mores) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = batch.column(2)[row].as_buffer()
                anchors, starts, mores = (batch.column(i)[row].values for i in (3, 4, 5))
                whole = pa.array([0] * len(anchors))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1).take(whole), batch.column(1).slice(row, 1).take(whole), anchors, starts,
                     pa.array([data.slice(start, more + length).to_pybytes() for start, more in zip(starts.to_pylist(), mores.to_pylist(), strict=True)],
                              pa.binary())], names=["doc_id", "text_key", "anchor", "start", "bytes"])
    return run


def _strings(contexts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes in each context: context, place in it, hash."""
    sizes = np.array([len(x.as_buffer()) for x in contexts])
    sums = prefix_hashes(np.frombuffer(b"".join(contexts.to_pylist()), np.uint8))
    count = sizes - length + 1
    context = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = place + np.repeat(np.cumsum(sizes) - sizes, count)
    return context, place, stretch_hashes(sums, at, at + length)


def _string_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_RUNS):
                own = batch.slice(first, BLOCK_RUNS)
                context, place, string = _strings(own.column(4), length)
                rows = pa.array(context)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0).take(rows), own.column(1).take(rows), pa.array(place + own.column(3).to_numpy()[context]),
                     pa.array(string.view(np.int64))], names=["doc_id", "text_key", "start", "string"])
    return run


def _compare_block(length: int, keep_first: bool):
    """Where the contexts of a block, in order of their places, have strings in common."""
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in ("doc_id", "text_key", "start")]).combine_chunks()
        contexts = block.column("bytes").to_pylist()
        ends = np.cumsum([len(context) for context in contexts])
        data = np.frombuffer(b"".join(contexts), np.uint8)
        later, earlier = earlier_matches(data, ends, length)
        repeated = np.zeros(len(data) + 2, dtype=bool)
        repeated[later + 1] = True
        if not keep_first:
            repeated[earlier + 1] = True
        # Neighbouring strings make one span; no string begins near the end of a context.
        begin, end = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2).T
        context = np.searchsorted(ends, begin, side="right")
        moved = block.column("start").to_numpy()[context] - np.concatenate(([0], ends))[context]
        rows = pa.array(context)
        return pa.table({"doc_id": block.column("doc_id").take(rows), "text_key": block.column("text_key").take(rows),
                         "start": begin + moved, "end": end + moved + length - 1})
    return compare


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans (starts, ends) out of each text."""
    for batch in batches:
        out = []
        for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            spans: list[list[int]] = []
            for start, end in sorted(zip(starts.as_py() or (), ends.as_py() or (), strict=True)):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            edges = [0, *(x for span in spans for x in span), len(data)]
            rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((len(data), len(data) - len(rest), len(spans), rest))
        size, removed, number, rest = zip(*out, strict=True) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(number, pa.int64()),
             pa.array(rest, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in rest], pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Cut what repeats over ``length`` bytes or more out of every text.

    Takes ``doc_id`` and ``text`` and returns, for each row: doc_id, n_bytes,
    n_removed, n_spans (maximal removed stretches), kept (the remaining UTF-8 bytes;
    a cut may fall inside a character) and kept_sha256. With ``keep_first`` the first
    copy of a passage, by doc_id and place, stays; otherwise all copies go. A null text
    counts as empty. A row that is there twice repeats its whole text; of such rows,
    all have the same result. Rows without a doc_id come first.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = dict(texts.dtypes)["doc_id"]
    place = F.struct("doc_id", "text_key", "start")
    same_row = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    kind = ["anchor", "body"]

    runs = stored(texts.where(F.octet_length("text") >= length).mapInArrow(
        _run_batches(length), f"doc_id {id_type}, text_key long, start long, more long, anchor long, body long"))
    # Runs whose anchor is nowhere else need no shuffle; the few that pass all the same do no harm.
    again = runs.groupBy("anchor").count().where("count > 1")
    runs = stored(runs.where(may_be_in(again, "anchor", "anchor")))
    kinds = stored(runs.groupBy(*kind).agg(F.min(place).alias("first"), F.first("more").alias("more"), F.count("*").alias("n")))

    # The borders: anchors with runs of different bytes.
    mixed = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    compared = stored(kinds.join(mixed, "anchor").groupBy("first.doc_id", "first.text_key")
                      .agg(*(F.collect_list(name).alias(f"{name}s") for name in ("anchor", "first.start", "more")))
                      .toDF("doc_id", "text_key", "anchors", "starts", "mores"))
    holders = texts.where(may_be_in(compared, "text_key", "text_key"))
    contexts = stored(holders.join(compared, same_row(holders, compared))
                      .select(holders["doc_id"], holders["text_key"], "text", "anchors", "starts", "mores")
                      .dropDuplicates(["doc_id", "text_key"])
                      .mapInArrow(_context_batches(length), f"doc_id {id_type}, text_key long, anchor long, start long, bytes binary"))
    found = f"doc_id {id_type}, text_key long, start long, end long"
    blocks = 1 + contexts.count() // BLOCK_RUNS
    few = contexts.join(mixed.where(F.col("kinds") <= MOST_KINDS), "anchor", "left_semi")
    borders = few.groupBy(F.pmod("anchor", F.lit(blocks)).alias("block")).applyInArrow(_compare_block(length, keep_first), found)
    many = contexts.join(mixed.where(F.col("kinds") > MOST_KINDS), "anchor", "left_semi").select("doc_id", "text_key", "anchor", "start", "bytes")
    strings = stored(many.mapInArrow(_string_batches(length), f"doc_id {id_type}, text_key long, start long, string long"))
    repeated = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = F.lit(not keep_first) | ~place.eqNullSafe(F.col("first"))
    single = (strings.join(repeated, "string").where(later)
              .select("doc_id", "text_key", "start", (F.col("start") + length).alias("end")))

    # A kind with more runs than a task's fair share is spread over all tasks, with a copy of its row in each.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = may_be_in(kinds.where(F.col("n") > max(4 * tasks, runs.count() // tasks)), "body", "body")
    shares = F.when(common, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0)))
    share = F.when(common, F.pmod(F.xxhash64("doc_id", "text_key", "start"), F.lit(tasks)).cast("int")).otherwise(0)
    copied = kinds.where("n > 1").select(*kind, "first", F.explode(shares).alias("share"))
    full = (runs.withColumn("share", share).join(copied, [*kind, "share"]).where(later)
            .select("doc_id", "text_key", "start", (F.col("start") + F.col("more") + length).alias("end")))
    spans = stored(full.union(borders).union(single).groupBy("doc_id", "text_key")
                   .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))
    # Most texts have no span, and needn't be shuffled to find that out.
    marked = texts.withColumn("marked", may_be_in(spans, "text_key", "text_key"))
    touched = marked.where("marked")
    none = F.array().cast("array<long>")
    return (touched.join(spans, same_row(touched, spans), "left").select(touched["doc_id"], "text", "starts", "ends")
            .union(marked.where("not marked").select("doc_id", "text", none, none))
            .mapInArrow(_cut_batches, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    return without_repeats(read_table(spark, data_dir, "documents"), length=400, keep_first=False).drop("kept")
