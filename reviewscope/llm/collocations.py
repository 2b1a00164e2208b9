"""Phrases whose words stand together more often than chance would have it.

Phrases are counted on a prefix-free parse. Trigger words, chosen by their hash, cut the
text of a piece (between punctuation marks) into chunks; each chunk runs on into the next
one by as many words as the longest phrase has, less one, so that every phrase lies whole
in the chunk in which it starts, and is counted there only. As the cuts depend on the words
alone, copied text gives equal chunks. These make a dictionary with frequencies, and
phrases are counted once in each distinct chunk, weighted by its frequency.

Only phrases of at least ``least_count`` occurrences matter, and all parts of such a phrase
are as frequent. So single words are counted first, then pairs of frequent words, then
longer phrases of frequent pairs. The frequent ones go to the tasks as a table of hash bits
of fixed size: it may let some rare phrases through to the count, and never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .bit_table import bit_table, has_bit
from .hashing import Slice, Words, mix, slices, windows, words
from .store import read_table, stored

#: One word in so many starts a new chunk.
CHUNK_WORDS = 16
UNKNOWN = "und"
#: Chunks of which one is first looked at for the words of frequent phrases.
SPELT_ONE_IN = 64
#: Chunks that are stored as one row.
PACKED = 1 << 16
#: Counted phrases that a task gathers before it passes them on.
_GATHERED = 1 << 21
#: Phrases that a task remembers as spelt.
_REMEMBERED_BITS = 20
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*b".,;:!?\n\v\f\r"]] = True


def _chunks(part: Slice, longest: int) -> tuple[np.ndarray, ...]:
    """The chunks of a slice: text number, first and last byte, and number of words that
    are not the next chunk's too."""
    found = words(Slice(part.first, np.where(_MARKS[part.data], np.uint8(10), part.data), part.offsets))
    count = len(found.starts)
    if not count:
        return (np.empty(0, np.int64),) * 4
    text = np.searchsorted(part.offsets, found.starts, side="right") - 1
    marks = np.concatenate(([0], np.cumsum(_MARKS[part.data])))[found.starts]
    opens = np.concatenate(([True], (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])))
    piece_end = np.append(np.flatnonzero(opens)[1:], count)[np.cumsum(opens) - 1]
    first = np.flatnonzero(opens | (found.hashes % np.uint64(CHUNK_WORDS) == 0))
    own = np.append(first[1:], count) - first
    last = np.minimum(first + own + longest - 1, piece_end[first]) - 1
    return text[first], found.starts[first], found.ends[last], own


def parse(documents: DataFrame, longest: int) -> DataFrame:
    """The dictionary of distinct chunks (lang, chunk, own, n): own is the number of words
    at which phrases of the chunk start, n its frequency. ``documents`` has lang and text."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for part in slices(batch.column(1)):
                text, start, end, own = _chunks(part, longest)
                data = part.data.tobytes().lower()  # of bytes, only A-Z
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + part.first)),
                     pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()).cast(pa.string()),
                     pa.array(own)], names=["lang", "chunk", "own"])

    return (documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
            .mapInArrow(batches, "lang string, chunk string, own long")
            .groupBy("lang", "chunk", "own").agg(F.count("*").alias("n")))


def _packed(dictionary: DataFrame) -> DataFrame:
    """The dictionary with thousands of chunks of a language in each row (lang, words, chunks):
    words is the number of words in the texts that they stand for, chunks an Arrow table.
    Every count reads the dictionary again, and few large rows are read much faster."""
    def rows(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        langs, words, chunks = table["lang"].unique(), [], []
        for lang in langs:
            own = table.filter(pc.equal(table["lang"], lang)).drop_columns("lang").combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema) as stream:
                stream.write_table(own)
            words.append(pc.sum(pc.multiply(own["own"], own["n"])).as_py())
            chunks.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([langs, pa.array(words, pa.int64()), pa.array(chunks, pa.binary())], names=["lang", "words", "chunks"])

    def pack(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in source:
            gathered.append(batch)
            size += len(batch)
            if size >= PACKED:
                yield rows(gathered)
                gathered, size = [], 0
        if size:
            yield rows(gathered)

    return dictionary.mapInArrow(pack, "lang string, words long, chunks binary")


class _Phrases:
    """The phrases of a slice of chunks, by hash, first word and number of words."""

    def __init__(self, part: Slice, lang: np.uint64, own: np.ndarray) -> None:
        self.words: Words = words(part)
        count = np.diff(self.words.first)
        self.chunk = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(self.chunk)) - self.words.first[:-1][self.chunk]
        self.owned = place < own[self.chunk]
        self.left = count[self.chunk] - place
        self.lang = lang

    def of(self, width: int) -> np.ndarray:
        """The hash of the phrase of ``width`` words from each word on, also where it would
        leave the chunk."""
        padded = np.concatenate((self.words.hashes, np.zeros(width - 1, np.uint64)))
        return mix(windows(padded, width) ^ self.lang)


def _each(source: Iterator[pa.RecordBatch], one_in: int = 1) -> Iterator[tuple[Slice, _Phrases, str, np.ndarray]]:
    """Slices of a packed dictionary, or of one in so many of its chunks, with their phrases,
    language and frequencies."""
    for batch in source:
        for name, chunks in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            lang = np.uint64(int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little"))
            table = pa.ipc.open_stream(chunks.as_buffer()).read_all().combine_chunks()
            if one_in > 1:
                table = table.take(pa.array(np.arange(0, len(table), one_in))).combine_chunks()
            own, n = table["own"].to_numpy(), table["n"].to_numpy()
            for part in slices(table["chunk"]):
                rows = slice(part.first, part.first + len(part.offsets) - 1)
                yield part, _Phrases(part, lang, own[rows]), name, n[rows]


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    gram = np.concatenate(grams)
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1]))[:len(gram)])
    return gram[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.empty(0, np.int64)


def _count(dictionary: DataFrame, widths: tuple[int, ...], least_count: int, parts: DataFrame | None = None) -> DataFrame:
    """(gram, n): hashes of frequent phrases of ``widths`` words. Those whose parts, one
    word shorter than the shortest, are all in ``parts`` come in question."""
    table = None if parts is None else dictionary.sparkSession.sparkContext.broadcast(bit_table(parts, "gram"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, size = [], [], 0

        def passed_on():
            gram, n = _summed(grams, counts)
            return pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], names=["gram", "n"])

        for _, phrases, _, n in _each(source):
            weight = n[phrases.chunk]
            frequent = np.cumsum(np.concatenate(([0], has_bit(table.value, phrases.of(widths[0] - 1))))) if table else None
            for width in widths:
                at = phrases.owned & (phrases.left >= width)
                if table:
                    inside = width - widths[0] + 2
                    at[len(at) - inside + 1:] = False
                    at = np.flatnonzero(at)
                    at = at[frequent[at + inside] - frequent[at] == inside]
                grams.append(phrases.of(width)[at])
                counts.append(weight[at])
                size += len(grams[-1])
            if size > _GATHERED:
                yield passed_on()
                grams, counts, size = [], [], 0
        if size:
            yield passed_on()

    return stored(dictionary.mapInArrow(batches, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= least_count))


def _spelt(dictionary: DataFrame, grams: DataFrame, longest: int, one_in: int = 1) -> DataFrame:
    """(gram, lang, phrase) for the hashes ``grams``, read off one in so many of the chunks;
    rare phrases may then be missing."""
    table = dictionary.sparkSession.sparkContext.broadcast(bit_table(grams, "gram"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each phrase has one place here, and may lose it to another; it is then spelt once more.
        seen = np.zeros(1 << _REMEMBERED_BITS, dtype=np.uint64)
        for part, phrases, lang, _ in _each(source, one_in):
            starts, ends, data = phrases.words.starts, phrases.words.ends, part.data.tobytes()
            for width in range(1, longest + 1):
                gram = phrases.of(width)
                at = np.flatnonzero(phrases.owned & (phrases.left >= width) & has_bit(table.value, gram))
                place = (gram[at] & np.uint64(len(seen) - 1)).astype(np.int64)
                new = seen[place] != gram[at]
                fresh, own = np.unique(gram[at[new]], return_index=True)
                at = at[new][own]
                seen[place[new][own]] = fresh
                spelt = [b" ".join(data[a:b].split()) for a, b in zip(starts[at].tolist(), ends[at + width - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fresh.view(np.int64)), pa.repeat(lang, len(at)), pa.array(spelt, pa.binary()).cast(pa.string())],
                    names=["gram", "lang", "phrase"])

    return (dictionary.mapInArrow(batches, "gram long, lang string, phrase string")
            .groupBy("gram").agg(F.min(F.struct("lang", "phrase")).alias("of")).select("gram", "of.*")
            .join(grams.select("gram"), "gram", "left_semi"))


def phrase_counts(documents: DataFrame, longest: int = 5, least_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` (2 or more) words that occur ``least_count`` times in
    their language (lang, phrase, n), and all words of each language (lang, words)."""
    dictionary = stored(_packed(parse(documents, longest)))
    single = _count(dictionary, (1,), least_count)
    double = _count(dictionary, (2,), least_count, single)
    frequent = single.union(double)
    if longest > 2:
        frequent = frequent.union(_count(dictionary, tuple(range(3, longest + 1)), least_count, double))
    total = dictionary.groupBy("lang").agg(F.sum("words").alias("words"))
    # Most frequent phrases stand in many chunks; a few of those are enough to spell them.
    spelt = stored(_spelt(dictionary, frequent, longest, SPELT_ONE_IN))
    rest = _spelt(dictionary, stored(frequent.join(spelt, "gram", "left_anti")), longest)
    return stored(spelt.union(rest).join(frequent, "gram").select("lang", "phrase", "n")), total


def _words_of(phrase: Column | str, first: int | Column, last: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, last), " ")


def collocations(documents: DataFrame, longest: int = 5, least_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how much more often
    their parts stand together than apart.

    Takes ``lang`` and ``text``; null languages count as ``und``, null texts as empty, and
    other columns are ignored. Repeated rows count as often as they occur. Returns lang,
    rank, phrase, a (its occurrences), l and r (those of its two parts), n (all words of
    the language) and score, which is 1000 * a * n / (l * r), rounded down, for the cut that
    makes it least. Phrases that only occur within a longer one are left out. Ties go by
    a, then by the phrase.
    """
    counts, total = phrase_counts(documents, longest, least_count)
    size = F.size(F.split("phrase", " "))
    candidates = counts.withColumn("size", size).where("size > 1")
    # A phrase that always stands within a longer one always stands within one a word longer.
    shorter = F.explode(F.array(_words_of("phrase", 1, F.col("size") - 1), _words_of("phrase", 2, F.col("size"))))
    within = candidates.where("size > 2").select("lang", shorter.alias("phrase"), F.col("n").alias("a")).distinct()
    free = candidates.withColumnRenamed("n", "a").join(within, ["lang", "phrase", "a"], "left_anti")

    cut = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.select("*", _words_of("phrase", 1, F.col("cut")).alias("head"), _words_of("phrase", F.col("cut") + 1, F.col("size")).alias("tail"))
    cut = (cut.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
           .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
           .join(total.withColumnRenamed("words", "n"), "lang"))
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("a", "n", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), exact["l"] * exact["r"])
    best = (cut.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select("*", "least.score", "least.l", "least.r"))
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
