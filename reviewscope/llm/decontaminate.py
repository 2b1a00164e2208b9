"""Finding benchmark questions in documents, also with other numbers, names and units.

Windows of five words are hashed and joined with those of the benchmark, in several
readings: as they are, which finds copies whatever they hold, and as templates, in which
numbers, names and units of measure are placeholders of their type. A capitalised word
that opens a sentence may be a name or not, so there is a template for either.

What stood in the placeholders is then compared: a re-parameterised question replaces each
value by the same new value throughout, and windows that don't do so don't count. This is
looked at for each occurrence on its own, as a document may hold several variants of a
question. A document holds a question when at least ``LEAST_SHARE`` of the question's
windows occur in it.

Only windows that may be in the benchmark leave a document. A bit table of fixed size
decides that: it may let a foreign window pass, which the join then drops, but none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bit_table import bit_table, has_bit
from .hashing import Slice, mix, prefix_hashes, slices, stretch_hashes, windows
from .store import read_table, stored

WINDOW = 5
LEAST_SHARE = 0.8
#: A template with more placeholders says too little; such a window only counts as it is.
MOST_SLOTS = 3
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces ton tons l ml liter liters litre litres "
         "gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years percent dollar dollars "
         "euro euros cent cents kmh mph degree degrees watt watts kw volt volts").split()

_NUMBER, _NAME, _UNIT = mix(np.arange(3, dtype=np.uint64), 31)

_byte = np.arange(256)
_DIGIT = (_byte >= 48) & (_byte <= 57)
_CAPITAL = (_byte >= 65) & (_byte <= 90)
_SMALL = (_byte >= 97) & (_byte <= 122)
_INSIDE = _DIGIT | _CAPITAL | _SMALL | (_byte >= 128)
_STOP = np.isin(_byte, [ord(c) for c in ".!?:\n\""])
_LOWER = np.where(_CAPITAL, _byte + 32, _byte).astype(np.uint8)


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(word) for word in words])
    return np.sort(stretch_hashes(prefix_hashes(data), ends - [len(word) for word in words], ends))


_UNIT_HASHES = _hashes_of(UNITS)


class Reading(NamedTuple):
    """The hashes of words, and which of them are placeholders."""

    hashes: np.ndarray
    slot: np.ndarray


class TemplateWords(NamedTuple):
    """The words of a slice as they are, as a template, and as one in which sentences open
    with names; their byte ranges, and the first word of each text."""

    plain: Reading
    template: Reading
    opening: Reading
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def template_words(part: Slice) -> TemplateWords:
    """A word is letters and digits, with points and commas between digits. One that begins
    with a digit is a number, a unit follows a number, and a capitalised word is a name,
    though one that begins a sentence only in the last reading.
    """
    data = part.data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _INSIDE[data]
    digit = np.zeros(len(data) + 2, dtype=bool)
    digit[1:-1] = _DIGIT[data]
    inside[1:-1] |= ((data == 44) | (data == 46)) & digit[:-2] & digit[2:]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    first = np.searchsorted(starts, part.offsets)
    hashes = stretch_hashes(prefix_hashes(_LOWER[data]), starts, ends)
    plain = Reading(hashes, np.zeros(len(starts), dtype=bool))
    if not len(starts):
        return TemplateWords(plain, plain, plain, starts, ends, first)

    opens = np.ones(len(starts), dtype=bool)  # a text or sentence
    opens[1:] = edge[ends[:-1]] | _STOP[data[np.minimum(ends[:-1], len(data) - 1)]]
    opens[first[first < len(starts)]] = True
    number = _DIGIT[data[starts]]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    name = _CAPITAL[data[starts]] & (ends - starts > 1) & ~_CAPITAL[second]
    place = np.minimum(np.searchsorted(_UNIT_HASHES, hashes), len(_UNIT_HASHES) - 1)
    unit = (_UNIT_HASHES[place] == hashes) & np.concatenate(([False], number[:-1])) & ~opens
    template, opening = (Reading(np.select([number, unit, names], [_NUMBER, _UNIT, _NAME], hashes), number | unit | names)
                         for names in (name & ~opens, name))
    return TemplateWords(plain, template, opening, starts, ends, first)


def _text_windows(part: Slice, words: TemplateWords, width: int, table: np.ndarray | None) -> Iterator[tuple]:
    """(text, place, own, open, window, slots) for each reading of the windows of ``width`` words:
    ``own`` is the hash of the words as they are, ``open`` whether they also count as a template.

    Without a bit table, a width under ``WINDOW`` only takes texts of that many words.
    """
    first, own = words.first, windows(words.plain.hashes, width)
    at = np.arange(len(own))
    text = np.searchsorted(first, at, side="right") - 1
    fits = at + width <= first[text + 1]
    if table is None and width < WINDOW:
        fits &= first[text + 1] - first[text] == width
    count = lambda slot: np.convolve(slot, np.ones(width, dtype=int), mode="valid") if len(own) else np.empty(0, int)
    inner, all_names = count(words.template.slot), count(words.opening.slot)
    is_open = inner <= MOST_SLOTS - (WINDOW - width)
    # Of a text shorter than a window, too little is left without its first word.
    opens = is_open & (all_names > inner) & (all_names < width) & (width == WINDOW)
    for reading, wanted in ((words.plain, fits), (words.template, fits & is_open & (inner > 0)), (words.opening, fits & opens)):
        keys = own if reading is words.plain else windows(reading.hashes, width)
        if table is not None:
            wanted = wanted & has_bit(table, keys)
        seen = set()
        for i in np.flatnonzero(wanted).tolist():
            slots = [part.data[words.starts[k]:words.ends[k]].tobytes().decode("utf-8", "replace").lower()
                     for k in range(i, i + width) if reading.slot[k]]
            if width < WINDOW:  # A short question is one window, and each form of it is needed once.
                form = (text[i], keys[i], *slots)
                if form in seen:
                    continue
                seen.add(form)
            yield text[i] + part.first, i - first[text[i]], own[i], is_open[i], keys[i], slots


def _window_batches(widths: list[int], table: Broadcast | None):
    """Windows of each text (id, key, text); with a bit table, only those that have their bit set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2)):
                words = template_words(part)
                for width in widths:
                    found = list(_text_windows(part, words, width, table.value if table else None))
                    if not found:
                        continue
                    text, place, own, is_open, keys, slots = zip(*found, strict=True)
                    rows = pa.array(text, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place, pa.int64()), pa.array(np.array(own).view(np.int64)),
                         pa.array(is_open, pa.bool_()), pa.array(np.array(keys).view(np.int64)), pa.array(slots, pa.list_(pa.string())),
                         pa.array([width] * len(found), pa.int64())],
                        names=["id", "key", "place", "own", "open", "window", "slots", "width"])
    return run


def _template_windows(texts: DataFrame, widths: list[int], table: Broadcast | None = None) -> DataFrame:
    return texts.mapInArrow(_window_batches(widths, table), f"id {texts.dtypes[0][1]}, key long, place long, own long, open boolean, "
                                                            "window long, slots array<string>, width long")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")


def _shares(windows_found: DataFrame, by: list[str], sizes: DataFrame) -> DataFrame:
    """The share of each question's windows (own, open, exact) that occur, all as they are or
    those that count as templates in any form, and whether some only occur in another form."""
    each = windows_found.groupBy(*by, "own").agg(F.max("open").alias("open"), F.max("exact").alias("exact"))
    return (each.groupBy(*by).agg(F.count_if("exact").alias("n_exact"), F.count_if("open").alias("n_open"), (~F.min("exact")).alias("changed"))
            .join(sizes, "item_id")
            .withColumn("share", F.greatest(F.col("n_exact") / F.col("n_windows"), F.try_divide("n_open", "n_templates"))))


def _leaks(documents: DataFrame, benchmark: DataFrame, least_share: float) -> DataFrame:
    """(id, key, item_id, share, changed) for each question that a document holds."""
    questions = stored(_template_windows(benchmark.select("item_id", F.xxhash64("text"), "text"), list(range(1, WINDOW + 1)))
                       .select(F.col("id").alias("item_id"), F.col("place").alias("number"), "own", "open", "window", F.col("slots").alias("asked"), "width"))
    sizes = (questions.groupBy("item_id", "own").agg(F.max("open").alias("open"), F.max(F.col("number") + F.col("width")).alias("end"))
             .groupBy("item_id").agg(F.count("*").alias("n_windows"), F.count_if("open").alias("n_templates"), F.max("end").alias("n_words")))
    widths = sorted(row[0] for row in questions.select("width").distinct().collect())
    table = documents.sparkSession.sparkContext.broadcast(bit_table(questions, "window"))
    found = stored(_template_windows(_keyed(documents), widths, table).select("id", "key", "place", "window", "slots")
                   .join(questions, "window").where(F.size("asked") == F.size("slots"))
                   .select("id", "key", "item_id", "own", "open", (F.size("asked") == 0).alias("exact"),
                           (F.col("place") - F.col("number")).alias("offset"), "asked", "slots").distinct())

    whole = ["id", "key", "item_id"]
    same = lambda a, b: (a["id"].eqNullSafe(b["id"])) & (a["key"] == b["key"]) & (a["item_id"].eqNullSafe(b["item_id"]))
    # Whatever the values are, a document can't hold more of a question than this.
    likely = _shares(found, whole, sizes).where(F.col("share") >= least_share).select(*whole, "n_words")
    found = found.alias("f").join(likely.alias("l"), same(found, likely)).select("f.*", "n_words")

    # An occurrence is one offset; or, with words put in or left out, a range of offsets that is
    # shorter than the question and overlaps the next by half; or the whole document.
    half = F.greatest(F.floor(F.col("n_words") / 2), F.lit(1))
    step = F.floor(F.col("offset") / half)
    part = lambda kind, number: F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"))
    found = stored(found.withColumn("part", F.explode(F.array(part(0, F.lit(0)), part(1, F.col("offset")), part(2, step), part(2, step - 1)))))

    # For each value of a question, the value that most often stands in its place.
    group = [*whole, "part"]
    pairs = found.select(*group, F.explode(F.arrays_zip("asked", "slots")).alias("pair")).select(*group, "pair.*")
    usual = (pairs.groupBy(*group, "asked", "slots").count().groupBy(*group, "asked")
             .agg(F.max(F.struct("count", F.col("asked") == F.col("slots"), "slots")).alias("usual"))
             .groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("asked", "usual.slots"))).alias("usual")))
    placed = found.alias("f").join(usual.alias("u"), same(found, usual) & (found["part"] == usual["part"]), "left").select("f.*", "usual")
    consistent = F.col("exact") | F.coalesce(F.transform("asked", lambda value: F.element_at("usual", value)) == F.col("slots"), F.lit(False))
    return (_shares(placed.where(consistent), group, sizes).where(F.col("share") >= least_share)
            .groupBy(*whole).agg(F.max(F.struct("share", (~F.col("changed")).alias("kept"))).alias("best"))
            .select(*whole, "best.share", (~F.col("best.kept")).alias("changed")))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The questions of ``benchmark`` (item_id, text) that ``documents`` (doc_id, text) hold.

    One row for each document and question: doc_id, item_id, share (of the question's
    windows) and changed (whether numbers, names or units were replaced). A question of
    fewer than five words is one window; null texts are never found. Repeated rows count once.
    """
    return _leaks(documents, benchmark, least_share).select(F.col("id").alias("doc_id"), "item_id", "share", "changed").distinct()


def without_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``documents`` without those that hold a question of ``benchmark``; columns stay."""
    leaks = stored(_leaks(documents, benchmark, least_share).select("id", "key").distinct())
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["id"]) & (F.xxhash64(documents["text"]) == leaks["key"]), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark, and which."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
