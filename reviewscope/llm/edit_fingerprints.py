"""Fingerprints that follow the edit distance of texts (order min-hash).

The k-mers of a text, here ``KMER_WORDS`` consecutive words, are numbered by occurrence,
so that repeats count. The ones with the smallest hashes are selected, neighbours among
them are put back into their order in the text, and each such tuple is hashed. Texts that
hold the same words in another order therefore differ, unlike with plain min-hash. One
ranking of all k-mers serves every tuple, in place of a hash function for each.

Long stretches without a space, as in Chinese, Japanese, Thai or minified code, count as
overlapping pieces of a few characters, each like a word.

All of it is column expressions, linear in the text apart from one sort of numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .store import read_table, stored

KMER_WORDS = 2
TUPLES = 64
#: Characters of a word; a longer one is cut into overlapping pieces.
LONGEST_WORD = 20
PIECE = 4
#: Documents in a stretch of consecutive doc_ids, about.
STRETCH = 4096

_SPACE = r"[\x20\x09-\x0D]+"
_PLACE_BITS = 24
_PLACES = (1 << _PLACE_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _packed(rank: Column, place: Column) -> Column:
    """The upper bits of ``rank`` over the place, so that sorting goes by rank."""
    return F.shiftleft(F.shiftright(rank, _PLACE_BITS), _PLACE_BITS).bitwiseOR(place.bitwiseAND(F.lit(_PLACES)))


def fingerprint(text: Column | str) -> Column:
    """Array of up to ``TUPLES`` integers; empty for a null text or one without words.
    Equal texts have equal fingerprints."""
    def kmers(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda word, i: _packed(
            F.xxhash64(word, *(F.get(words, i + k) for k in range(1, KMER_WORDS))), i.cast("long"))))

    def kmer(own: Column, i: Column) -> Column:
        return F.shiftright(F.get(own, i), _PLACE_BITS)

    # Sorted, equal k-mers are neighbours in text order. First occurrences rank by the
    # k-mer's own hash; where runs of the others start gives their numbers.
    def numbered(again: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(again) - 1), lambda i: (i == 0) | (kmer(again, i) != kmer(again, i - 1)))
        numbers = _let(starts, lambda at: F.flatten(F.transform(
            at, lambda start, i: F.sequence(F.lit(2), F.coalesce(F.get(at, i + 1), F.size(again)) - start + 1))))
        return _let(numbers, lambda number: F.transform(again, lambda x, i: _packed(
            F.xxhash64(F.shiftright(x, _PLACE_BITS), F.get(number, i)), x)))

    def least(own: Column) -> Column:
        repeats = F.filter(own, lambda x, i: F.shiftright(x, _PLACE_BITS) == kmer(own, i - 1))
        return _let(repeats, lambda again: F.when(F.size(again) == 0, F.slice(own, 1, TUPLES + 1)).otherwise(
            F.slice(F.sort_array(F.concat(F.slice(F.array_except(own, again), 1, TUPLES + 1), numbered(again))), 1, TUPLES + 1)))

    def tuples(own: Column) -> Column:
        def pair(a: Column, i: Column) -> Column:
            b = F.get(own, i + 1)
            first, second = F.shiftright(a, _PLACE_BITS), F.shiftright(b, _PLACE_BITS)
            in_order = b.isNull() | (a.bitwiseAND(F.lit(_PLACES)) < b.bitwiseAND(F.lit(_PLACES)))
            return F.when(in_order, F.hash(first, second)).otherwise(F.hash(second, first))
        return F.slice(F.transform(own, pair), 1, F.greatest(F.size(own) - 1, F.lit(1)))

    # One split into characters keeps this linear; the last few begin no whole piece.
    def pieces(word: Column) -> Column:
        return _let(F.split(word, ""), lambda letters: F.transform(
            F.slice(letters, 1, F.size(letters) - PIECE + 1),
            lambda letter, i: F.concat(letter, *(F.get(letters, i + k) for k in range(1, PIECE)))))

    def cut(words: Column) -> Column:
        is_long = lambda word: F.length(word) > LONGEST_WORD
        return F.when(F.exists(words, is_long), F.flatten(F.transform(
            words, lambda word: F.when(is_long(word), pieces(word)).otherwise(F.array(word))))).otherwise(words)

    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    prints = _let(_let(_let(_let(words, cut), kmers), least), tuples)
    return F.coalesce(prints, F.array().cast("array<int>"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of tuples that two fingerprints have in common; 1 for two empty ones."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def written(print_: Column | str) -> Column:
    """A fingerprint as text, eight hexadecimal digits for each tuple."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, print, next_text, next_print): each text and its fingerprint with those
    of the next document by doc_id; the last has the first one's. Null texts are empty;
    documents without an id come first.

    Consecutive ids make stretches of about ``STRETCH`` documents, sorted one by one; a copy
    of the next stretch's first document ends each.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / 256 for i in range(257)]
    about = documents.agg(F.percentile_approx("doc_id", steps, 10000).alias("bounds"), F.count("*").alias("n")).first()
    bounds = sorted(set(about["bounds"] or ()))
    parts = max(1, round(about["n"] / STRETCH / max(1, len(bounds) - 1)))
    lows = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<bigint>")
    # Even parts of each range between two quantiles.
    above = F.size(F.filter(lows, lambda low: low <= F.col("doc_id")))
    low, high = F.get(lows, above - 1), F.get(lows, above)
    part = F.when(above == 0, 0).otherwise(F.coalesce(F.floor((F.col("doc_id") - low) * parts / (high - low)), F.lit(0)))
    placed = documents.withColumn("stretch", F.coalesce(above * parts + part, F.lit(-1)).cast("long"))

    # One row for each stretch; the last one is followed by the first.
    order = W.orderBy("stretch")
    firsts = placed.groupBy("stretch").agg(F.min("doc_id").alias("first_id"))
    before = F.coalesce(F.lag("stretch").over(order), F.last("stretch").over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
    firsts = stored(firsts.withColumn("guest_of", before).withColumnRenamed("stretch", "own_stretch"))
    guests = (placed.join(firsts, (F.col("stretch") == F.col("own_stretch")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
              .groupBy("guest_of").agg(F.min(F.struct("doc_id", "text")).alias("first")))
    rows = placed.select("stretch", F.lit(False).alias("guest"), "doc_id", "text").unionByName(
        guests.select(F.col("guest_of").alias("stretch"), F.lit(True).alias("guest"), "first.*"))
    following = W.partitionBy("stretch").orderBy("guest", "doc_id", "text")
    return (rows.withColumn("print", fingerprint("text"))
            .withColumns({"next_text": F.lead("text").over(following), "next_print": F.lead("print").over(following)})
            .where("not guest").drop("stretch", "guest"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose last half
    comes from the beginning of the next document, and how alike they are."""
    pairs = with_next(read_table(spark, data_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    prints = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                          F.col("print").alias("own"), fingerprint(edited).alias("edited"), F.col("next_print").alias("next"))
    return prints.select("doc_id", "n_chars", "edited_sha256", written("own").alias("fingerprint"), written("edited").alias("edited_fingerprint"),
                         likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))
