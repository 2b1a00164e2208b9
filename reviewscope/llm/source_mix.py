"""Mixing the sources of a corpus to target weights.

Each source gets a budget in words. Its documents stand in a random but repeatable
order, by a hash of their id; whole passes over the source are taken as long as they
fit, and of the last pass, the documents up to the one where the budget ends, which is
taken in part. That place is found by prefix sums over ranges of the hash: first over
2^16 ranges of each source, then over as many parts of the range in which the budget
ends, and so on for four rounds. No source is ever sorted, or seen, as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .store import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Bits of the 63-bit hash that are still open after each round.
_ROUNDS = (47, 31, 15, 0)


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The words to take of each source (source, source_size, target).

    Sources in order of their names, null last, weigh ``weights``, repeating. Together
    they share ``share`` times all words by weight; none gets more than ``most`` times
    its own, and what is over goes to the others. One row for each source is sorted.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_fill = W.orderBy("fill", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    weighed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * most)
               .withColumn("fill", F.col("cap") / F.col("weight")))
    # With the sources that fill up first at their caps, the others share the rest at one
    # rate; the right number of full sources is the one that gives the highest rate.
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, W.unboundedFollowing))
    rate = (F.sum("source_size").over(everything) * share - full) / open_weight
    return (weighed.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", F.least("cap", F.col("rate") * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """``documents`` with how many words the mix takes of each.

    Needs doc_id, source and size (words). Adds source_size, target (of the source) and
    taken: the words, repeats counted. Documents with equal ids of one source share
    a place in the order, and a budget that ends there is divided among them. Columns of
    the same names are replaced.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    sizes = stored(documents.select("source", key.alias("key"), "size"))
    plan = stored(source_targets(sizes, share, most, weights)
                  .withColumn("passes", F.coalesce(F.floor(F.round("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
                  .withColumn("rest", (F.round("target") - F.col("passes") * F.col("source_size")).cast("long"))
                  .withColumnRenamed("source", "of_source"))
    same = F.col("source").eqNullSafe(F.col("of_source"))

    # ``before``: words in front of the range ``part``; ``within``: words in it.
    cut = plan.where("rest > 0").select("of_source", "rest", F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("before"))
    bits = 63
    for left in _ROUNDS:
        inside = sizes.join(cut, same & (F.shiftrightunsigned("key", bits) == F.col("part")) if bits < 63 else same)
        ranges = (inside.groupBy("of_source", "rest", "before", F.shiftrightunsigned("key", left).alias("part"))
                  .agg(F.sum("size").alias("within")))
        upto = F.sum("within").over(W.partitionBy("of_source").orderBy("part").rowsBetween(W.unboundedPreceding, 0))
        cut = stored(ranges.withColumn("before", F.col("before") + upto - F.col("within"))
                     .where("before < rest and before + within >= rest"))
        bits = left
    cut = cut.select(F.col("of_source").alias("cut_source"), F.col("part").alias("cut"),
                     (F.col("rest") - F.col("before")).alias("open"), "within")
    plan = plan.join(cut, F.col("of_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")

    last_pass = (F.when(key < F.col("cut"), F.col("size"))
                 .when(key == F.col("cut"), F.floor(F.col("size") * F.col("open") / F.col("within"))).otherwise(0))
    added = {"source_size": F.col("plan.source_size"), "target": F.col("plan.target"),
             "taken": (F.col("passes") * F.col("documents.size") + last_pass).cast("long")}
    kept = [F.col(f"documents.`{name}`") for name in documents.columns if name not in added]
    return (documents.drop(*added).alias("documents").join(plan.alias("plan"), same, "left")
            .select(*kept, *(column.alias(name) for name, column in added.items())))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents: 150 percent of their words, no source more than doubled."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(stored(documents)).drop("source")
