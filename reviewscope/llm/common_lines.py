"""Removal of lines that many documents share: licences, menus, signatures.

Lines are compared by their 64-bit hashes, after trimming and lower-casing. Every text is
split and hashed once; all counting and matching then runs on the hashes. Of the lines
that many documents hold, a few can be so common that their places would swamp one task.
Those that make up more than one in ``HEAVY`` of all lines number fewer than ``HEAVY``,
so that they can be sent to all tasks, whatever the size of the corpus; the others are
matched by a shuffle. Only places of dropped lines go back to the texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import read_table, stored

_SPACE = " \t\n\v\f\r"
HEAVY = 1000


def line_key(line: Column) -> Column:
    """The line without white space (ASCII) at its ends and with A-Z lower-cased."""
    ascii_only = F.octet_length(line) == F.length(line)
    lower = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.btrim(lower, F.lit(_SPACE))


def without_common_lines(documents: DataFrame, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """Drop lines of at least ``least_length`` characters found in ``least_documents`` documents.

    Takes ``doc_id`` and ``text`` and returns, for each row: doc_id, n_lines (before
    dropping), n_dropped and kept, the other lines in their order. Every row is a document
    of its own, so repeated rows count as often as they occur, and all get the same result.
    A null or empty text is one empty line. Other input columns are ignored.

    Two different lines are taken for equal if their hashes are, which for a given common
    line has a chance of one in 10^19 for every other line.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    trimmed = F.transform(F.split("text", "\n", -1), line_key)
    hashed = F.transform(trimmed, lambda key: F.when(F.length(key) >= least_length, F.xxhash64(key)))
    lines = stored(texts.select("doc_id", "text_key", hashed.alias("lines")))

    once = lines.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
    common = stored(once.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents))
    total = lines.agg(F.sum(F.size("lines"))).first()[0] or 0
    heavy = F.broadcast(common.where(F.col("n") * HEAVY > total).select("line"))
    places = lines.select("doc_id", "text_key", F.posexplode("lines").alias("place", "line")).where("line is not null")
    dropped = places.join(heavy, "line").unionByName(
        places.join(heavy, "line", "left_anti").join(common.where(F.col("n") * HEAVY <= total).select("line"), "line"))
    dropped = (dropped.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("dropped"))
               .withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"}))

    found = (texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")), "left")
             .select("doc_id", "text", F.split("text", "\n", -1).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")))
    # What stays are the stretches between dropped lines.
    after = lambda i: F.when(i > 0, F.get("dropped", i - 1) + 1).otherwise(0)
    stretches = F.transform("dropped", lambda place, i: F.slice("lines", after(i) + 1, place - after(i)))
    rest = F.slice("lines", after(F.size("dropped")) + 1, F.size("lines"))
    kept = F.array_join(F.concat(F.flatten(stretches), rest), "\n")
    return found.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
                        F.when(F.size("dropped") > 0, kept).otherwise(F.col("text")).alias("kept"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    found = without_common_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
