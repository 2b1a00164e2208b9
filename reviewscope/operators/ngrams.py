"""Word unigrams and bigrams, term statistics and top terms.

Terms of a document: lower-cased text split into maximal runs of two or more
word characters, stop words removed, then the unigrams plus the bigrams of
adjacent remaining words. Term statistics (occurrences and document
frequency) are counted by the batch and then added up by a grouped sum,
combined map-side, so common terms never gather in one task.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.operators.review_texts import split_words

# Terms are found and counted in tasks; ship the code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Word characters stay, all other bytes become spaces.
_WORD_BYTES = bytes(byte if chr(byte) in f"{string.ascii_lowercase}{string.digits}_" else ord(" ") for byte in range(256))
_STATS = {"term": T.StringType(), "occurrences": T.LongType(), "doc_freq": T.LongType()}

# Upper bound on stop words broadcast to tasks.
MAX_STOP_WORDS = 100_000


def load_stop_words(stop_words: DataFrame) -> list[str]:
    """The stop words in lower case, after checking that they are within the broadcast bound."""
    rows = stop_words.select(F.lower("word")).limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list holds more than {MAX_STOP_WORDS} words")
    return [row[0] for row in rows if row[0] is not None]


def _words(texts: pa.Array, stop_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts that are no stop words, and the text of each."""
    lists = split_words(texts, _WORD_BYTES)
    words, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    kept = pc.and_(pc.greater(pc.binary_length(words), 1), pc.invert(pc.is_in(words, value_set=stop_words)))
    return words.filter(kept), text[kept.to_numpy(zero_copy_only=False)]


def terms_of(texts: pa.Array, stop_words: pa.Array) -> pa.Array:
    """Of each text the words that are no stop words, then each two neighbours of them; null lists for null texts."""
    words, text = _words(texts, stop_words)
    first = np.flatnonzero(text[1:] == text[:-1])
    pairs = pc.binary_join_element_wise(words.take(pa.array(first)), words.take(pa.array(first + 1)), " ")
    owner = np.concatenate((text, text[first]))
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(texts)))))
    terms = pa.concat_arrays([words, pairs]).take(pa.array(np.argsort(owner, kind="stable")))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), terms, mask=texts.is_null())


def with_terms(df: DataFrame, text_col: str, stop_words: DataFrame, out: str = "terms") -> DataFrame:
    """Add ``out``: unigrams then bigrams of the non-stop words of ``text_col``."""
    shared = df.sparkSession.sparkContext.broadcast(load_stop_words(stop_words))

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return terms_of(texts, pa.array(shared.value, pa.string()))

    return df.withColumn(out, terms(F.col(text_col)))


def _batch_stats(batch: pa.RecordBatch) -> pa.Table:
    """The term statistics of a batch of groups and, last, term lists."""
    *groups, lists = batch.columns
    names = batch.schema.names[:-1]
    terms = lists.flatten().dictionary_encode()
    each = pa.table({"row": pc.list_parent_indices(lists), "term": terms.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    held = pa.table([*(group.take(each["row"]) for group in groups), each["term"], each["count_all"]], [*names, "term", "n"])
    total = held.group_by([*names, "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    return pa.table([*(total[name] for name in names), terms.dictionary.take(total["term"]), total["n_sum"], total["n_count"]],
                    [*names, "term", "occurrences", "doc_freq"])


def _summed(docs: DataFrame, counted) -> DataFrame:
    """What ``counted`` finds in the batches of ``docs``, added up by group (all columns but the last) and term."""
    groups = docs.schema.fields[:-1]
    counts = T.StructType([*groups, *(T.StructField(name, kind) for name, kind in _STATS.items())])
    return (docs.mapInArrow(counted, counts).groupBy(*(field.name for field in groups), "term")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("doc_freq").alias("doc_freq")))


def term_stats(docs: DataFrame, terms_col: str = "terms", group_cols=()) -> DataFrame:
    """Per (group, term): total occurrences and number of documents holding it.

    Terms are counted in each batch of documents first, so that few rows are left to add up.
    """
    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            yield from _batch_stats(batch).to_batches()

    return _summed(docs.select(*group_cols, terms_col), counted)


def text_term_stats(docs: DataFrame, text_col: str, stop_words: DataFrame, group_cols=()) -> DataFrame:
    """As :func:`term_stats` of the terms of ``text_col``, which never leave the task that finds them."""
    shared = docs.sparkSession.sparkContext.broadcast(load_stop_words(stop_words))

    def counted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stops = pa.array(shared.value, pa.string())
        for batch in source:
            *groups, texts = batch.columns
            listed = pa.RecordBatch.from_arrays([*groups, terms_of(texts, stops)], batch.schema.names)
            yield from _batch_stats(listed).to_batches()

    return _summed(docs.select(*group_cols, text_col), counted)


def top_terms(docs: DataFrame, terms_col: str, top_n: int, min_df_floor: int,
              min_df_share: float, vocab_cap: int, group_cols=(), stop_words: DataFrame | None = None) -> DataFrame:
    """Most frequent terms per group after a document-frequency floor and a vocabulary cap.

    ``docs`` are the documents (non-empty texts). With ``stop_words``, ``terms_col`` holds
    their texts instead of lists of terms. The floor per group is
    max(min_df_floor, floor(min_df_share * n)), n the group's documents. Of the
    terms passing it, the ``vocab_cap`` most frequent form the vocabulary and
    its ``top_n`` most frequent are returned with 1-based ranks; ties go to the
    smaller term.
    """
    groups = list(group_cols)
    stats = term_stats(docs, terms_col, groups) if stop_words is None else text_term_stats(docs, terms_col, stop_words, groups)
    n_docs = docs.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    floor_ = F.greatest(F.lit(min_df_floor), F.floor(F.col("_n") * F.lit(min_df_share)))
    if groups:
        # One row per group (rating buckets, a handful of rows): a tiny broadcast side.
        passing = stats.join(F.broadcast(n_docs), groups).where(F.col("doc_freq") >= floor_)
    else:
        n_total = n_docs.select(floor_.alias("f")).scalar()
        passing = stats.where(F.col("doc_freq") >= n_total)
    w = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy(
        F.desc("occurrences"), F.asc("term"))
    keep = min(top_n, vocab_cap)
    return (passing.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= keep)
            .select(*groups, F.col("rank").cast("int"), F.col("term").alias("keyword"),
                    F.col("occurrences").alias("count")))
