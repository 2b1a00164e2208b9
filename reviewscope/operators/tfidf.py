"""TF-IDF over word unigrams and bigrams with a bounded vocabulary.

Vocabulary: terms held by at least max(floor, floor(share * n)) documents,
then the ``max_features`` most frequent (ties by term). idf is the smoothed
ln((1 + n) / (1 + df)) + 1, and each document's tf * idf vector is scaled to
unit length.

The vocabulary is small enough for every task, so documents are weighted where
they are, by the batch, and never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.operators.ngrams import term_stats, text_term_stats

# Documents are weighted in tasks; ship the code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vocabulary(docs: DataFrame, terms_col: str, n_docs, min_df_floor: int, min_df_share: float,
               max_features: int, stop_words: DataFrame | None = None) -> DataFrame:
    """(idx, term, doc_freq, idf) with idx 0-based in frequency order; at most max_features rows.

    With ``stop_words``, ``terms_col`` holds texts instead of lists of terms.
    """
    stats = term_stats(docs, terms_col) if stop_words is None else text_term_stats(docs, terms_col, stop_words)
    floor_ = F.greatest(F.lit(min_df_floor), F.floor(n_docs * F.lit(min_df_share)))
    passing = stats.where(F.col("doc_freq") >= floor_)
    ranked = passing.withColumn(
        "idx", F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("term"))) - 1)
    kept = ranked.where(F.col("idx") < max_features)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    return kept.select(F.col("idx").cast("int"), "term", "doc_freq", idf.alias("idf"))


def term_frequencies(terms_col: str) -> Column:
    """ARRAY<STRUCT<term, tf>> of a row's distinct terms with their counts.

    Sorted, equal terms are neighbours, and a term's count is the distance from its first
    place to that of the next one.
    """
    def counted(terms: Column, firsts: Column) -> Column:
        return F.transform(firsts, lambda first, i: F.struct(
            F.get(terms, first).alias("term"), (F.coalesce(F.get(firsts, i + 1), F.size(terms)) - first).alias("tf")))

    def firsts_of(terms: Column) -> Column:
        places = F.transform(terms, lambda term, i: F.when((i == 0) | (term != F.get(terms, i - 1)), i))
        return F.filter(places, lambda place: place.isNotNull())

    return _once(F.sort_array(terms_col), lambda terms: _once(firsts_of(terms), lambda firsts: counted(terms, firsts)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, not again for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def weigh(lists: pa.Array, terms: pa.Array, idf: np.ndarray) -> pa.Array:
    """The unit-length vector of each term list, ordered by place in ``terms``; empty if it holds none of them."""
    place = pc.index_in(lists.flatten(), value_set=terms)
    known = place.is_valid().to_numpy(zero_copy_only=False)
    row = pc.list_parent_indices(lists).to_numpy()[known].astype(np.int64)
    cell, count = np.unique(row * len(terms) + place.drop_null().to_numpy(), return_counts=True)
    row, idx = np.divmod(cell, max(len(terms), 1))
    weight = count * idf[idx]
    norm = np.sqrt(np.bincount(row, weights=weight * weight, minlength=len(lists)))
    entries = pa.StructArray.from_arrays([pa.array(idx, pa.int32()), terms.take(pa.array(idx)), pa.array(weight / norm[row])], ["idx", "term", "weight"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(lists) + 1)), pa.int32()), entries)


def tfidf_vectors(docs: DataFrame, doc_id: str, terms_col: str, vocab: DataFrame,
                  carry: list[str] = ()) -> DataFrame:
    """One row per document holding a vocabulary term: ``doc_id``, carried columns and
    ``vec`` ARRAY<STRUCT<idx, term, weight>> (unit length, ordered by idx)."""
    # At most max_features rows.
    listed = sorted((row.idx, row.term, row.idf) for row in vocab.select("idx", "term", "idf").collect())
    shared = docs.sparkSession.sparkContext.broadcast(([term for _, term, _ in listed], np.array([idf for *_, idf in listed])))

    @F.arrow_udf("array<struct<idx: int, term: string, weight: double>>")
    def vectors(lists: pa.Array) -> pa.Array:
        terms, idf = shared.value
        return weigh(lists, pa.array(terms, pa.string()), idf)

    # The filter would otherwise run the function once more, for itself.
    weighted = docs.select(doc_id, *(c for c in carry if c != doc_id), vectors.asNondeterministic()(terms_col).alias("vec"))
    return weighted.where(F.size("vec") > 0)
