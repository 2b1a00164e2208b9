"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams (of one to ``GRAM_BYTES``
bytes, together) that both contain, however often. A Nyström approximation expresses
the kernel by its values at some landmark texts, and one ridge regression for each
language against the rest is fitted on those. A prediction is linear in the n-grams a
text contains, so landmarks and regressions fold into one matrix, and texts are scored
by the batch with one matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from .hashing import slices
from .store import read_table, stored

GRAM_BYTES = 4
BUCKETS = 1 << 15
LANDMARKS = 256
RIDGE = 1e-2
UNDETERMINED = "und"
#: Texts of each language that a model learns from, at most (in expectation).
TEXTS_PER_LANGUAGE = 500

_BLOCK = 128
#: Groups in which the sample is summed.
_SUM_GROUPS = 8


def letters_only(column: pa.Array) -> pa.Array:
    """Lower-cased words of letters, with one space before, between and after them."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.binary_join_element_wise(" ", column, " ", "")), r"\P{L}+", " ")


def gram_presence(column: pa.Array):
    """Blocks (first text, matrix): which n-gram buckets each text has, one row a text.
    Texts without letters have none."""
    # A few texts at a time: each step of the cleaning makes a copy.
    pieces = ((start, part) for start in range(0, len(column), _BLOCK) for part in slices(letters_only(column.slice(start, _BLOCK))))
    for start, part in pieces:
        for first in range(0, len(part.offsets) - 1, _BLOCK):
            offsets = part.offsets[first:first + _BLOCK + 1]
            data = part.data[offsets[0]:offsets[-1]].astype(np.uint32)
            lengths = np.diff(offsets)
            row = np.repeat(np.arange(len(lengths)), lengths)
            present = np.zeros((len(lengths), BUCKETS), dtype=np.uint8)
            grams = np.zeros(len(data), dtype=np.uint32)
            for size in range(1, GRAM_BYTES + 1):
                count = len(data) - size + 1
                if count < 1:
                    break
                grams = grams[:count] << np.uint32(8) | data[size - 1:]
                bucket = (grams * np.uint32(2654435769) + np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(17)
                inside = row[:count] == row[size - 1:]
                present[row[:count][inside], bucket[inside]] = 1
            present[lengths <= 1] = 0
            yield start + part.first + first, present


@arrow_udf(BinaryType())
def _packed_presence(text: pa.Array) -> pa.Array:
    rows = [row.tobytes() for _, present in gram_presence(text) for row in np.packbits(present, axis=1)]
    return pa.array(rows, pa.binary())


class LanguageModel(NamedTuple):
    """``weights`` has a row for each n-gram bucket and a column for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """struct(language, score): ``und`` and 0 for a null text or one without letters.
        The score runs from 0 to 1; one half says no better than the rest."""
        names, weights = np.array([*self.languages, UNDETERMINED], dtype=object), self.weights

        @arrow_udf("language string, score double")
        def language(column: pa.Array) -> pa.Array:
            best, scores = [np.empty(0, np.int64)], [np.empty(0)]
            for _, present in gram_presence(column):
                number = present.sum(axis=1, dtype=np.int64)
                if weights.shape[1]:
                    product = present.astype(np.float32) @ weights / np.sqrt(np.maximum(number, 1))[:, None]
                    best.append(np.where(number > 0, product.argmax(axis=1), -1))
                    scores.append(np.where(number > 0, np.clip((product.max(axis=1) + 1) / 2, 0, 1), 0))
                else:
                    best.append(np.full(len(present), -1))
                    scores.append(np.zeros(len(present)))
            return pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores), pa.float64())],
                names=["language", "score"])

        return language(text)


def _kernel_sums(landmarks: np.ndarray, languages: list[str]):
    """Sums over texts of the products of their landmark values with each other and with
    their labels (1 for the own language, -1 for the others)."""
    names = np.array(languages)

    def sums(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by([("grams", "ascending"), ("lang", "ascending")])
        total, dense = np.zeros((len(landmarks), len(landmarks) + len(names))), _unit_rows(landmarks)
        for first in range(0, len(texts), _BLOCK):
            part = texts.slice(first, _BLOCK).combine_chunks()
            value = (_unit_rows(_rows(part["grams"].combine_chunks())) @ dense.T).astype(np.float64)
            label = np.where(np.array(part["lang"].to_pylist())[:, None] == names, 1.0, -1.0)
            total += value.T @ np.hstack((value, label))
        return pa.table({"n": [len(texts)], "sums": pa.array([total.tobytes()], pa.binary())})
    return sums


def _rows(packed: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(value.as_buffer(), np.uint8) for value in packed])


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    present = np.unpackbits(packed, axis=1).astype(np.float32)
    present /= np.sqrt(present.sum(axis=1, keepdims=True))
    return present


def fit_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of ``labelled`` (text, lang) from a sample of its rows.

    The sample takes about ``texts_per_language`` rows of each language, chosen by the
    hash of the text, and copies once. It stays on the executors; only ``LANDMARKS`` rows of 4 KB and sums of
    fixed size come to the driver. Rows without lang or letters teach nothing. Without
    any other row, all texts are ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    shares = {row["lang"]: texts_per_language / row["count"] for row in labelled.groupBy("lang").count().collect()}
    nothing = LanguageModel([], np.empty((BUCKETS, 0), dtype=np.float32))
    if not shares:
        return nothing
    share = F.element_at(F.create_map(*(F.lit(x) for item in shares.items() for x in item)), F.col("lang"))
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1 << 20)) / (1 << 20)
    sample = stored(labelled.where(draw < share).select("lang", _packed_presence("text").alias("grams"))
                    .where(F.col("grams") != F.lit(bytes(BUCKETS // 8))).distinct())
    languages = sorted(row["lang"] for row in sample.select("lang").distinct().collect())
    if not languages:
        return nothing
    # Every task sends its first rows to the driver, so these are hashes; only the chosen texts follow.
    place = F.xxhash64("grams")
    first = [row[0] for row in sample.select(place.alias("place")).distinct().orderBy("place").limit(LANDMARKS).collect()]
    chosen = sample.where(place <= first[-1]).select("grams").distinct().toArrow().sort_by("grams")
    landmarks = _rows(chosen.column("grams").combine_chunks())

    # A fixed number of groups in a fixed order: few sums for the driver, and the same in every run.
    dealt = sample.groupBy(F.pmod(place, F.lit(_SUM_GROUPS)).alias("group"))
    parts = sorted(dealt.applyInArrow(_kernel_sums(landmarks, languages), "n long, sums binary").collect())
    total = sum(np.frombuffer(part["sums"]).reshape(len(landmarks), -1) for part in parts)
    dense = _unit_rows(landmarks)
    values, vectors = np.linalg.eigh((dense @ dense.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    root = vectors[:, usable] / np.sqrt(values[usable])
    inner = root.T @ total[:, :len(landmarks)] @ root
    inner += RIDGE * sum(part["n"] for part in parts) / len(root) * np.eye(len(inner))
    ridge = np.linalg.solve(inner, root.T @ total[:, len(landmarks):])
    return LanguageModel(languages, (dense.T @ (root @ ridge)).astype(np.float32))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out of learning.

    A document is held out when the CRC-32 of its doc_id, as text, leaves 2 when divided
    by 4. One without a doc_id is neither held out nor learned from.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = fit_language_model(documents.where(fold != 2))
    return (documents.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), model.predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))
