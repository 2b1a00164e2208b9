"""From raw documents to a training mix, in five stages.

Each stage is a function (spark, docs, data_dir) -> DataFrame. ``run`` writes every
stage's result to shared storage and reads it back as the next one's input, so a lost
executor costs one stage's tasks and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.decontaminate import without_leaks
from reviewscope.llm.language_id import UNDETERMINED, fit_language_model
from reviewscope.llm.near_duplicates import without_near_duplicates
from reviewscope.llm.secret_scan import without_secrets
from reviewscope.llm.source_mix import mix_sources, word_count
from reviewscope.llm.store import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    model = fit_language_model(docs)
    return docs.where(model.predict("text")["language"] != UNDETERMINED)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blot out secrets; every document stays, with its new length."""
    cleaned = without_secrets(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources at their target weights: adds size, source_size, target and taken
    (words, repeats counted) and leaves out documents of which the mix takes nothing."""
    return mix_sources(docs.withColumn("size", word_count("text"))).where("taken > 0")


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_texts),
    ("benchmark", no_benchmark),
    ("secrets", no_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
