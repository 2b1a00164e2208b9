"""Schema report and data-quality profiles of the source tables and the base."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.plans.common import job, with_base
from reviewscope.plans.ingest import inspect_sources, join_items, latest_items, paired_sources
from reviewscope.sources.schema import FIELD_CANDIDATES, complete_sources, standardize_name
from reviewscope.sources.tables import SOURCE_TABLES


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def schema_report(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> DataFrame:
    """Per source table: inferred role, source key, entity type, size and columns.

    Fails when no item table and review table share a source key.
    """
    inspected = inspect_sources(spark, data_dir, names)
    complete_sources([m for m, _ in inspected])
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(m.name).alias("table_name"), F.lit(m.source_key).alias("source_key"),
        F.lit(m.entity_type).alias("entity_type"), F.lit(m.role).alias("role"), "row_count",
        F.lit(len(m.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in m.columns]).alias("columns"))
        for m, df in inspected]
    return _union_all(frames)


@job
def ingest_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, source key, entity type, size and column list of every source table."""
    return schema_report(spark, data_dir)


@job
def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source column: position, stored type, table rows and null count (one pass per table)."""
    frames = []
    for meta, df in inspect_sources(spark, data_dir):
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                     F.lit(df.schema[c].dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
                                     F.col(f"_n{i}").alias("null_count"))
                            for i, c in enumerate(df.columns)])
        frames.append(counts.select(F.lit(meta.name).alias("table_name"), "_rows",
                                    F.inline(entries)))
    return _union_all(frames).select("table_name", "column_name", F.col("position").cast("int"),
                                     "data_type", F.col("_rows").alias("row_count"), "null_count")


def _metadata_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


@job
def standardize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower snake-case name of every source column and whether two columns collide."""
    rows = []
    for meta, _ in inspect_sources(spark, data_dir):
        std = [standardize_name(c) for c in meta.columns]
        rows += [(meta.name, c, s, std.count(s) > 1) for c, s in zip(meta.columns, std)]
    return _metadata_frame(spark, rows,
                           "table_name string, column_name string, standard_name string, collides boolean")


@job
def field_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which physical columns feed each logical field across the source tables."""
    sources: dict[str, list[str]] = {}
    for meta, _ in inspect_sources(spark, data_dir):
        for logical, physical in meta.fields.items():
            sources.setdefault(logical, []).append(f"{meta.name}:{physical}")
    rows = [(logical, sorted(sources[logical])) for logical in FIELD_CANDIDATES if logical in sources]
    return _metadata_frame(spark, rows, "logical_field string, sources array<string>")


@job
def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of nulls in every column of the harmonised review table (one pass)."""
    from reviewscope.plans.ingest import merge_sources
    merged = merge_sources(spark, data_dir)
    cols = merged.columns
    ratios = merged.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.bround(F.coalesce(F.col(f"_m{i}"), F.lit(0.0)), 4).alias("missing_ratio"))
                        for i, c in enumerate(cols)])
    return ratios.select(F.inline(entries))


@job
def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base row counts by entity type, by review score (null kept) and by rating bucket."""
    from reviewscope.plans.base import load_base
    base = load_base(spark, data_dir)
    dims = {"entity_type": F.col("entity_type"), "review_score": F.col("review_score").cast("string"),
            "rating_bucket": F.col("rating_bucket")}
    # One pass: each row contributes one entry per dimension; the grouped count
    # is combined map-side.
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims.items()])
    return (base.select(F.inline(entries)).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("review_count")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALUE_DISTRIBUTIONS_SQL = with_base("""
select 'entity_type' as dimension, entity_type as value, count(*) as review_count from base_flagged group by 2
union all
select 'review_score', cast(review_score as varchar), count(*) from base_flagged group by 2
union all
select 'rating_bucket', rating_bucket, count(*) from base_flagged group by 2""")
