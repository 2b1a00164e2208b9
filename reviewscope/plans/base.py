"""The analysis base: one cleaned, enriched row per distinct review.

Plan: harmonise and union both review sources -> parse score, date and text,
once, and write them -> abnormal-length threshold over all rows (before dedupe)
-> collapse re-crawled copies (grouped min_by over the few reviews whose key
may be there twice; all others stay where they are) -> join latest item
rows (size-checked broadcast) -> lexicon sentiment, flags, labels, stable id
-> write partitioned by source and review month.

Downstream jobs read the written table, so the base is computed once per
input and survives lost executors.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions import labels, periods
from reviewscope.operators.dedupe import asc_key, desc_number_key, desc_time_key, keep_first
from reviewscope.operators.lexicon import with_lexicon_sentiment
from reviewscope.operators.quantiles import approx_quantiles, exact_quantile
from reviewscope.plans.common import job, materialize, with_base
from reviewscope.plans.ingest import item_dimension, join_items, paired_sources, parsed_reviews
from reviewscope.sources.sinks import new_output_dir, write_json, write_parquet
from reviewscope.sources.tables import read_table

# A review is the same review when all of these agree (nulls equal).
DEDUPE_KEY = ["source_key", "item_id", "review_date", "review_score", "review_text_clean"]
ABNORMAL_QUANTILE = 0.995
MIN_NORMAL_LENGTH = 3
# Hashes of repeated keys that every task has room for; with more, reviews are joined to them by a shuffle.
MAX_REPEATED_KEYS = 1_000_000

# Columns of the published base table.
BASE_COLUMNS = [
    "review_id", "source_key", "entity_type", "item_id", "title", "primary_category", "review_text",
    "review_text_clean", "review_score", "review_date", "helpful_count", "rating_bucket",
    "rating_sentiment", "is_low_score", "is_high_score", "text_sentiment_score", "text_sentiment_label",
    "sentiment_mismatch_flag", "is_abnormal_text", "review_month",
]
# Further columns kept in the stored table for the aggregate jobs.
EXTRA_COLUMNS = ["review_text_length", "review_word_count", "is_empty_review", "version",
                 "downloads", "crawled_at", "copies"]
# Where a review comes from, in lower case; null if unknown.
MARKET_COLUMNS = ["country", "language"]


def max_reasonable_length(parsed: DataFrame) -> Column:
    """0.995 quantile of text length over non-empty rows, truncated; 0 when none.

    A scalar subquery over a length histogram: exact, and bounded by the
    number of distinct lengths.
    """
    q = exact_quantile(parsed.where(~F.col("is_empty_review")), "review_text_length",
                       ABNORMAL_QUANTILE, out="q")
    return q.select(F.coalesce(F.floor("q").cast("int"), F.lit(0))).scalar()


def abnormal_flag(threshold: Column) -> Column:
    return (F.col("is_empty_review") | (F.col("review_text_length") < MIN_NORMAL_LENGTH)
            | (F.col("review_text_length") > threshold))


def dedupe(parsed: DataFrame, then_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per review key: latest crawl, then more helpful votes, then smaller text,
    then the smaller value of each column in ``then_by``."""
    order = [desc_time_key(F.col("crawled_at")),
             desc_number_key(F.coalesce(F.col("helpful_count"), F.lit(0))),
             asc_key(F.col("review_text")),
             *(asc_key(F.col(name)) for name in then_by)]
    return keep_first(parsed, DEDUPE_KEY, order, count_col="copies")


def dedupe_stored(parsed: DataFrame, then_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """As :func:`dedupe`, for stored reviews with a hash ``key_hash`` of their key.

    Most reviews are there once. Their hashes tell, so that their texts needn't be sorted for it.
    """
    again = materialize(parsed.groupBy("key_hash").agg(F.count("*").alias("n")).where("n > 1").select("key_hash"))
    if again.count() <= MAX_REPEATED_KEYS:
        again = F.broadcast(again)
    single, several = (parsed.join(again, "key_hash", kind).drop("key_hash") for kind in ("left_anti", "left_semi"))
    return single.withColumn("copies", F.lit(1).cast("bigint")).unionByName(dedupe(several, then_by))


def review_id() -> Column:
    """source_item_yyyyMMdd_suffix; the suffix hashes the full review key, so ids are
    stable across runs and unique (128-bit digest, 64 bits kept, within one item-day)."""
    key = F.concat_ws(
        "\u001f", F.col("source_key"), F.col("item_id").cast("string"),
        F.coalesce(F.unix_micros("review_date").cast("string"), F.lit("~")),
        F.coalesce(F.col("review_score").cast("string"), F.lit("~")), F.col("review_text_clean"))
    day = F.date_format(F.coalesce(F.col("review_date"), F.lit("1970-01-01").cast("timestamp")), "yyyyMMdd")
    return F.concat_ws("_", F.col("source_key"), F.col("item_id").cast("string"), day,
                       F.substring(F.md5(key), 1, 16))


def analysis_base(spark: SparkSession, data_dir: str, crawled_before: dt.date | None = None) -> DataFrame:
    """The full base (published columns plus the extra ones), or the base as it was when only
    the reviews crawled before a day (UTC) were known. Parsed reviews are written at once,
    the rest is a lazy plan."""
    items, reviews = paired_sources(spark, data_dir)
    if crawled_before is not None:
        reviews = reviews.where(F.col("crawled_at") < F.lit(crawled_before).cast("timestamp"))
    markets = {name: F.nullif(F.lower(F.trim(name)), F.lit("")) for name in MARKET_COLUMNS}
    parsed_path = new_output_dir(spark, "parsed")
    write_parquet(parsed_reviews(reviews).drop("raw_score", "raw_date").withColumns(markets)
                  .withColumn("key_hash", F.xxhash64(*DEDUPE_KEY)), parsed_path)
    parsed = spark.read.parquet(parsed_path)
    threshold = max_reasonable_length(parsed)
    unique = dedupe_stored(parsed, MARKET_COLUMNS)
    dim = item_dimension(items)
    joined = join_items(unique, dim, ["title", "primary_category", "downloads"])
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    scored = with_lexicon_sentiment(joined, "review_text", lexicon)
    score = F.col("review_score")
    out = (scored
           .withColumn("title", F.coalesce(F.col("title"), F.lit("")))
           .withColumn("primary_category", F.coalesce(F.col("primary_category"), F.lit("Unknown")))
           .withColumn("helpful_count", F.coalesce(F.col("helpful_count"), F.lit(0)).cast("bigint"))
           .withColumn("downloads", F.coalesce(F.col("downloads"), F.lit(0)).cast("bigint"))
           .withColumn("rating_bucket", labels.rating_bucket(score))
           .withColumn("rating_sentiment", labels.rating_sentiment(score))
           .withColumn("is_low_score", labels.is_low_score(score))
           .withColumn("is_high_score", labels.is_high_score(score))
           .withColumn("sentiment_mismatch_flag",
                       labels.sentiment_mismatch(F.col("rating_sentiment"), F.col("text_sentiment_label")))
           .withColumn("is_abnormal_text", abnormal_flag(threshold))
           .withColumn("review_month", periods.month_label(F.col("review_date")))
           .withColumn("review_id", review_id()))
    return out.select(*BASE_COLUMNS, *EXTRA_COLUMNS, *MARKET_COLUMNS)


def new_base_location(spark: SparkSession, data_dir: str) -> str:
    """A folder for one build, so that readers of an earlier one are not disturbed."""
    return new_output_dir(spark, f"base-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}")


_BUILT: dict[tuple[str, str], str] = {}


def data_profile_of(base: DataFrame) -> DataFrame:
    """One-row profile of a base; merged rows are the sum of copies (every raw row is in one group)."""
    return base.agg(
        F.sum("copies").cast("bigint").alias("merged_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("analysis_rows"),
        F.bround(F.coalesce(F.avg(F.col("is_empty_review").cast("double")), F.lit(0.0)), 4)
        .alias("empty_review_ratio"),
        F.bround(F.coalesce(F.avg(F.col("is_abnormal_text").cast("double")), F.lit(0.0)), 4)
        .alias("abnormal_text_ratio"),
        F.min("review_date").alias("min_review_date"),
        F.max("review_date").alias("max_review_date"),
        F.count_if(F.col("source_key") == "app").alias("app_rows"),
        F.count_if(F.col("source_key") == "game").alias("game_rows"),
    )


def build_base(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Build and write the base, its data profile and schema report; return the base path."""
    from reviewscope.plans.profile import schema_report

    root = out_dir or new_base_location(spark, data_dir)
    base_path = f"{root}/analysis_base"
    write_parquet(analysis_base(spark, data_dir), base_path, ["source_key", "review_month"])
    stored = spark.read.parquet(base_path)
    write_json(data_profile_of(stored), f"{root}/data_profile")
    write_json(schema_report(spark, data_dir), f"{root}/schema_report")
    _BUILT[(spark.sparkContext.applicationId, data_dir.rstrip("/"))] = base_path
    return base_path


def load_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored base for ``data_dir``, built on first use in this application.

    Within one application the input tables are treated as a snapshot; call
    :func:`build_base` to rebuild after they change.
    """
    return spark.read.parquet(base_path_of(spark, data_dir)).select(*BASE_COLUMNS, *EXTRA_COLUMNS)


def base_path_of(spark: SparkSession, data_dir: str) -> str:
    """Where the latest base of this application is, built if there is none."""
    return _BUILT.get((spark.sparkContext.applicationId, data_dir.rstrip("/"))) or build_base(spark, data_dir)


# ---------------------------------------------------------------- queries

@job
def build_analysis_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or rebuild) the stored base and return its published columns."""
    path = build_base(spark, data_dir)
    return spark.read.parquet(path).select(*BASE_COLUMNS)


@job
def assign_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable text id of every base review with its key columns."""
    return load_base(spark, data_dir).select(
        "review_id", "source_key", "item_id", "review_date", "review_text_clean", "review_score")


@job
def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews with their number of crawled copies and the kept copy's helpful votes."""
    _, reviews = paired_sources(spark, data_dir)
    parsed = parsed_reviews(reviews).select(*DEDUPE_KEY, "crawled_at", "helpful_count", "review_text")
    kept = dedupe(parsed)
    return kept.select(*DEDUPE_KEY, "copies",
                       F.coalesce(F.col("helpful_count"), F.lit(0)).cast("bigint").alias("helpful_count"))


@job
def abnormal_text_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abnormal-length threshold and how many raw rows are empty or abnormal."""
    _, reviews = paired_sources(spark, data_dir)
    parsed = parsed_reviews(reviews)
    threshold = max_reasonable_length(parsed)
    return parsed.withColumn("is_abnormal", abnormal_flag(threshold)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_empty_review")).alias("empty_rows"),
        F.count_if(F.col("is_abnormal")).alias("abnormal_rows"),
    ).select(threshold.cast("int").alias("max_reasonable_length"), "rows", "empty_rows", "abnormal_rows")


@job
def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and quality shares of a base build."""
    return data_profile_of(load_base(spark, data_dir))


@job
def approx_abnormal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exact threshold, but from a quantile sketch (rank error 1/10,000) for huge inputs."""
    _, reviews = paired_sources(spark, data_dir)
    parsed = parsed_reviews(reviews)
    sketch = (parsed.where(~F.col("is_empty_review"))
              .agg(approx_quantiles(F.col("review_text_length"), [ABNORMAL_QUANTILE])[0].alias("q"))
              .select(F.coalesce(F.col("q").cast("int"), F.lit(0))).scalar())
    return parsed.withColumn("is_abnormal", abnormal_flag(sketch)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_empty_review")).alias("empty_rows"),
        F.count_if(F.col("is_abnormal")).alias("abnormal_rows"),
    ).select(sketch.alias("max_reasonable_length"), "rows", "empty_rows", "abnormal_rows")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DATA_PROFILE_SQL = with_base("""
select cast(sum(copies) as bigint) as merged_rows, cast(sum(copies) - count(*) as bigint) as duplicate_rows,
       count(*) as analysis_rows, round_even(avg(cast(is_empty_review as double)), 4) as empty_review_ratio,
       round_even(avg(cast(is_abnormal_text as double)), 4) as abnormal_text_ratio,
       min(review_date) as min_review_date, max(review_date) as max_review_date,
       count(*) filter (where source_key = 'app') as app_rows, count(*) filter (where source_key = 'game') as game_rows
from base_flagged""")
