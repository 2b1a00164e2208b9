"""Ingest: harmonise item and review tables of differing layouts into one schema.

Each source table is inspected by name and columns only (role, source key,
entity type, logical field map), then projected to the unified layout with
one ``select``. All review sources are unioned by name and joined once to the
union of all item tables on (source_key, item_id), replacing a per-source loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions import categories as cat
from reviewscope.functions import parse, text
from reviewscope.operators.dedupe import asc_key, desc_number_key, desc_time_key, keep_first
from reviewscope.operators.review_texts import parsed_text
from reviewscope.plans.common import job, with_base
from reviewscope.sources.files import inspect_files
from reviewscope.sources.schema import TableLayout, complete_sources
from reviewscope.sources.sinks import ensure_session_defaults, new_output_dir, write_parquet
from reviewscope.sources.tables import SOURCE_TABLES, path_exists, read_table, table_path

# Unified item columns and their types; absent ones are null (price for games).
ITEM_COLUMNS = {
    "title": "string", "description": "string", "store_score": "double", "ratings_count": "bigint",
    "downloads": "bigint", "content_rating": "string", "section": "string", "categories": "string",
    "developer": "string", "price": "double", "updated_at": "string",
}
# Unified raw review columns (scores and dates still as stored text).
REVIEW_COLUMNS = {
    "review_text": "string", "review_score": "string", "review_date": "string",
    "helpful_count": "bigint", "version": "string", "language": "string", "country": "string",
}


def _field(df: DataFrame, fmap: dict[str, str], logical: str, dtype: str) -> Column:
    physical = fmap.get(logical)
    if physical is None:
        return F.lit(None).cast(dtype)
    return F.col(physical).try_cast(dtype)


def _item_id(layout: TableLayout) -> Column:
    if "entity_id" not in layout.fields:
        raise ValueError(f"{layout.name} has no column for the item id; it has {', '.join(layout.columns)}")
    return F.col(layout.fields["entity_id"]).try_cast("bigint").alias("item_id")


def inspect_sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> list[tuple[TableLayout, DataFrame]]:
    """The source tables that are there, with the layout of their stored columns."""
    tables = [(name, spark.read.parquet(table_path(data_dir, name))) for name in names if path_exists(spark, table_path(data_dir, name))]
    return [(TableLayout.of(name, df.columns), df) for name, df in tables]


def harmonize_items(meta: TableLayout, df: DataFrame) -> DataFrame:
    fm = meta.fields
    return df.select(F.lit(meta.source_key).alias("source_key"),
                     _item_id(meta),
                     *[_field(df, fm, name, dtype).alias(name) for name, dtype in ITEM_COLUMNS.items()])


def harmonize_reviews(meta: TableLayout, df: DataFrame) -> DataFrame:
    fm = meta.fields
    crawl = meta.crawl_time
    return df.select(
        F.lit(meta.source_key).alias("source_key"),
        F.lit(meta.entity_type).alias("entity_type"),
        _item_id(meta),
        *[_field(df, fm, name, dtype).alias(name) for name, dtype in REVIEW_COLUMNS.items()],
        (F.col(crawl).try_cast("timestamp") if crawl else F.lit(None).cast("timestamp")).alias("crawled_at"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def paired_sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> tuple[DataFrame, DataFrame]:
    """(all item rows, all review rows) of the source tables in ``data_dir``."""
    return pair_up(inspect_sources(spark, data_dir, names))


def pair_up(inspected: list[tuple[TableLayout, DataFrame]]) -> tuple[DataFrame, DataFrame]:
    """(all item rows, all review rows) of the sources that have both; others are skipped."""
    complete = complete_sources([layout for layout, _ in inspected])
    rows = {role: [read(layout, df) for layout, df in inspected if layout.role == role and layout.source_key in complete]
            for role, read in (("info", harmonize_items), ("reviews", harmonize_reviews))}
    return _union(rows["info"]), _union(rows["reviews"])


def latest_items(items: DataFrame) -> DataFrame:
    """One row per (source_key, item_id): the latest listing.

    Order: latest 'yyyy-MM-dd' updated_at (other forms rank last), then larger
    ratings_count, then larger store score (nulls last), then the smaller
    cleaned title.
    """
    ranked = items.withColumn("title", text.clean_text(F.col("title")))
    order = [desc_time_key(parse.parse_iso_day(F.col("updated_at"))),
             desc_number_key(F.col("ratings_count")),
             desc_number_key(F.col("store_score")),
             asc_key(F.col("title"))]
    kept = keep_first(ranked, ["source_key", "item_id"], order)
    return kept.select("source_key", "item_id", *ITEM_COLUMNS.keys())


def item_dimension(items: DataFrame) -> DataFrame:
    """Latest item rows with tags and primary category, ready to join to reviews."""
    latest = latest_items(items)
    tags = cat.split_tags(F.col("categories"))
    return latest.withColumn("tags", tags).withColumn("primary_category", cat.primary_category(F.col("tags")))


def join_items(reviews: DataFrame, items: DataFrame, columns: list[str]) -> DataFrame:
    """Left join reviews to item rows of their own source (ids overlap across sources).

    Adaptive execution broadcasts the items if they turn out small, and else splits
    the partitions of hot items.
    """
    side = items.select("source_key", "item_id", *columns)
    return reviews.join(side, ["source_key", "item_id"], "left")


def with_parsed_text(df: DataFrame, raw_col: str = "review_text") -> DataFrame:
    """Cleaned text, normalised text and their measures."""
    return (df.withColumn("_parsed", parsed_text(F.col(raw_col)))
            .withColumns({"review_text": F.col("_parsed.text"), "review_text_clean": F.col("_parsed.clean"),
                          "review_text_length": F.col("_parsed.length"), "review_word_count": F.col("_parsed.words"),
                          "is_empty_review": F.col("_parsed.words") == 0})
            .drop("_parsed"))


def parsed_reviews(reviews: DataFrame) -> DataFrame:
    """Harmonised reviews with typed score and date and cleaned text; copies kept."""
    return (with_parsed_text(reviews)
            .withColumn("raw_score", F.col("review_score"))
            .withColumn("review_score", parse.parse_score(F.col("review_score")))
            .withColumn("raw_date", F.col("review_date"))
            .withColumn("review_date", parse.parse_date(F.col("review_date"))))


def ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every review in the CSV, JSON and Parquet files under ``folder``, parsed, with its
    item's title and category; written to the shared folder and read back."""
    ensure_session_defaults(spark)
    items, reviews = pair_up(inspect_files(spark, folder))
    joined = join_items(parsed_reviews(reviews), item_dimension(items), ["title", "primary_category"])
    path = new_output_dir(spark, "ingested")
    write_parquet(joined.select(
        "source_key", "entity_type", "item_id", "review_text", "review_score", "review_date",
        F.coalesce("helpful_count", F.lit(0)).cast("bigint").alias("helpful_count"), F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("primary_category", F.lit("Unknown")).alias("primary_category")), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- queries

@job
def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All review rows of both sources, each joined to its own source's latest item row."""
    items, reviews = paired_sources(spark, data_dir)
    joined = join_items(reviews, latest_items(items), ["title", "categories"])
    return joined.select(
        "source_key", "entity_type", "item_id", "review_text", "review_score", "review_date",
        "helpful_count", F.col("version").alias("app_version"), "crawled_at", "title", "categories")


@job
def latest_item_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed item: the newest listing of re-listed ids."""
    items, _ = paired_sources(spark, data_dir)
    return latest_items(items)


@job
def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with cleaned and normalised text, length, word count, emptiness."""
    _, reviews = paired_sources(spark, data_dir)
    out = with_parsed_text(reviews.withColumn("raw_text", F.col("review_text")))
    return out.select("source_key", "item_id", "raw_text", "review_text", "review_text_clean",
                      "review_text_length", "review_word_count", "is_empty_review")


@job
def parse_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw scores per source with their parsed, clipped star score and row count."""
    _, reviews = paired_sources(spark, data_dir)
    counted = reviews.groupBy("source_key", F.col("review_score").alias("raw_score")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counted.select("source_key", "raw_score",
                          parse.parse_score(F.col("raw_score")).alias("review_score"), "row_count")


@job
def parse_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw date strings with their parsed timestamp and row count."""
    _, reviews = paired_sources(spark, data_dir)
    counted = reviews.groupBy(F.col("review_date").alias("raw_date")).agg(
        F.count(F.lit(1)).alias("row_count"))
    return counted.select("raw_date", parse.parse_date(F.col("raw_date")).alias("review_date"), "row_count")


@job
def primary_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw tag lists with their split tags and primary category."""
    items, _ = paired_sources(spark, data_dir)
    distinct = items.select(F.col("categories").alias("raw_categories")).distinct()
    tags = cat.split_tags(F.col("raw_categories"))
    return distinct.select("raw_categories", tags.alias("tags"),
                           cat.primary_category(tags).alias("primary_category"))


@job
def score_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed scores with rating bucket, rating sentiment, low/high flags and row count."""
    from reviewscope.functions import labels
    _, reviews = paired_sources(spark, data_dir)
    scores = reviews.select(parse.parse_score(F.col("review_score")).alias("review_score"))
    counted = scores.groupBy("review_score").agg(F.count(F.lit(1)).alias("row_count"))
    s = F.col("review_score")
    return counted.select("review_score", labels.rating_bucket(s).alias("rating_bucket"),
                          labels.rating_sentiment(s).alias("rating_sentiment"),
                          labels.is_low_score(s).alias("is_low_score"),
                          labels.is_high_score(s).alias("is_high_score"), "row_count")


@job
def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, Monday-start week and month labels of every distinct parsed review date."""
    from reviewscope.functions import periods
    _, reviews = paired_sources(spark, data_dir)
    dates = (reviews.select(parse.parse_date(F.col("review_date")).alias("review_date"))
             .where(F.col("review_date").isNotNull()).distinct())
    d = F.col("review_date")
    return dates.select("review_date", periods.day_label(d).alias("review_day"),
                        periods.week_start(d).alias("week_start"), periods.week_label(d).alias("review_week"),
                        periods.month_start(d).alias("month_start"), periods.month_label(d).alias("review_month"))


@job
def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon compound score and label of every review row (copies included)."""
    from reviewscope.operators.lexicon import with_lexicon_sentiment
    from reviewscope.sources.tables import read_table as _read
    _, reviews = paired_sources(spark, data_dir)
    cleaned = reviews.select("source_key", "item_id", text.clean_text(F.col("review_text")).alias("review_text"))
    scored = with_lexicon_sentiment(cleaned, "review_text", _read(spark, data_dir, "sentiment_lexicon"))
    return scored.select("source_key", "item_id", "review_text", "text_sentiment_score", "text_sentiment_label")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PARSE_REVIEW_SCORES_SQL = with_base("""
select source_key, raw_score, any_value(review_score) as review_score, count(*) as row_count
from parsed group by 1, 2""")

PARSE_REVIEW_DATES_SQL = with_base("""
select raw_date, any_value(review_date) as review_date, count(*) as row_count from parsed group by 1""")

SCORE_FLAGS_SQL = with_base("""
select review_score,
       case when review_score is null then 'unknown' when review_score <= 2 then 'low'
            when review_score >= 4 then 'high' else 'neutral' end as rating_bucket,
       case when review_score is null then 'unknown' when review_score <= 2 then 'negative'
            when review_score >= 4 then 'positive' else 'neutral' end as rating_sentiment,
       coalesce(review_score <= 2, false) as is_low_score, coalesce(review_score >= 4, false) as is_high_score,
       count(*) as row_count
from parsed group by 1""")

PERIOD_LABELS_SQL = with_base("""
select distinct review_date, strftime(review_date, '%Y-%m-%d') as review_day,
       cast(date_trunc('week', review_date) as date) as week_start,
       strftime(date_trunc('week', review_date), '%Y-%m-%d') || '/'
         || strftime(date_trunc('week', review_date) + interval 6 day, '%Y-%m-%d') as review_week,
       cast(date_trunc('month', review_date) as date) as month_start, strftime(review_date, '%Y-%m') as review_month
from parsed where review_date is not null""")

CLEAN_REVIEW_TEXT_SQL = with_base("""
select source_key, item_id, raw_text, review_text, review_text_clean, review_text_length,
       len(list_filter(string_split(review_text_clean, ' '), lambda x: x <> '')) as review_word_count,
       review_text_clean = '' as is_empty_review
from parsed""")

MERGE_SOURCES_SQL = with_base("""
select p.source_key, p.entity_type, p.item_id, p.raw_text as review_text, p.raw_score as review_score,
       p.raw_date as review_date, p.helpful_count, p.version as app_version, p.crawled_at, i.title, i.categories
from parsed p left join items i on p.source_key = i.source_key and p.item_id = i.item_id""")

PRIMARY_CATEGORY_SQL = with_base("""
, d as (select distinct categories as raw_categories from items_raw),
t as (select raw_categories,
        list_filter(list_transform(string_split(coalesce(raw_categories, ''), ','),
                                   lambda x: trim(regexp_replace(x, '[\\s\\x{85}\\p{Z}]+', ' ', 'g'))),
                    lambda x: x <> '' and not starts_with(x, '#')) as tags from d)
select raw_categories, tags,
       coalesce(list_filter(tags, lambda x: lower(x) not in ('single player', 'multiplayer', 'offline', 'online',
         'stylized', 'competitive multiplayer', 'casual', 'abstract', 'abstract graphics', 'business tools',
         'budgeting tools', 'offline play'))[1], tags[1], 'Unknown') as primary_category
from t""")

DEDUPE_REVIEWS_SQL = with_base("""
select source_key, item_id, review_date, review_score, review_text_clean, copies,
       cast(coalesce(helpful_count, 0) as bigint) as helpful_count
from ranked where rn = 1""")

ABNORMAL_TEXT_THRESHOLD_SQL = with_base("""
select (select max_len from threshold) as max_reasonable_length, count(*) as rows,
       count(*) filter (where review_text_clean = '') as empty_rows,
       count(*) filter (where review_text_clean = '' or review_text_length < 3
                        or review_text_length > (select max_len from threshold)) as abnormal_rows
from parsed""")
