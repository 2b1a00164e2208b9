"""Aggregate tables of the review base: trends, summaries, sentiment, keywords.

Every function here takes the base DataFrame (``*_of``) so a pipeline can
compute all tables over one stored base; the ``@job`` wrappers load the base
for a data folder. Groupings are on low-cardinality keys and are combined
map-side; shares of the total use a window over the already aggregated rows,
and time anchors (latest review date) are scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions import labels, periods
from reviewscope.functions.labels import round_even, share
from reviewscope.operators.ngrams import top_terms
from reviewscope.operators.quantiles import approx_quantiles, exact_median
from reviewscope.plans.base import load_base
from reviewscope.plans.common import days_before, job, latest_date, materialize, with_base
from reviewscope.sources.sinks import new_output_dir, write_parquet
from reviewscope.sources.tables import read_table

RECENT_DAYS = 30
ALERT_MIN_REVIEWS = 25
ANOMALY_LIMIT = 300
ANOMALY_TEXT_CHARS = 220
LOW_KEYWORDS = 25
BUCKET_KEYWORDS = 12
KEYWORD_MIN_DF = 3
KEYWORD_MIN_DF_SHARE = 0.001
KEYWORD_VOCAB_CAP = 3000

CATEGORY = ["entity_type", "primary_category"]
TITLE = ["entity_type", "title", "primary_category"]


def _avg_score():
    return F.avg("review_score")


def _total_share(count_col: str = "review_count"):
    """Share of a group's rows in all rows, over already aggregated groups."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def recent_window(base: DataFrame, days: int = RECENT_DAYS):
    """(recent, previous) predicates: [M-(days-1)d, ...] and the ``days`` days before."""
    m = latest_date(base)
    recent_start = days_before(m, days - 1)
    prev_start = days_before(m, 2 * days - 1)
    recent = F.col("review_date") >= recent_start
    previous = (F.col("review_date") >= prev_start) & (F.col("review_date") < recent_start)
    return recent, previous


# ---------------------------------------------------------------- trends

def trend_of(base: DataFrame, unit: str) -> DataFrame:
    dated = base.where(F.col("review_date").isNotNull())
    return (dated.groupBy(periods.period_start(F.col("review_date"), unit).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 round_even(_avg_score(), 4).alias("average_rating"),
                 round_even(share(F.col("is_low_score")), 4).alias("low_score_ratio"),
                 round_even(share(F.col("is_high_score")), 4).alias("high_score_ratio"))
            .withColumn("period_type", F.lit(unit)))


def low_high_trend_weekly_of(base: DataFrame) -> DataFrame:
    dated = base.where(F.col("review_date").isNotNull())
    return (dated.groupBy(periods.week_start(F.col("review_date")).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("review_count"),
                 share(F.col("is_low_score")).alias("low_score_ratio"),
                 share(F.col("is_high_score")).alias("high_score_ratio"),
                 _avg_score().alias("average_rating")))


# ---------------------------------------------------------------- summaries

def category_summary_of(base: DataFrame) -> DataFrame:
    agg = base.groupBy(*CATEGORY).agg(
        F.count(F.lit(1)).alias("review_count"),
        round_even(_avg_score(), 4).alias("average_rating"),
        round_even(share(F.col("is_low_score")), 4).alias("low_score_ratio"),
        round_even(share(F.col("is_high_score")), 4).alias("high_score_ratio"),
        round_even(F.avg("helpful_count"), 2).alias("average_helpful_count"),
        F.count_distinct("title").alias("title_count"))
    return agg.withColumn("review_share", round_even(_total_share(), 4))


def title_summary_of(base: DataFrame) -> DataFrame:
    recent, _ = recent_window(base)
    return base.groupBy(*TITLE).agg(
        F.count(F.lit(1)).alias("review_count"),
        round_even(_avg_score(), 4).alias("average_rating"),
        round_even(share(F.col("is_low_score")), 4).alias("low_score_ratio"),
        round_even(share(F.col("is_high_score")), 4).alias("high_score_ratio"),
        round_even(F.avg("helpful_count"), 2).alias("average_helpful_count"),
        F.date_format(F.max("review_date"), "yyyy-MM-dd").alias("latest_review_date"),
        F.count_if(F.coalesce(recent, F.lit(False))).alias("recent_30d_reviews"))


def version_rating_change_of(base: DataFrame) -> DataFrame:
    version = F.regexp_replace(F.col("version"), r"(?U)^\s+|\s+$", "")
    rows = base.where(F.col("review_date").isNotNull()).withColumn("version", version) \
               .where(F.col("version").isNotNull() & (F.col("version") != ""))
    return rows.groupBy("title", "version", periods.month_start(F.col("review_date")).alias("month_start")) \
               .agg(F.count(F.lit(1)).alias("review_count"), _avg_score().alias("average_rating"))


def text_length_by_bucket_of(base: DataFrame) -> DataFrame:
    stats = base.groupBy("rating_bucket").agg(
        round_even(F.avg("review_text_length"), 2).alias("average_text_length"),
        round_even(F.avg("review_word_count"), 2).alias("average_word_count"),
        F.count(F.lit(1)).alias("review_count"))
    med = exact_median(base, "review_text_length", ["rating_bucket"], out="median_text_length")
    # One row per bucket on both sides (four rows): a bounded broadcast.
    return stats.join(F.broadcast(med), "rating_bucket", "left").select(
        "rating_bucket", "average_text_length", round_even(F.col("median_text_length"), 2)
        .alias("median_text_length"), "average_word_count", "review_count")


# ---------------------------------------------------------------- sentiment

def sentiment_distribution_of(base: DataFrame) -> DataFrame:
    agg = base.groupBy("rating_sentiment", "text_sentiment_label").agg(
        F.count(F.lit(1)).alias("review_count"))
    return agg.withColumn("share", round_even(_total_share(), 4))


def sentiment_mismatch_of(base: DataFrame) -> DataFrame:
    return base.groupBy("rating_sentiment", "text_sentiment_label").agg(
        F.count(F.lit(1)).alias("review_count")).select(
        "rating_sentiment", "text_sentiment_label",
        labels.sentiment_mismatch(F.col("rating_sentiment"), F.col("text_sentiment_label"))
        .alias("sentiment_mismatch_flag"), "review_count")


def sentiment_trend_weekly_of(base: DataFrame) -> DataFrame:
    dated = base.where(F.col("review_date").isNotNull())
    return dated.groupBy(periods.week_start(F.col("review_date")).alias("period_start"),
                         "text_sentiment_label").agg(
        F.count(F.lit(1)).alias("review_count"), round_even(_avg_score(), 4).alias("average_rating"))


def _sentiment_by(base: DataFrame, keys: list[str]) -> DataFrame:
    return base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("review_count"),
        round_even(share(F.col("text_sentiment_label") == "negative"), 4).alias("negative_text_share"),
        round_even(share(F.col("text_sentiment_label") == "positive"), 4).alias("positive_text_share"),
        round_even(share(F.col("sentiment_mismatch_flag")), 4).alias("mismatch_share"),
        round_even(_avg_score(), 4).alias("average_rating"))


def category_sentiment_of(base: DataFrame) -> DataFrame:
    return _sentiment_by(base, CATEGORY)


def title_sentiment_of(base: DataFrame) -> DataFrame:
    return _sentiment_by(base, ["entity_type", "title"])


def sentiment_anomalies_of(base: DataFrame) -> DataFrame:
    order = Window.orderBy(F.desc("helpful_count"), F.desc_nulls_last("review_date"), F.asc("review_id"))
    top = (base.where(F.col("sentiment_mismatch_flag"))
           .withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= ANOMALY_LIMIT))
    return top.select(
        F.col("rank").cast("int"), "review_id", "entity_type", "title", "primary_category",
        F.date_format("review_date", "yyyy-MM-dd").alias("review_date"), "review_score",
        "rating_sentiment", "text_sentiment_label", "text_sentiment_score", "helpful_count",
        F.substring("review_text", 1, ANOMALY_TEXT_CHARS).alias("review_text"))


# ---------------------------------------------------------------- recent vs previous

def recent_rating_drop_of(base: DataFrame) -> DataFrame:
    """Per title: both 30-day windows in one pass of conditional aggregates (no outer join)."""
    dated = base.where(F.col("review_date").isNotNull())
    recent, previous = recent_window(dated)
    in_scope = dated.where(recent | previous)
    agg = in_scope.groupBy(*TITLE).agg(
        F.count_if(recent).alias("recent_review_count"),
        F.coalesce(F.avg(F.when(recent, F.col("review_score"))), F.lit(0.0)).alias("recent_average_rating"),
        F.count_if(previous).alias("previous_review_count"),
        F.coalesce(F.avg(F.when(previous, F.col("review_score"))), F.lit(0.0)).alias("previous_average_rating"))
    alert = agg.where((F.col("recent_review_count") >= ALERT_MIN_REVIEWS)
                      | (F.col("previous_review_count") >= ALERT_MIN_REVIEWS))
    drop = F.col("previous_average_rating") - F.col("recent_average_rating")
    rate = labels.growth_rate(F.col("recent_review_count"), F.col("previous_review_count"))
    return alert.select(
        *TITLE, "recent_review_count", round_even(F.col("recent_average_rating"), 4).alias("recent_average_rating"),
        "previous_review_count", round_even(F.col("previous_average_rating"), 4).alias("previous_average_rating"),
        round_even(drop, 4).alias("rating_drop"), round_even(rate, 4).alias("review_volume_change_rate"))


def aggregate_snapshot_of(base: DataFrame) -> DataFrame:
    recent, previous = recent_window(base)
    recent = F.coalesce(recent, F.lit(False))
    previous = F.coalesce(previous, F.lit(False))
    head = base.agg(
        F.date_format(F.max("review_date"), "yyyy-MM-dd").alias("latest_review_date"),
        F.count(F.lit(1)).alias("total_review_count"),
        round_even(_avg_score(), 4).alias("average_rating"),
        round_even(share(F.col("is_low_score")), 4).alias("low_score_ratio"),
        round_even(share(F.col("is_high_score")), 4).alias("high_score_ratio"),
        F.count_if(recent).alias("recent_30d_review_count"),
        F.count_if(previous).alias("_previous"),
        round_even(F.coalesce(F.avg(F.when(recent, F.col("review_score"))), F.lit(0.0)), 4)
        .alias("recent_30d_average_rating"))
    top_category = _top_group(base, CATEGORY, "primary_category").select("primary_category").scalar()
    top_title = _top_group(base, TITLE, "title").select("title").scalar()
    return head.select(
        "latest_review_date", "total_review_count", "average_rating", "low_score_ratio", "high_score_ratio",
        "recent_30d_review_count",
        round_even(labels.growth_rate(F.col("recent_30d_review_count"), F.col("_previous")), 4)
        .alias("recent_30d_review_growth_rate"),
        "recent_30d_average_rating", top_category.alias("top_category"), top_title.alias("top_title"))


def _top_group(base: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The group with most rows; ties to the lower average rating, then by name."""
    agg = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), _avg_score().alias("a"))
    rest = [F.asc(k) for k in keys if k != name]
    return agg.orderBy(F.desc("n"), F.asc_nulls_last("a"), F.asc(name), *rest).limit(1)


# ---------------------------------------------------------------- keywords

def _keyword_docs(base: DataFrame) -> DataFrame:
    return base.where(F.col("review_text_clean") != "").select("rating_bucket", "review_text_clean")


def low_score_keywords_of(base: DataFrame, stop_words: DataFrame) -> DataFrame:
    return top_terms(_keyword_docs(base.where(F.col("is_low_score"))), "review_text_clean", LOW_KEYWORDS, KEYWORD_MIN_DF,
                     KEYWORD_MIN_DF_SHARE, KEYWORD_VOCAB_CAP, stop_words=stop_words)


def bucket_keywords_of(base: DataFrame, stop_words: DataFrame) -> DataFrame:
    return top_terms(_keyword_docs(base), "review_text_clean", BUCKET_KEYWORDS, KEYWORD_MIN_DF, KEYWORD_MIN_DF_SHARE,
                     KEYWORD_VOCAB_CAP, group_cols=["rating_bucket"], stop_words=stop_words)


# ---------------------------------------------------------------- outliers and medians

def title_rating_zscore_of(base: DataFrame) -> DataFrame:
    agg = base.where(F.col("review_score").isNotNull()).groupBy(*TITLE).agg(
        _avg_score().alias("average_rating"))
    overall = agg.agg(F.struct(F.avg("average_rating").alias("mean"), F.stddev_pop("average_rating").alias("deviation"))).scalar()
    z = F.try_divide(F.col("average_rating") - overall["mean"], overall["deviation"])
    return agg.withColumn("rating_zscore", F.coalesce(z, F.lit(0.0)))


def downloads_by_entity_type_of(base: DataFrame) -> DataFrame:
    med = exact_median(base, "downloads", ["entity_type"], out="median_downloads")
    return med.withColumn("compact", labels.compact_number(F.col("median_downloads")))


# ---------------------------------------------------------------- approximate forms

def approx_distinct_titles_of(base: DataFrame) -> DataFrame:
    return base.groupBy(*CATEGORY).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.approx_count_distinct("title", rsd=0.01).cast("double").alias("approx_title_count"))


def approx_text_length_quantiles_of(base: DataFrame) -> DataFrame:
    q = approx_quantiles(F.col("review_text_length"), [0.5, 0.9, 0.99])
    return base.groupBy("rating_bucket").agg(F.count(F.lit(1)).alias("review_count"), q.alias("q")).select(
        "rating_bucket", "review_count", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


# ---------------------------------------------------------------- jobs

def _base(spark, data_dir):
    return load_base(spark, data_dir)


@job
def trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, average rating and low/high shares by posting date."""
    return trend_of(_base(spark, data_dir), "day")


@job
def trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) volume, average rating and low/high shares."""
    return trend_of(_base(spark, data_dir), "week")


@job
def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, average rating and low/high shares."""
    return trend_of(_base(spark, data_dir), "month")


@job
def low_high_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded weekly low- and high-score shares with volume and rating.

    Writes the table of each share to a folder of its own, beside returning both.
    """
    weekly = materialize(low_high_trend_weekly_of(_base(spark, data_dir)))
    for share in ("low_score_ratio", "high_score_ratio"):
        own = weekly.select("period_start", "review_count", share, "average_rating")
        write_parquet(own, new_output_dir(spark, f"weekly-{share.replace('_', '-')}"))
    return weekly


@job
def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: volume, rating, shares, helpful votes, distinct titles, share of all reviews."""
    return category_summary_of(_base(spark, data_dir))


@job
def title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: volume, rating, shares, helpful votes, latest day, last-30-day volume."""
    return title_summary_of(_base(spark, data_dir))


@job
def version_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and volume per title, app version and month."""
    return version_rating_change_of(_base(spark, data_dir))


@job
def text_length_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median text length and mean word count per rating bucket."""
    return text_length_by_bucket_of(_base(spark, data_dir))


@job
def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating sentiment by text sentiment, with each cell's share."""
    return sentiment_distribution_of(_base(spark, data_dir))


@job
def sentiment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating/text sentiment pairs flagged when they point in opposite directions."""
    return sentiment_mismatch_of(_base(spark, data_dir))


@job
def sentiment_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume and rating per text sentiment label."""
    return sentiment_trend_weekly_of(_base(spark, data_dir))


@job
def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: negative/positive text shares, mismatch share, rating."""
    return category_sentiment_of(_base(spark, data_dir))


@job
def title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: negative/positive text shares, mismatch share, rating."""
    return title_sentiment_of(_base(spark, data_dir))


@job
def sentiment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300 most helpful reviews whose stars and text disagree."""
    return sentiment_anomalies_of(_base(spark, data_dir))


@job
def recent_rating_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose rating fell from the previous to the latest 30 days."""
    return recent_rating_drop_of(_base(spark, data_dir))


@job
def aggregate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row headline of the base."""
    return aggregate_snapshot_of(_base(spark, data_dir))


@job
def low_score_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 25 words and two-word phrases of low-score reviews."""
    return low_score_keywords_of(_base(spark, data_dir), read_table(spark, data_dir, "stop_words"))


@job
def bucket_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 12 words and two-word phrases per rating bucket."""
    return bucket_keywords_of(_base(spark, data_dir), read_table(spark, data_dir, "stop_words"))


@job
def title_rating_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-score of each title's average rating."""
    return title_rating_zscore_of(_base(spark, data_dir))


@job
def downloads_by_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median downloads per entity type, with a compact label."""
    return downloads_by_entity_type_of(_base(spark, data_dir))


@job
def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: exact volume and a HyperLogLog++ estimate of distinct titles."""
    return approx_distinct_titles_of(_base(spark, data_dir))


@job
def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile text length per rating bucket."""
    return approx_text_length_quantiles_of(_base(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _trend_sql(unit: str) -> str:
    start = "cast(review_date as date)" if unit == "day" else f"cast(date_trunc('{unit}', review_date) as date)"
    return with_base(f"""
select {start} as period_start, count(*) as review_count, round_even(avg(review_score), 4) as average_rating,
       round_even(avg(cast(is_low_score as double)), 4) as low_score_ratio,
       round_even(avg(cast(is_high_score as double)), 4) as high_score_ratio, '{unit}' as period_type
from base_flagged where review_date is not null group by 1""")


TREND_DAILY_SQL = _trend_sql("day")
TREND_WEEKLY_SQL = _trend_sql("week")
TREND_MONTHLY_SQL = _trend_sql("month")

LOW_HIGH_TREND_WEEKLY_SQL = with_base("""
select cast(date_trunc('week', review_date) as date) as period_start, count(*) as review_count,
       avg(cast(is_low_score as double)) as low_score_ratio, avg(cast(is_high_score as double)) as high_score_ratio,
       avg(review_score) as average_rating
from base_flagged where review_date is not null group by 1""")

CATEGORY_SUMMARY_SQL = with_base("""
select entity_type, primary_category, count(*) as review_count, round_even(avg(review_score), 4) as average_rating,
       round_even(avg(cast(is_low_score as double)), 4) as low_score_ratio,
       round_even(avg(cast(is_high_score as double)), 4) as high_score_ratio,
       round_even(avg(helpful_count), 2) as average_helpful_count, count(distinct title) as title_count,
       round_even(count(*) / sum(count(*)) over (), 4) as review_share
from base_flagged group by 1, 2""")

TITLE_SUMMARY_SQL = with_base("""
, m as (select max(review_date) as m from base_flagged)
select entity_type, title, primary_category, count(*) as review_count,
       round_even(avg(review_score), 4) as average_rating,
       round_even(avg(cast(is_low_score as double)), 4) as low_score_ratio,
       round_even(avg(cast(is_high_score as double)), 4) as high_score_ratio,
       round_even(avg(helpful_count), 2) as average_helpful_count,
       strftime(max(review_date), '%Y-%m-%d') as latest_review_date,
       count(*) filter (where review_date >= (select m from m) - interval 29 day) as recent_30d_reviews
from base_flagged group by 1, 2, 3""")

VERSION_RATING_CHANGE_SQL = with_base("""
, v as (select *, regexp_replace(version, '^[\\s\\x{85}\\p{Z}]+|[\\s\\x{85}\\p{Z}]+$', '', 'g') as v
        from base_flagged where review_date is not null)
select title, v as version, cast(date_trunc('month', review_date) as date) as month_start,
       count(*) as review_count, avg(review_score) as average_rating
from v where v is not null and v <> '' group by 1, 2, 3""")

TEXT_LENGTH_BY_BUCKET_SQL = with_base("""
select rating_bucket, round_even(avg(review_text_length), 2) as average_text_length,
       round_even(median(review_text_length), 2) as median_text_length,
       round_even(avg(review_word_count), 2) as average_word_count, count(*) as review_count
from base_flagged group by 1""")

SENTIMENT_DISTRIBUTION_SQL = with_base("""
select rating_sentiment, text_sentiment_label, count(*) as review_count,
       round_even(count(*) / sum(count(*)) over (), 4) as share
from base_flagged group by 1, 2""")

SENTIMENT_MISMATCH_SQL = with_base("""
select rating_sentiment, text_sentiment_label,
       (rating_sentiment = 'positive' and text_sentiment_label = 'negative')
       or (rating_sentiment = 'negative' and text_sentiment_label = 'positive') as sentiment_mismatch_flag,
       count(*) as review_count
from base_flagged group by 1, 2""")

SENTIMENT_TREND_WEEKLY_SQL = with_base("""
select cast(date_trunc('week', review_date) as date) as period_start, text_sentiment_label,
       count(*) as review_count, round_even(avg(review_score), 4) as average_rating
from base_flagged where review_date is not null group by 1, 2""")


def _sentiment_sql(keys: str) -> str:
    return with_base(f"""
select {keys}, count(*) as review_count,
       round_even(avg(cast(text_sentiment_label = 'negative' as double)), 4) as negative_text_share,
       round_even(avg(cast(text_sentiment_label = 'positive' as double)), 4) as positive_text_share,
       round_even(avg(cast(sentiment_mismatch_flag as double)), 4) as mismatch_share,
       round_even(avg(review_score), 4) as average_rating
from base_flagged group by {keys}""")


CATEGORY_SENTIMENT_SQL = _sentiment_sql("entity_type, primary_category")
TITLE_SENTIMENT_SQL = _sentiment_sql("entity_type, title")

RECENT_RATING_DROP_SQL = with_base("""
, d as (select * from base_flagged where review_date is not null),
m as (select max(review_date) as m from d),
w as (select d.*, review_date >= m.m - interval 29 day as recent,
             review_date >= m.m - interval 59 day and review_date < m.m - interval 29 day as previous
      from d, m),
g as (select entity_type, title, primary_category,
             count(*) filter (where recent) as rc, coalesce(avg(review_score) filter (where recent), 0) as ra,
             count(*) filter (where previous) as pc, coalesce(avg(review_score) filter (where previous), 0) as pa
      from w where recent or previous group by 1, 2, 3)
select entity_type, title, primary_category, rc as recent_review_count, round_even(ra, 4) as recent_average_rating,
       pc as previous_review_count, round_even(pa, 4) as previous_average_rating,
       round_even(pa - ra, 4) as rating_drop,
       round_even(case when pc <= 0 then case when rc > 0 then 1.0 else 0.0 end else (rc - pc) / pc end, 4)
         as review_volume_change_rate
from g where rc >= 25 or pc >= 25""")

AGGREGATE_SNAPSHOT_SQL = with_base("""
, m as (select max(review_date) as m from base_flagged),
w as (select b.*, coalesce(review_date >= m.m - interval 29 day, false) as recent,
             coalesce(review_date >= m.m - interval 59 day and review_date < m.m - interval 29 day, false) as previous
      from base_flagged b, m),
tc as (select primary_category from base_flagged group by entity_type, primary_category
       order by count(*) desc, avg(review_score) asc nulls last, primary_category, entity_type limit 1),
tt as (select title from base_flagged group by entity_type, title, primary_category
       order by count(*) desc, avg(review_score) asc nulls last, title, entity_type, primary_category limit 1),
h as (select strftime(max(review_date), '%Y-%m-%d') as latest_review_date, count(*) as total_review_count,
             round_even(avg(review_score), 4) as average_rating,
             round_even(avg(cast(is_low_score as double)), 4) as low_score_ratio,
             round_even(avg(cast(is_high_score as double)), 4) as high_score_ratio,
             count(*) filter (where recent) as rc, count(*) filter (where previous) as pc,
             round_even(coalesce(avg(review_score) filter (where recent), 0), 4) as recent_30d_average_rating
      from w)
select latest_review_date, total_review_count, average_rating, low_score_ratio, high_score_ratio,
       rc as recent_30d_review_count,
       round_even(case when pc <= 0 then case when rc > 0 then 1.0 else 0.0 end else (rc - pc) / pc end, 4)
         as recent_30d_review_growth_rate,
       recent_30d_average_rating, (select primary_category from tc) as top_category,
       (select title from tt) as top_title
from h""")

TITLE_RATING_ZSCORE_SQL = with_base("""
, t as (select entity_type, title, primary_category, avg(review_score) as average_rating
        from base_flagged where review_score is not null group by 1, 2, 3)
select *, coalesce(case when stddev_pop(average_rating) over () = 0 then 0.0
          else (average_rating - avg(average_rating) over ()) / stddev_pop(average_rating) over () end, 0.0)
          as rating_zscore
from t""")

DOWNLOADS_BY_ENTITY_TYPE_SQL = with_base("""
, m as (select entity_type, cast(median(downloads) as double) as median_downloads from base_flagged group by 1)
select entity_type, median_downloads,
       case when abs(median_downloads) >= 1000000 then cast(round_even(median_downloads / 1e6, 1) as varchar) || 'M'
            when abs(median_downloads) >= 1000 then cast(round_even(median_downloads / 1e3, 1) as varchar) || 'K'
            else cast(cast(trunc(median_downloads) as bigint) as varchar) end as compact
from m""")

