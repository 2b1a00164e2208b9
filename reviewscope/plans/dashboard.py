"""Dashboard data: an additive cube, slicers and the default-slice frames.

The cube pre-aggregates the base by (day, entity type, category, title) into
additive measures, so a slice is a filter and a sum over a table that is
orders of magnitude smaller than the base and never touches review text.
Averages are sum/count with the right denominators: scored rows for the
rating, all rows for shares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions import labels
from reviewscope.functions.labels import round_even
from reviewscope.plans.base import base_path_of, load_base
from reviewscope.plans.common import days_before, job, with_base
from reviewscope.sources.sinks import new_output_dir, write_parquet

CUBE_KEYS = ["review_day", "entity_type", "primary_category", "title"]
CUBE_COLUMNS = CUBE_KEYS + ["n", "n_scored", "sum_score", "n_low", "n_high", "sum_helpful"]
DEFAULT_ENTITY_TYPES = ("app", "game")
DEFAULT_WINDOW_DAYS = 180
TOP_TITLE_OPTIONS = 80


def cube_of(base: DataFrame) -> DataFrame:
    return base.groupBy(F.to_date("review_date").alias("review_day"), "entity_type", "primary_category",
                        "title").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("review_score").alias("n_scored"),
        F.coalesce(F.sum("review_score"), F.lit(0.0)).alias("sum_score"),
        F.count_if(F.col("is_low_score")).alias("n_low"),
        F.count_if(F.col("is_high_score")).alias("n_high"),
        F.sum("helpful_count").cast("bigint").alias("sum_helpful"))


#: The cube of each stored base, by the base's path: a new base has no cube yet.
_CUBES: dict[str, str] = {}


def build_cube(spark: SparkSession, data_dir: str) -> str:
    """Write the cube of the latest base, by month of review_day; return its path."""
    base_path = base_path_of(spark, data_dir)
    cube = cube_of(load_base(spark, data_dir)).withColumn(
        "cube_month", F.coalesce(F.date_format("review_day", "yyyy-MM"), F.lit("none")))
    path = new_output_dir(spark, "dashboard-cube")
    write_parquet(cube, path, ["cube_month"])
    _CUBES[base_path] = path
    return path


def load_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _CUBES.get(base_path_of(spark, data_dir)) or build_cube(spark, data_dir)
    return spark.read.parquet(path).select(*CUBE_COLUMNS)


def slice_filter(day: Column, entity_types, categories, titles, start, end) -> Column:
    """Slicer semantics: empty entity list keeps nothing; empty category/title list keeps all."""
    cond = F.col("entity_type").isin(list(entity_types)) if entity_types else F.lit(False)
    if categories:
        cond = cond & F.col("primary_category").isin(list(categories))
    if titles:
        cond = cond & F.col("title").isin(list(titles))
    return cond & day.isNotNull() & (day >= start) & (day <= end)


def default_range(dated_days: DataFrame) -> tuple[Column, Column]:
    """[max(first day, last day - 180 days), last day] as scalar subqueries."""
    bounds = dated_days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    start = bounds.select(F.greatest("lo", F.date_sub("hi", DEFAULT_WINDOW_DAYS))).scalar()
    end = bounds.select("hi").scalar()
    return start, end


def default_cube_slice(cube: DataFrame) -> DataFrame:
    start, end = default_range(cube.select(F.col("review_day").alias("d")))
    return cube.where(slice_filter(F.col("review_day"), DEFAULT_ENTITY_TYPES, (), (), start, end))


def default_base_slice(base: DataFrame) -> DataFrame:
    start, end = default_range(base.select(F.to_date("review_date").alias("d")))
    return base.where(slice_filter(F.to_date("review_date"), DEFAULT_ENTITY_TYPES, (), (), start, end))


# ---------------------------------------------------------------- queries

@job
def build_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or rebuild) the stored cube and return it."""
    path = build_cube(spark, data_dir)
    return spark.read.parquet(path).select(*CUBE_COLUMNS)


@job
def slice_reviews(spark: SparkSession, data_dir: str, entity_types=("game",),
                  categories=("Puzzle", "Action"), titles=(),
                  start: dt.date = dt.date(2024, 7, 1), end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Base rows kept by the dashboard slicers (entity types, categories, titles, day range)."""
    base = load_base(spark, data_dir)
    kept = base.where(slice_filter(F.to_date("review_date"), entity_types, categories, titles,
                                   F.lit(start), F.lit(end)))
    return kept.select("source_key", "item_id", "review_date", "review_score", "review_text_clean")


@job
def slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option lists: entity types, categories, and the 80 most reviewed titles."""
    cube = load_cube(spark, data_dir)

    def listed(kind: str, col: str) -> DataFrame:
        values = cube.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
        return values.select(F.lit(kind).alias("kind"),
                             F.row_number().over(_order(F.asc("value"))).cast("int").alias("position"), "value")

    titles = cube.groupBy(F.col("title").alias("value")).agg(F.sum("n").alias("n"))
    top = (titles.withColumn("position", F.row_number().over(_order(F.desc("n"), F.asc("value"))).cast("int"))
           .where(F.col("position") <= TOP_TITLE_OPTIONS)
           .select(F.lit("title").alias("kind"), "position", "value"))
    return listed("entity_type", "entity_type").unionByName(listed("category", "primary_category")) \
        .unionByName(top)


def _order(*cols):
    from pyspark.sql import Window
    return Window.orderBy(*cols)


@job
def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, rating, low share and 30-day growth of the default slice.

    Read from the base, not the cube: the 30-day windows keep time of day.
    """
    sliced = default_base_slice(load_base(spark, data_dir))
    m = sliced.agg(F.max("review_date")).scalar()
    recent = F.col("review_date") >= days_before(m, 29)
    previous = (F.col("review_date") >= days_before(m, 59)) & ~recent
    agg = sliced.agg(F.count(F.lit(1)).alias("total_reviews"),
                     F.coalesce(F.avg("review_score"), F.lit(0.0)).alias("average_rating"),
                     F.coalesce(labels.share(F.col("is_low_score")), F.lit(0.0)).alias("low_score_ratio"),
                     F.count_if(recent).alias("_r"), F.count_if(previous).alias("_p"))
    return agg.select("total_reviews", "average_rating", "low_score_ratio",
                      labels.growth_rate(F.col("_r"), F.col("_p")).alias("recent_growth"))


@job
def dashboard_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and average rating within the default slice (from the cube)."""
    sliced = default_cube_slice(load_cube(spark, data_dir))
    return sliced.groupBy(F.col("review_day").alias("trend_date")).agg(
        F.sum("n").alias("review_count"),
        round_even(F.try_divide(F.sum("sum_score"), F.sum("n_scored")), 4).alias("avg_rating"))


@job
def dashboard_category_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category within the default slice: volume, rating, low and high shares (from the cube)."""
    sliced = default_cube_slice(load_cube(spark, data_dir))
    return sliced.groupBy("entity_type", "primary_category").agg(
        F.sum("n").alias("review_count"),
        round_even(F.try_divide(F.sum("sum_score"), F.sum("n_scored")), 4).alias("average_rating"),
        round_even(F.try_divide(F.sum("n_low"), F.sum("n")), 4).alias("low_score_ratio"),
        round_even(F.try_divide(F.sum("n_high"), F.sum("n")), 4).alias("high_score_ratio"))


@job
def dashboard_title_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title within the default slice: volume, rating, low share, mean helpful votes (from the cube)."""
    sliced = default_cube_slice(load_cube(spark, data_dir))
    return sliced.groupBy("entity_type", "title", "primary_category").agg(
        F.sum("n").alias("review_count"),
        round_even(F.try_divide(F.sum("sum_score"), F.sum("n_scored")), 4).alias("average_rating"),
        round_even(F.try_divide(F.sum("n_low"), F.sum("n")), 4).alias("low_score_ratio"),
        round_even(F.try_divide(F.sum("sum_helpful"), F.sum("n")), 2).alias("average_helpful_count"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEFAULT_SLICE = """
, bounds as (select min(cast(review_date as date)) as lo, max(cast(review_date as date)) as hi from base_flagged),
s as (select f.* from base_flagged f, bounds b
      where f.entity_type in ('app', 'game') and f.review_date is not null
        and cast(f.review_date as date) between greatest(b.lo, b.hi - 180) and b.hi)
"""

BUILD_DASHBOARD_CUBE_SQL = with_base("""
select cast(review_date as date) as review_day, entity_type, primary_category, title, count(*) as n,
       count(review_score) as n_scored, coalesce(sum(review_score), 0) as sum_score,
       count(*) filter (where is_low_score) as n_low, count(*) filter (where is_high_score) as n_high,
       sum(helpful_count) as sum_helpful
from base_flagged group by 1, 2, 3, 4""")

SLICE_REVIEWS_SQL = with_base("""
select source_key, item_id, review_date, review_score, review_text_clean from base_flagged
where entity_type in ('game') and primary_category in ('Puzzle', 'Action') and review_date is not null
  and cast(review_date as date) between date '2024-07-01' and date '2024-12-31'""")

SLICER_OPTIONS_SQL = with_base("""
, e as (select distinct entity_type as value from base_flagged where entity_type is not null),
c as (select distinct primary_category as value from base_flagged where primary_category is not null),
t as (select title as value, count(*) as n from base_flagged group by 1)
select 'entity_type' as kind, cast(row_number() over (order by value) as integer) as position, value from e
union all
select 'category', cast(row_number() over (order by value) as integer), value from c
union all
select * from (select 'title', cast(row_number() over (order by n desc, value) as integer) as position, value
               from t) where position <= 80""")

DASHBOARD_KPIS_SQL = with_base(_DEFAULT_SLICE + """
, m as (select max(review_date) as m from s),
w as (select count(*) filter (where review_date >= m.m - interval 29 day) as r,
             count(*) filter (where review_date >= m.m - interval 59 day and review_date < m.m - interval 29 day) as p
      from s, m)
select (select count(*) from s) as total_reviews,
       coalesce((select avg(review_score) from s), 0.0) as average_rating,
       coalesce((select avg(cast(is_low_score as double)) from s), 0.0) as low_score_ratio,
       case when p <= 0 then case when r > 0 then 1.0 else 0.0 end else (r - p) / p end as recent_growth
from w""")

DASHBOARD_DAILY_TREND_SQL = with_base(_DEFAULT_SLICE + """
select cast(review_date as date) as trend_date, count(*) as review_count,
       round_even(avg(review_score), 4) as avg_rating
from s group by 1""")

DASHBOARD_CATEGORY_FRAME_SQL = with_base(_DEFAULT_SLICE + """
select entity_type, primary_category, count(*) as review_count, round_even(avg(review_score), 4) as average_rating,
       round_even(avg(cast(is_low_score as double)), 4) as low_score_ratio,
       round_even(avg(cast(is_high_score as double)), 4) as high_score_ratio
from s group by 1, 2""")

DASHBOARD_TITLE_FRAME_SQL = with_base(_DEFAULT_SLICE + """
select entity_type, title, primary_category, count(*) as review_count,
       round_even(avg(review_score), 4) as average_rating,
       round_even(avg(cast(is_low_score as double)), 4) as low_score_ratio,
       round_even(avg(helpful_count), 2) as average_helpful_count
from s group by 1, 2, 3""")
