"""Published results: all tables of a refresh as one release, and answers read from it.

The digest, the dashboard and question answering read the latest release. Only if there
is none for the tables as they are now, one is published first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions import labels
from reviewscope.functions.text import clean_text
from reviewscope.operators.char_ngrams import retrieve
from reviewscope.plans import aggregates as agg
from reviewscope.plans import topics
from reviewscope.plans.base import load_base
from reviewscope.plans.common import job, materialize
from reviewscope.plans.retrieval import PASSAGE_CHARS, TOP_K, routes_of
from reviewscope.sources.releases import Release, begin_release, latest_release, releases_of
from reviewscope.sources.tables import SOURCE_TABLES, read_table

#: Tables that the results depend on.
INPUTS = (*SOURCE_TABLES, "sentiment_lexicon", "stop_words", "theme_terms")
#: Lines of each digest section, at most.
DIGEST_LINES = 3


# ---------------------------------------------------------------- digest

def _rounded(value: Column, digits: int) -> Column:
    """A published figure with so many decimals, half to even; 'n/a' for null."""
    return F.coalesce(F.bround(value.cast("decimal(30,4)"), digits).cast(f"decimal(30,{digits})").cast("string"), F.lit("n/a"))


def _percent(value: Column) -> Column:
    exact = F.bround(value.cast("decimal(30,4)") * 100, 1).cast("decimal(30,1)").cast("string")
    return F.coalesce(F.concat(exact, F.lit("%")), F.lit("n/a"))


def _reviews(count: str) -> Column:
    return F.coalesce(F.format_string("%,d", F.col(count)), F.lit("n/a"))


def fallen_titles(drops: DataFrame) -> DataFrame:
    """Titles whose rating fell; a recent rating of 0 means that nobody rated them."""
    return drops.where("rating_drop > 0 and recent_average_rating > 0")


def digest_text_of(snapshot: DataFrame, themes: DataFrame, drops: DataFrame, categories: DataFrame) -> DataFrame:
    """(position, section, text): the state of things, the leading themes, fallen titles and
    largest categories, and what to do about the first two."""
    def lines(table: DataFrame, section: str, order: list, *texts: Column) -> DataFrame:
        first = table.orderBy(*order).limit(DIGEST_LINES).withColumn("line", F.row_number().over(Window.orderBy(*order)))
        both = F.array(*(F.struct(F.lit(name).alias("section"), text.alias("text")) for name, text in zip((section, "action"), texts, strict=False)))
        return first.select(F.lit(section).alias("source"), "line", F.inline(both))

    direction = labels.growth_direction(F.col("recent_30d_review_growth_rate"))
    overall = F.concat(_reviews("total_review_count"), F.lit(" reviews, average rating "), _rounded(F.col("average_rating"), 2), F.lit(", "),
                       _percent(F.col("low_score_ratio")), F.lit(" low-score, volume "), direction)
    theme = F.concat("topic_name", F.lit(": "), _reviews("review_count"), F.lit(" reviews, priority "), _rounded(F.col("priority_score"), 2))
    drop = F.concat("title", F.lit(": rating "), _rounded(F.col("recent_average_rating"), 2), F.lit(", down "), _rounded(F.col("rating_drop"), 2))
    category = F.concat("primary_category", F.lit(": rating "), _rounded(F.col("average_rating"), 2), F.lit(", "),
                        _percent(F.col("low_score_ratio")), F.lit(" low-score"))
    parts = [
        lines(snapshot, "overall", [F.lit(1)], overall),
        lines(themes, "theme", [F.desc("priority_score"), F.desc("review_count"), F.asc("theme")], theme, F.concat(F.lit("Fix "), "topic_name")),
        lines(fallen_titles(drops), "drop", [F.desc("rating_drop"), F.desc("recent_review_count"), *map(F.asc, agg.TITLE)], drop,
              F.concat(F.lit("Review recent changes to "), "title")),
        lines(categories, "category", [F.desc("review_count"), *map(F.asc, agg.CATEGORY)], category),
    ]
    place = lambda column, names: F.array_position(F.array(*map(F.lit, names)), F.col(column))
    order = Window.orderBy(place("section", ("overall", "theme", "drop", "category", "action")), place("source", ("theme", "drop")), "line")
    return reduce(DataFrame.unionByName, parts).select(F.row_number().over(order).alias("position"), "section", "text")


# ---------------------------------------------------------------- publishing

def result_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables of a release but for the digest, which is written from them."""
    base = load_base(spark, data_dir)
    stop_words = read_table(spark, data_dir, "stop_words")
    return {
        "trend_daily": agg.trend_of(base, "day"),
        "trend_weekly": agg.trend_of(base, "week"),
        "trend_monthly": agg.trend_of(base, "month"),
        "low_high_trend_weekly": agg.low_high_trend_weekly_of(base),
        "category_summary": agg.category_summary_of(base),
        "title_summary": agg.title_summary_of(base),
        "version_rating_change": agg.version_rating_change_of(base),
        "recent_rating_drop": agg.recent_rating_drop_of(base),
        "low_score_keywords": agg.low_score_keywords_of(base, stop_words),
        "bucket_keywords": agg.bucket_keywords_of(base, stop_words),
        "text_length_by_bucket": agg.text_length_by_bucket_of(base),
        "sentiment_distribution": agg.sentiment_distribution_of(base),
        "sentiment_trend_weekly": agg.sentiment_trend_weekly_of(base),
        "category_sentiment": agg.category_sentiment_of(base),
        "title_sentiment": agg.title_sentiment_of(base),
        "sentiment_anomalies": agg.sentiment_anomalies_of(base),
        "theme_summary_sql": topics.theme_summary(spark, data_dir),
    }


def publish(spark: SparkSession, data_dir: str) -> Release:
    """Compute all results once and publish them as a new release."""
    release = begin_release(spark, releases_of(spark, data_dir, INPUTS))
    for name, table in result_tables(spark, data_dir).items():
        release.write(name, table)
    saved = (release.read(name) for name in ("theme_summary_sql", "recent_rating_drop", "category_summary"))
    release.write("digest_text", digest_text_of(agg.aggregate_snapshot_of(load_base(spark, data_dir)), *saved))
    release.complete()
    return release


def saved_results(spark: SparkSession, data_dir: str) -> Release:
    """The latest release for the tables as they are now; published first if there is none."""
    return latest_release(spark, releases_of(spark, data_dir, INPUTS)) or publish(spark, data_dir)


# ---------------------------------------------------------------- answers

def evidence_of(release: Release) -> DataFrame:
    """(route, place, entity_type, subject, review_count, average_rating): the first rows of
    the result that each route leads to, at most ``TOP_K`` of each."""
    offers = {
        "topics": (release.read("theme_summary_sql"), ["recent_30d_count", "priority_score", "review_count"], ["theme"], "topic_name", ""),
        "rating_drops": (fallen_titles(release.read("recent_rating_drop")), ["rating_drop", "recent_review_count"], agg.TITLE, "title", "recent_"),
        "categories": (release.read("category_summary"), ["low_score_ratio", "review_count"], agg.CATEGORY, "primary_category", ""),
        "titles": (release.read("title_summary"), ["low_score_ratio", "review_count"], agg.TITLE, "title", ""),
        "insight_cards": (release.read("digest_text"), [], ["position"], "text", None),
    }
    parts = []
    for route, (table, best, key, subject, prefix) in offers.items():
        order = [*map(F.desc, best), *map(F.asc, key)]
        figures = {"review_count": "bigint", "average_rating": "double"}
        parts.append(table.orderBy(*order).limit(TOP_K).select(
            F.lit(route).alias("route"), F.row_number().over(Window.orderBy(*order)).alias("place"),
            (F.col("entity_type") if "entity_type" in table.columns else F.lit(None).cast("string")).alias("entity_type"),
            F.col(subject).alias("subject"),
            *((F.lit(None).cast(kind) if prefix is None else F.col(prefix + name)).alias(name) for name, kind in figures.items())))
    return reduce(DataFrame.unionByName, parts)


def passages_of(release: Release) -> DataFrame:
    """(table_name, text): the rows of all tables as text, equal ones of a table once."""
    def shown(field) -> Column:
        kind, value = field.dataType.simpleString(), F.col(field.name)
        text = F.format_string("%.4f", F.bround(value, 4)) if kind == "double" else value.cast("string")
        return F.when(value.isNotNull() & (text != ""), F.concat(F.lit(f"{field.name}="), text))

    parts = []
    for name in release.schemas:
        table = release.read(name)
        fields = [field for field in table.schema if field.name not in ("rank", "review_id")]
        parts.append(table.select(F.lit(name).alias("table_name"), F.concat_ws("；", *map(shown, fields)).alias("text")).distinct())
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- queries

@job
def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all results as a release; per table, what a reader finds in it."""
    release = publish(spark, data_dir)
    parts = []
    for name in release.schemas:
        table = release.read(name)
        filled = reduce(Column.__add__, (F.count(column) for column in table.columns))
        parts.append(table.agg(F.count("*").alias("row_count"), filled.alias("filled_values")).select(
            F.lit(name).alias("table_name"), "row_count", F.array(*map(F.lit, table.columns)).alias("columns"), "filled_values"))
    return reduce(DataFrame.unionByName, parts)


@job
def digest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly digest as text, from the latest release."""
    return saved_results(spark, data_dir).read("digest_text")


@job
def answer_from_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to eight rows of evidence for each question that keywords route to a result."""
    evidence = materialize(evidence_of(saved_results(spark, data_dir)))
    # Eight rows of five results at most, so they fit any task.
    offered = routes_of(read_table(spark, data_dir, "questions")).join(F.broadcast(evidence), "route")
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy("route_order", "place"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= TOP_K).select(
        "question_id", "rank", "route", "entity_type", "subject", "review_count", "average_rating")


@job
def search_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all published results most similar to each question that no keyword routes."""
    questions = read_table(spark, data_dir, "questions").where(clean_text(F.col("question")) != "")
    questions = questions.join(routes_of(questions).select("question_id").distinct(), "question_id", "left_anti")
    found = retrieve(materialize(passages_of(saved_results(spark, data_dir))), ["table_name", "text"], "text", questions, "question_id", "question", TOP_K)
    return found.where("score > 0").select("question_id", "rank", "table_name", F.bround("score", 4).alias("score"),
                        F.substring("text", 1, PASSAGE_CHARS).alias("text"))
