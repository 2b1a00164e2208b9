"""Digest context and the rule-based weekly digest.

The context gathers the headline snapshot and the top rows of the theme,
rating-drop, category, title, keyword and sentiment tables into one tagged
table (section, rank, payload). The digest turns its leading rows into short lines,
and names an action for every theme and title that it lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions import labels
from reviewscope.plans import aggregates as agg
from reviewscope.plans import topics
from reviewscope.plans.base import load_base
from reviewscope.plans.common import job, materialize
from reviewscope.sources.tables import read_table

CONTEXT_ROWS = {"themes": 8, "rating_drops": 8, "categories": 8, "titles": 8, "keywords": 12, "sentiment": 12}

#: Lines of each digest section, at most.
LINES = 3


def _payload(df: DataFrame) -> Column:
    names = df.columns
    return F.map_from_arrays(F.array(*[F.lit(c) for c in names]),
                             F.array(*[F.col(c).cast("string") for c in names]))


def _ranked(df: DataFrame, section: str, order: list[Column], n: int) -> DataFrame:
    w = Window.orderBy(*order)
    top = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return top.select(F.lit(section).alias("section"), F.col("_rank").cast("int").alias("rank"),
                      _payload(df).alias("payload"))


def context_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables the digest and the retrieval corpus draw on, over one stored base."""
    base = load_base(spark, data_dir)
    stops = read_table(spark, data_dir, "stop_words")
    assigned, vocab, model = topics.discover(spark, base, stops)
    tables = {
        "snapshot": agg.aggregate_snapshot_of(base),
        "themes": topics.summary_of(assigned, topics.terms_of(spark, vocab, model)),
        "rating_drops": agg.recent_rating_drop_of(base),
        "categories": agg.category_summary_of(base),
        "titles": agg.title_summary_of(base),
        "keywords": agg.low_score_keywords_of(base, stops),
        "sentiment": agg.sentiment_distribution_of(base),
    }
    return {name: materialize(df) for name, df in tables.items()}


def context_of(t: dict[str, DataFrame]) -> DataFrame:
    """The top rows of each table; of titles, those that were rated in both windows and fell."""
    fallen = "rating_drop > 0 and recent_average_rating > 0 and previous_average_rating > 0"
    parts = [
        _ranked(t["snapshot"], "snapshot", [F.lit(1)], 1),
        _ranked(t["themes"], "themes", [F.desc("priority_score"), F.desc("review_count"), F.asc("topic_id")],
                CONTEXT_ROWS["themes"]),
        _ranked(t["rating_drops"].where(fallen), "rating_drops",
                [F.desc("rating_drop"), F.desc("recent_review_count"), F.asc("title")], CONTEXT_ROWS["rating_drops"]),
        _ranked(t["categories"], "categories",
                [F.desc("review_count"), F.asc("entity_type"), F.asc("primary_category")], CONTEXT_ROWS["categories"]),
        _ranked(t["titles"], "titles", [F.desc("review_count"), F.asc("entity_type"), F.asc("title")],
                CONTEXT_ROWS["titles"]),
        _ranked(t["keywords"], "keywords", [F.asc("rank")], CONTEXT_ROWS["keywords"]),
        _ranked(t["sentiment"], "sentiment",
                [F.desc("review_count"), F.asc("rating_sentiment"), F.asc("text_sentiment_label")],
                CONTEXT_ROWS["sentiment"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lines(ctx: DataFrame, section: str, name: str, text: Column) -> DataFrame:
    """The first ``LINES`` rows of a context section as lines of the digest section ``name``."""
    rows = ctx.where((F.col("section") == section) & (F.col("rank") <= LINES))
    return rows.select(F.lit(name).alias("section"), F.col("rank").alias("ordinal"), text.alias("text"))


def digest_of(ctx: DataFrame) -> DataFrame:
    """(section, ordinal, text): figures overall, by theme, fallen title and category, and one
    action for each theme and title named. A title has fallen if its rating dropped and it
    was rated in both windows."""
    value = F.col("payload")
    number = lambda name: value[name].cast("double")
    count = F.format_string("%,d reviews", F.coalesce(F.coalesce(value["review_count"], value["total_review_count"]).cast("bigint"), F.lit(0)))
    low = F.format_string("%.1f%% low", F.coalesce(number("low_score_ratio"), F.lit(0.0)) * 100)
    parts = [
        _lines(ctx, "snapshot", "overall", F.concat_ws(", ", count, F.concat(F.lit("rated "), value["average_rating"]), low,
                                                       F.concat(F.lit("volume "), labels.growth_direction(number("recent_30d_review_growth_rate"))))),
        _lines(ctx, "themes", "themes", F.concat_ws(", ", value["topic_name"], count, F.concat(F.lit("priority "), value["priority_score"]))),
        _lines(ctx, "rating_drops", "drops", F.concat(value["title"], F.lit(": "), value["previous_average_rating"], F.lit(" to "), value["recent_average_rating"])),
        _lines(ctx, "categories", "categories", F.concat_ws(", ", value["primary_category"], count, low)),
        _lines(ctx, "themes", "theme_actions", F.concat(F.lit("Look into "), value["topic_name"])),
        _lines(ctx, "rating_drops", "title_actions", F.concat(F.lit("Check what changed in "), value["title"])),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- queries

@job
def digest_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and top rows of themes, drops, categories, titles, keywords and sentiment."""
    return context_of(context_tables(spark, data_dir))


@job
def weekly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week in short lines: overall, leading themes, fallen titles, categories and what to do."""
    return digest_of(context_of(context_tables(spark, data_dir)))


@job
def growth_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day review volume change described as up, down or stable."""
    snap = agg.aggregate_snapshot_of(load_base(spark, data_dir))
    g = F.col("recent_30d_review_growth_rate")
    return snap.select(g.alias("growth_rate"), labels.growth_direction(g).alias("direction"))
