"""What users complain about: new terms, themes behind rating drops, themes to pick from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.operators.ngrams import with_terms
from reviewscope.plans import aggregates as agg
from reviewscope.plans.base import load_base
from reviewscope.plans.common import job, materialize
from reviewscope.plans.dashboard import slicer_options
from reviewscope.plans.results import fallen_titles, saved_results
from reviewscope.plans.topics import candidates_of, themed_of
from reviewscope.sources.tables import read_table

#: A term counts from so many reviews of its category on, or from one in a thousand.
LEAST_REVIEWS = 3
NO_THEME = "Other"


def emerging_complaints_of(base: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per category and term of its low-score reviews: the share of reviews that hold it in the
    latest 30 days and in the 30 days before.

    Terms and categories are counted in one pass: a review gives one row for each of its
    terms, and one without a term for itself.
    """
    recent, previous = agg.recent_window(base)
    docs = base.where(F.col("is_low_score") & (F.col("review_text_clean") != "") & (recent | previous)).select(
        *agg.CATEGORY, "review_text_clean", recent.alias("recent"))
    terms = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("terms"))
    counts = (with_terms(docs, "review_text_clean", stop_words).select(*agg.CATEGORY, "recent", F.explode(terms).alias("term"))
              .groupBy(*agg.CATEGORY, "term").agg(F.count_if("recent").alias("recent_reviews"), F.count_if(~F.col("recent")).alias("previous_reviews")))
    counts = materialize(counts)
    total = counts.where("term is null").select(*agg.CATEGORY, F.col("recent_reviews").alias("n_recent"), F.col("previous_reviews").alias("n_previous"))
    least = F.greatest(F.lit(LEAST_REVIEWS), F.floor((F.col("n_recent") + F.col("n_previous")) / 1000))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (counts.where("term is not null").join(total, agg.CATEGORY)
            .where(F.col("recent_reviews") + F.col("previous_reviews") >= least)
            .withColumns({"recent_share": share("recent_reviews", "n_recent"), "previous_share": share("previous_reviews", "n_previous")})
            .select(*agg.CATEGORY, "term", "recent_reviews", "previous_reviews", "recent_share", "previous_share",
                    (F.col("recent_share") - F.col("previous_share")).alias("share_change")))


def explain_drops_of(base: DataFrame, stop_words: DataFrame, theme_terms: DataFrame) -> DataFrame:
    """Per fallen title and complaint theme: its complaints in the latest 30 days and the 30
    days before, as numbers and as shares of the title's reviews. Complaints without a
    theme count as ``Other``, so that the themes of a title add up to all its complaints."""
    recent, previous = agg.recent_window(base)
    drops = materialize(fallen_titles(agg.recent_rating_drop_of(base)))
    complaints = materialize(candidates_of(base).where(recent | previous).join(drops.select(*agg.TITLE), agg.TITLE, "left_semi")
                             .select("review_id", *agg.TITLE, "review_text_clean", recent.alias("recent")))
    themes = themed_of(complaints.select("review_id", "review_text_clean"), stop_words, theme_terms).select("review_id", "theme")
    counts = (complaints.join(themes, "review_id", "left").groupBy(*agg.TITLE, F.coalesce("theme", F.lit(NO_THEME)).alias("theme"))
              .agg(F.count_if("recent").alias("recent_complaints"), F.count_if(~F.col("recent")).alias("previous_complaints")))
    share = lambda part: F.col(f"{part}_complaints") / F.col(f"{part}_review_count")
    return counts.join(drops, agg.TITLE).select(
        *agg.TITLE, "theme", "rating_drop", "recent_complaints", "previous_complaints", share("recent").alias("recent_share"),
        share("previous").alias("previous_share"), (share("recent") - share("previous")).alias("share_change"))


def rival_gaps_of(base: DataFrame, stop_words: DataFrame, theme_terms: DataFrame) -> DataFrame:
    """Per title and complaint theme: its complaints, and those of all other titles of its
    category together, as numbers and as shares of all their reviews.

    A title has a row for each theme that anyone in its category complains about. Rivals'
    numbers are the category's less the title's own, so that titles never meet in pairs.
    """
    sizes = materialize(base.groupBy(*agg.TITLE).agg(F.count("*").alias("review_count")))
    rivals = sizes.groupBy(*agg.CATEGORY).agg(F.sum("review_count").alias("all_reviews"), F.count("*").alias("titles")).where("titles > 1")
    complaints = candidates_of(base).select("review_id", *agg.TITLE, "review_text_clean")
    own = materialize(themed_of(complaints, stop_words, theme_terms).groupBy(*agg.TITLE, "theme").agg(F.count("*").alias("complaints")))
    themes = own.groupBy(*agg.CATEGORY, "theme").agg(F.sum("complaints").alias("all_complaints"))
    rows = (sizes.join(rivals, agg.CATEGORY).join(themes, agg.CATEGORY).join(own, [*agg.TITLE, "theme"], "left")
            .withColumn("complaints", F.coalesce("complaints", F.lit(0)))
            .withColumns({"rival_review_count": F.col("all_reviews") - F.col("review_count"),
                          "rival_complaints": F.col("all_complaints") - F.col("complaints")})
            .withColumns({"share": F.col("complaints") / F.col("review_count"),
                          "rival_share": F.col("rival_complaints") / F.col("rival_review_count")}))
    return rows.select(*agg.TITLE, "theme", "review_count", "rival_review_count", "complaints", "rival_complaints", "share", "rival_share",
                       (F.col("share") - F.col("rival_share")).alias("share_gap"))


def theme_index_of(themes: DataFrame, options: DataFrame) -> DataFrame:
    """Per option (kind, value) the themes whose categories or titles contain it, case ignored,
    in order of priority. Kind ``all`` holds every theme, as when nothing is picked.

    ``themes`` has a row for each listed theme, few enough to go to every task as one value.
    """
    listed = themes.agg(F.collect_list(F.struct(*themes.columns))).scalar()
    picked = options.where("kind in ('category', 'title')").select("kind", "value")
    everything = options.sparkSession.range(1).select(F.lit("all").alias("kind"), F.lit("").alias("value"))
    holds = lambda text: F.coalesce(F.contains(F.lower(text), F.lower("value")), F.lit(False))

    def fits(theme):
        titles = holds(theme["top_titles"]) | holds(theme["representative_title"])
        return F.when(F.col("kind") == "category", holds(theme["top_categories"])).when(F.col("kind") == "title", titles).otherwise(True)

    rows = picked.union(everything).withColumn("themes", listed).select("kind", "value", F.inline(F.filter("themes", fits)))
    option = Window.partitionBy("kind", "value")
    order = option.orderBy(F.desc("priority_score"), F.desc("review_count"), "theme")
    return rows.select("kind", "value", "theme", F.row_number().over(order).alias("position"), "topic_name", "priority_level", "priority_score",
                       F.count_if(F.col("priority_level") == "high").over(option).alias("high_priority_themes"))


# ---------------------------------------------------------------- queries

@job
def emerging_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases whose share of a category's low-score reviews changed."""
    return emerging_complaints_of(load_base(spark, data_dir), read_table(spark, data_dir, "stop_words"))


@job
def explain_rating_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint themes behind each title's rating drop."""
    return explain_drops_of(load_base(spark, data_dir), read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "theme_terms"))


@job
def rival_theme_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which complaint themes each title suffers from more, or less, than its rivals."""
    return rival_gaps_of(load_base(spark, data_dir), read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "theme_terms"))


@job
def dashboard_theme_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The themes to show for every category and title that a user can pick."""
    return theme_index_of(saved_results(spark, data_dir).read("theme_summary_sql"), slicer_options(spark, data_dir))
