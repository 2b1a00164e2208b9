"""Checks of crawled reviews before they enter the review base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions import parse
from reviewscope.plans.common import job
from reviewscope.plans.ingest import paired_sources
from reviewscope.sources.sinks import new_output_dir, write_parquet


def faults(item_known: Column) -> Column:
    """The names of what is wrong with a review as it was stored; a null value is no fault."""
    score, date = F.col("review_score"), parse.parse_date(F.col("review_date"))
    number = parse.parse_number(score)
    checks = {
        "score_unreadable": score.isNotNull() & number.isNull(),
        "score_out_of_range": (number < 1) | (number > 5),
        "date_unreadable": F.col("review_date").isNotNull() & date.isNull(),
        "date_in_future": F.to_date(date) > F.to_date("crawled_at"),
        "helpful_negative": F.col("helpful_count") < 0,
        "item_unknown": F.col("item_id").isNotNull() & ~item_known,
    }
    return F.array_compact(F.array(*(F.when(check, F.lit(name)) for name, check in checks.items())))


def checked_reviews(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Every review as it was stored, copies included, with the list of its ``faults``."""
    known = items.select("source_key", "item_id").distinct().withColumn("known", F.lit(True))
    return (reviews.join(known, ["source_key", "item_id"], "left")
            .withColumn("faults", faults(F.coalesce("known", F.lit(False)))).drop("known"))


def split_by_faults(reviews: DataFrame, items: DataFrame, path: str) -> DataFrame:
    """Write the accepted reviews to ``<path>/quarantined=false`` and the faulty ones to
    ``<path>/quarantined=true``, in one pass, and return both with that column."""
    checked = checked_reviews(reviews, items).withColumn("quarantined", F.size("faults") > 0)
    write_parquet(checked, path, partition_by=["quarantined"])
    return reviews.sparkSession.read.schema(checked.schema).parquet(path)


@job
def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled reviews with faulty values and what is wrong with each; all others are accepted."""
    items, reviews = paired_sources(spark, data_dir)
    rows = split_by_faults(reviews, items, new_output_dir(spark, "checked-reviews"))
    return rows.where("quarantined").select(
        "source_key", "item_id", "review_text", F.col("review_score").alias("raw_score"), F.col("review_date").alias("raw_date"),
        "helpful_count", "crawled_at", "faults")
