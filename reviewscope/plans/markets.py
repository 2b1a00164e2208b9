"""Ratings of apps by country and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.plans.base import base_path_of
from reviewscope.plans.common import job

APP = ["title", "primary_category"]


def market_gaps_of(base: DataFrame) -> DataFrame:
    """For each app and each of its countries and languages, the rating there and elsewhere.

    Reviews from an unknown country (null) count nowhere among countries, and likewise for
    languages. Without a score on either side, the gap is null.
    """
    markets = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ("country", "language")))
    counts = (base.select(*APP, "review_score", F.explode(markets).alias("market")).where("market.value is not null")
              .groupBy(*APP, "market.kind", "market.value")
              .agg(F.count("*").alias("review_count"), F.count("review_score").alias("scored"), F.coalesce(F.sum("review_score"), F.lit(0.0)).alias("score")))
    # An app has one row for each market here.
    everywhere = Window.partitionBy(*APP, "kind")
    elsewhere = {name: F.sum(name).over(everywhere) - F.col(name) for name in ("review_count", "scored", "score")}
    rated = counts.select(*APP, "kind", "value", "review_count", F.try_divide("score", "scored").alias("average_rating"),
                          elsewhere["review_count"].alias("elsewhere_count"), F.try_divide(elsewhere["score"], elsewhere["scored"]).alias("elsewhere_rating"))
    return rated.withColumn("rating_gap", F.col("average_rating") - F.col("elsewhere_rating"))


@job
def market_rating_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries and languages in which an app is rated worse, or better, than elsewhere."""
    return market_gaps_of(spark.read.parquet(base_path_of(spark, data_dir)).where("source_key = 'app'"))
