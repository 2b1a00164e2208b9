"""A sentiment lexicon learnt from the stars that reviewers give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.lexicon import tokens
from reviewscope.plans.base import load_base
from reviewscope.plans.common import job
from reviewscope.sources.sinks import new_output_dir, write_parquet
from reviewscope.sources.tables import read_table

#: A word counts from so many reviews on, or from one in a thousand.
LEAST_REVIEWS = 3


def learned_lexicon_of(base: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per word of the low- and high-score reviews: how many of each hold it, and its
    valence, the log ratio of the two shares: above 0 for praise, below 0 for complaint.

    ``listed_valence`` is that of ``lexicon``, or null. Reviews without stars or text
    don't count.
    """
    rated = base.where((F.col("is_low_score") | F.col("is_high_score")) & (F.col("review_text") != ""))
    low, high = F.count_if("is_low_score"), F.count_if("is_high_score")
    all_low, all_high = rated.agg(low).scalar(), rated.agg(high).scalar()
    words = (rated.select("is_low_score", "is_high_score", F.explode(F.array_distinct(tokens(F.col("review_text")))).alias("word"))
             .groupBy("word").agg(F.count("*").alias("n"), low.alias("low_reviews"), high.alias("high_reviews")))
    share = lambda part, whole: F.ln((F.col(part) + 0.5) / (whole + 1))
    listed = lexicon.groupBy(F.lower("word").alias("word")).agg(F.max("valence").alias("listed_valence"))
    return (words.where(F.col("n") >= F.greatest(F.lit(LEAST_REVIEWS), F.floor((all_low + all_high) / 1000)))
            .join(listed, "word", "left")
            .select("word", "low_reviews", "high_reviews", (share("high_reviews", all_high) - share("low_reviews", all_low)).alias("valence"),
                    F.col("listed_valence").cast("double").alias("listed_valence")))


@job
def learn_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learnt words and their valence, written as a table that sentiment scoring reads like the fixed list."""
    path = new_output_dir(spark, "learned-lexicon")
    write_parquet(learned_lexicon_of(load_base(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon")), path)
    return spark.read.parquet(path)
