"""What changed between two states of the reviews: published figures, and months restated by late reviews."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reviewscope.functions import labels, periods
from reviewscope.plans import aggregates as agg
from reviewscope.plans.base import analysis_base, load_base
from reviewscope.plans.common import job
from reviewscope.plans.ingest import harmonize_reviews, inspect_sources, parsed_reviews
from reviewscope.sources.sinks import new_output_dir, write_parquet
from reviewscope.sources.tables import REVIEW_TABLES
from reviewscope.streaming.reviews import first_copies

#: The tables whose figures are compared, with their keys.
COMPARED = {
    "trend_monthly": (lambda base: agg.trend_of(base, "month"), ["period_start"]),
    "category_summary": (agg.category_summary_of, agg.CATEGORY),
    "title_summary": (agg.title_summary_of, agg.TITLE),
}
#: The columns of the base that these tables need.
_MEASURED = [*agg.TITLE, "review_date", "review_score", "is_low_score", "is_high_score", "helpful_count"]


def _figures(name: str, table: DataFrame, key: list[str], is_new: bool) -> DataFrame:
    """One row for each numeric value outside the key."""
    measures = [field.name for field in table.schema if isinstance(field.dataType, NumericType) and field.name not in key]
    values = F.array(*(F.struct(F.lit(measure).alias("measure"), F.col(measure).cast("double").alias("value")) for measure in measures))
    return (table.select(F.array(*(F.col(column).cast("string") for column in key)).alias("row_key"), F.explode(values).alias("figure"))
            .select(F.lit(name).alias("table_name"), "row_key", "figure.*", F.lit(is_new).alias("is_new")))


def changed_figures(old: dict[str, DataFrame], new: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """The figures in which the tables ``old`` and ``new`` differ, one row each.

    ``keys`` names the tables and the columns that identify their rows. A row that only
    one side has counts as added or removed, with a row for each value that isn't null.
    """
    both = reduce(DataFrame.unionByName, (_figures(name, tables[name], key, is_new)
                                          for name, key in keys.items() for tables, is_new in ((old, False), (new, True))))
    sides = both.groupBy("table_name", "row_key", "measure").agg(
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"),
        F.min("is_new").alias("added"), (~F.max("is_new")).alias("removed"))
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").otherwise("changed")
    return sides.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "table_name", "row_key", "measure", change.alias("change"), "old_value", "new_value")


def restated_months(reviews: DataFrame, last_crawl: Column) -> DataFrame:
    """What each posting month's figures were at the end of every later month.

    ``reviews`` holds each review once, with the time at which it was first crawled; those
    without a posting or crawl time are left out. The rows run to the month of ``last_crawl``.
    """
    months = ["source_key", "posted_month"]
    arrived = (reviews.where("review_date is not null and crawled_at is not null")
               .groupBy("source_key", periods.month_start(F.col("review_date")).alias("posted_month"), periods.month_start(F.col("crawled_at")).alias("since"))
               .agg(F.count("*").alias("n"), F.count("review_score").alias("scored"), F.sum("review_score").alias("score"),
                    F.count_if(labels.is_low_score(F.col("review_score"))).alias("low")))
    in_order = Window.partitionBy(*months).orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Figures hold until the next month in which a review arrived.
    until = F.coalesce(F.add_months(F.lead("since").over(in_order), -1), periods.month_start(last_crawl))
    known = arrived.select(*months, "since", until.alias("until"), *(F.sum(name).over(so_far).alias(name) for name in ("n", "scored", "score", "low")),
                           F.sum("n").over(Window.partitionBy(*months)).alias("final"))
    return known.select(*months, F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("known_month"), F.col("n").alias("review_count"),
                        F.try_divide("score", "scored").alias("average_rating"), (F.col("low") / F.col("n")).alias("low_score_ratio"),
                        (F.col("n") / F.col("final")).alias("final_share"))


# ---------------------------------------------------------------- queries

@job
def compare_releases(spark: SparkSession, data_dir: str, crawled_before: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Monthly, category and title figures that reviews crawled since ``crawled_before`` (UTC) have changed."""
    path = new_output_dir(spark, "earlier-base")
    write_parquet(analysis_base(spark, data_dir, crawled_before).select(*_MEASURED), path)
    bases = spark.read.parquet(path), load_base(spark, data_dir)
    old, new = ({name: table_of(base) for name, (table_of, _) in COMPARED.items()} for base in bases)
    return changed_figures(old, new, {name: key for name, (_, key) in COMPARED.items()})


@job
def trend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's volume and rating grew as late reviews came in, by source."""
    rows = reduce(DataFrame.unionByName, (harmonize_reviews(*source) for source in inspect_sources(spark, data_dir, tuple(REVIEW_TABLES.values()))))
    return restated_months(first_copies(parsed_reviews(rows)), rows.agg(F.max("crawled_at")).scalar())
