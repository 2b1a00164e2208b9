"""Late crawls, replays and stops in the incremental jobs; sources of other layouts.

All reviews and items are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewscope.plans import base, dashboard, ingest, profile

REVIEWS = ("app_id long, {text} string, review_score long, review_date string, helpful_count long, app_version string, "
           "language string, country string, crawled_at timestamp")
ITEMS = ("app_id long, app_name string, description string, score double, ratings_count long, downloads long, content_rating string, "
         "section string, categories string, developer string, price double, updated_at string")


def _write(spark, folder, crawls, text="review_text", mode="append"):
    """Reviews (item, text, posting day, crawl day) of 2024 as a drop of files."""
    rows = [(item, words, 4, f"2024-01-{day:02}", crawl, "1", "en", "us", dt.datetime(2024, 3, crawl)) for item, words, day, crawl in crawls]
    spark.createDataFrame(rows, REVIEWS.format(text=text)).write.mode(mode).parquet(f"{folder}/app_reviews.parquet")


def _items(spark, folder, key="app"):
    rows = [(1, "One", None, 4.0, 5, 1000, None, None, "Tools", None, 0.0, "2024-01-01")]
    spark.createDataFrame(rows, ITEMS.replace("app_", f"{key}_")).write.parquet(f"{folder}/{key}_info.parquet")


NEW, OLD = [(1, "fine app", 5, 20), (1, "other", 6, 21)], [(1, "fine app", 5, 2), (2, "late row", 7, 3)]


def test_columns_are_found_by_their_stored_names(spark, tmp_path):
    data = str(tmp_path)
    _write(spark, data, NEW, text="comment")
    _items(spark, data)
    _write(spark, f"{data}/x", NEW)  # a review table without an item table
    spark.read.parquet(f"{data}/x/app_reviews.parquet").withColumnRenamed("app_id", "game_id").write.parquet(f"{data}/game_reviews.parquet")
    _, reviews = ingest.paired_sources(spark, data)
    assert sorted((r.source_key, r.review_text) for r in reviews.collect()) == [("app", "fine app"), ("app", "other")]
    names = {r.table_name: r.columns for r in profile.ingest_schema_report(spark, data).collect()}
    assert names["app_reviews"][1] == "comment" and "game_info" not in names


def test_an_item_table_is_needed(spark, tmp_path):
    _write(spark, str(tmp_path), NEW)
    with pytest.raises(ValueError, match="share a source key"):
        ingest.paired_sources(spark, str(tmp_path))


def test_the_cube_follows_the_base(spark, tmp_path):
    data = str(tmp_path)
    _write(spark, data, NEW)
    _items(spark, data)
    spark.createDataFrame([("fine", 2.0)], "word string, valence double").write.parquet(f"{data}/sentiment_lexicon.parquet")
    total = lambda: dashboard.load_cube(spark, data).agg(F.sum("n")).first()[0]
    assert total() == 2
    _write(spark, data, OLD)
    old = base.load_base(spark, data)
    base.build_base(spark, data)
    assert total() == base.load_base(spark, data).count() == 3 and old.count() == 2
