"""Changed figures, restated months, markets and rating alerts. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from reviewscope.plans.history import changed_figures, compare_releases, restated_months, trend_restatement
from reviewscope.plans.markets import market_gaps_of, market_rating_gaps


def test_changed_figures(spark):
    schema = "day date, name string, count long, rating double, note string"
    first, second = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    old = spark.createDataFrame([(first, "a", 1, None, "x"), (first, "b", 2, 4.0, "x"), (second, "a", 3, None, "x")], schema)
    new = spark.createDataFrame([(first, "a", 1, 3.5, "y"), (first, "b", 2, 4.0, "y"), (second, "c", 4, None, None)], schema)
    got = changed_figures({"t": old}, {"t": new}, {"t": ["day", "name"]}).collect()
    assert sorted((*r.row_key, r.measure, r.change, r.old_value, r.new_value) for r in got) == [
        ("2024-01-01", "a", "rating", "changed", None, 3.5), ("2024-02-01", "a", "count", "removed", 3, None), ("2024-02-01", "c", "count", "added", None, 4)]
    assert changed_figures({"t": old}, {"t": old}, {"t": ["day", "name"]}).count() == 0


def test_months_restated_by_late_reviews(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    day = lambda month, score, crawled: ("app", dt.datetime(2024, month, 9), score, crawled and dt.datetime(2024, crawled, 5))
    rows = [day(1, 5.0, 1), day(1, 2.0, 3), day(1, None, 3), day(2, None, 2), day(2, 1.0, None), ("app", None, 1.0, dt.datetime(2024, 1, 1))]
    reviews = spark.createDataFrame(rows, "source_key string, review_date timestamp, review_score double, crawled_at timestamp")
    got = restated_months(reviews, F.lit("2024-04-30 10:00:00").cast("timestamp")).collect()
    assert sorted((r.posted_month.month, r.known_month.month, r.review_count, r.average_rating, round(r.low_score_ratio, 6), round(r.final_share, 6)) for r in got) == [
        (1, 1, 1, 5.0, 0, 0.333333), (1, 2, 1, 5.0, 0, 0.333333), (1, 3, 3, 3.5, 0.333333, 1), (1, 4, 3, 3.5, 0.333333, 1),
        (2, 2, 1, None, 0, 1), (2, 3, 1, None, 0, 1), (2, 4, 1, None, 0, 1)]


def test_market_gaps(spark):
    rows = [("A", "us", "en", 5.0), ("A", "us", None, 3.0), ("A", "de", "en", 1.0), ("A", None, "en", None), ("B", "us", None, None)]
    base = spark.createDataFrame([("Tools", *row) for row in rows], "primary_category string, title string, country string, language string, review_score double")
    assert {(r.title, r.kind, r.value): tuple(r)[4:] for r in market_gaps_of(base).collect()} == {
        ("A", "country", "us"): (2, 4.0, 1, 1.0, 3.0), ("A", "country", "de"): (1, 1.0, 2, 4.0, -3.0),
        ("A", "language", "en"): (3, 3.0, 0, None, None), ("B", "country", "us"): (1, None, 0, None, None)}


def _alerts(rows):
    """Alerts found by looking at every day: rows are (item, day, score)."""
    found, days = [], range(min(r[1] for r in rows), max(r[1] for r in rows) + 1)
    for item in {r[0] for r in rows}:
        opened = None
        for day in (*days, None):
            drop = None
            if day is not None:
                windows = [[s for i, d, s in rows if i == item and day - last <= d <= day - first] for first, last in ((0, 29), (30, 59))]
                recent, previous = ([s for s in window if s is not None] for window in windows)
                if recent and previous and max(map(len, windows)) >= 25:
                    drop = round(float(Decimal(sum(previous)) / len(previous) - Decimal(sum(recent)) / len(recent)), 4)
            if drop is not None and drop >= 0.5:
                opened, largest = (day, drop) if opened is None else (opened, max(largest, drop))
            elif opened is not None:
                found.append((item, opened, day, largest))
                opened = None
    return sorted(found, key=str)


def test_queries_keep_their_laws(spark, data_root):
    data = f"{data_root}/odd"
    changes = compare_releases(spark, data)
    assert changes.count() == changes.select("table_name", "row_key", "measure").distinct().count() > 0
    restated = trend_restatement(spark, data)
    last = restated.agg(F.max("known_month")).first()[0]
    assert restated.where((F.col("known_month") == last) & (F.col("final_share") != 1)).count() == 0
    gaps = market_rating_gaps(spark, data).groupBy("title", "primary_category", "kind").agg(F.count_distinct(F.expr("review_count + elsewhere_count")).alias("n"))
    assert gaps.where("n > 1").count() == 0 < gaps.count()
