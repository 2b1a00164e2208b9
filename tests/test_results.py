"""Releases, the digest and complaints, on small tables worked out by hand. All reviews are made up for the tests."""

from datetime import datetime

import pytest

from reviewscope.plans.complaints import emerging_complaints_of, explain_drops_of, theme_index_of
from reviewscope.plans.results import digest_text_of

TEXTS = ["", None, "\\N", "\\", "a \"quote\", comma", " spaces ", "two\r\nlines", "𝔘 émoji 😀", "null", '""']


def table_day():
    from pyspark.sql import functions as F
    return F.to_date("day")


THEMES = ("theme string, topic_name string, review_count long, priority_score double, recent_30d_count long, average_rating double, "
          "top_categories string, top_titles string, representative_title string, priority_level string")
DROPS = "entity_type string, title string, primary_category string, recent_review_count long, recent_average_rating double, rating_drop double"
CATEGORIES = "entity_type string, primary_category string, review_count long, average_rating double, low_score_ratio double"


def _tables(spark):
    themes = [("b", "B / b", 1200, 66.125, 3, 1.5, "Action RPG | Tools", "One", "One", "high"), ("a", "A", 30, 66.125, 4, 1.25, "Word", "Two | Three", "", "high"),
              ("c", "C", 50, 12.0, 4, 2.0, None, None, None, "low")]
    drops = [("app", "Gone", "Tools", 0, 0.0, 4.5), ("app", "One", "Tools", 30, 3.245, 0.105), ("app", "Up", "Tools", 30, 5.0, -1.0)]
    categories = [("app", "Tools", 10, None, 0.1225), ("game", "Word", 10, 3.235, 0.5), ("game", "Action", 9, 3.0, 1.0)]
    return [spark.createDataFrame(rows, schema) for rows, schema in ((themes, THEMES), (drops, DROPS), (categories, CATEGORIES))]


def _digest(spark):
    snapshot = spark.createDataFrame([(1234567, 3.525, 0.28849, 0.15)], "total_review_count long, average_rating double, low_score_ratio double, recent_30d_review_growth_rate double")
    return digest_text_of(snapshot, *_tables(spark))


def test_digest_text(spark):
    rows = _digest(spark).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 13))
    assert [(r.section, r.text) for r in rows] == [
        ("overall", "1,234,567 reviews, average rating 3.52, 28.8% low-score, volume up"),
        ("theme", "B / b: 1,200 reviews, priority 66.12"), ("theme", "A: 30 reviews, priority 66.12"), ("theme", "C: 50 reviews, priority 12.00"),
        ("drop", "One: rating 3.24, down 0.10"),
        ("category", "Tools: rating n/a, 12.2% low-score"), ("category", "Word: rating 3.24, 50.0% low-score"), ("category", "Action: rating 3.00, 100.0% low-score"),
        ("action", "Fix B / b"), ("action", "Fix A"), ("action", "Fix C"), ("action", "Review recent changes to One")]


def test_theme_index(spark):
    options = [("entity_type", "app"), ("category", "Action"), ("category", "None"), ("title", "one"), ("title", "")]
    got = [tuple(r) for r in theme_index_of(_tables(spark)[0], spark.createDataFrame(options, "kind string, value string"))
           .select("kind", "value", "position", "theme", "high_priority_themes").orderBy("kind", "value", "position").collect()]
    assert got == [("all", "", 1, "b", 2), ("all", "", 2, "a", 2), ("all", "", 3, "c", 2), ("category", "Action", 1, "b", 1),
                   ("title", "", 1, "b", 2), ("title", "", 2, "a", 2), ("title", "one", 1, "b", 1)]


BASE = ("review_id string, entity_type string, title string, primary_category string, review_text_clean string, review_score double, "
        "review_date timestamp, is_low_score boolean, is_empty_review boolean, is_abnormal_text boolean")


def _base(spark):
    """Title T falls from 3.5 to 2 stars; nobody complains in category Word."""
    day = {"recent": datetime(2024, 6, 30), "previous": datetime(2024, 5, 20), "old": datetime(2024, 1, 1)}
    reviews = [("recent", "the login fails", 1.0)] * 20 + [("recent", "login login", 2.0)] * 5 + [("recent", "good enough", 5.0)] * 5
    reviews += [("previous", "too many ads", 1.0)] * 10 + [("previous", "fine fine fine", 5.0)] * 20 + [("old", "login ads", 1.0)] * 9
    rows = [(str(i), "app", "T", "Tools", text, score, day[when], score <= 2, False, False) for i, (when, text, score) in enumerate(reviews)]
    return spark.createDataFrame([*rows, ("w", "app", "W", "Word", "nice", 5.0, day["recent"], False, False, False)], BASE)


def test_emerging_complaints(spark):
    stops = spark.createDataFrame([("the",), ("too",)], "word string")
    got = {r.term: tuple(r)[3:] for r in emerging_complaints_of(_base(spark), stops).collect()}
    assert got == {"login": (25, 0, 1.0, 0.0, 1.0), "fails": (20, 0, 0.8, 0.0, 0.8), "login fails": (20, 0, 0.8, 0.0, 0.8), "login login": (5, 0, 0.2, 0.0, 0.2),
                   **{term: (0, 10, 0.0, 1.0, -1.0) for term in ("many", "ads", "many ads")}}


def test_drops_are_explained_in_full(spark):
    stops = spark.createDataFrame([("the",)], "word string")
    terms = spark.createDataFrame([("fails", "Access", 4), ("ads", "Ads", 2)], "term string, theme string, weight bigint")
    got = {r.theme: (r.recent_complaints, r.previous_complaints, r.recent_share, r.previous_share) for r in explain_drops_of(_base(spark), stops, terms).collect()}
    assert got == {"Access": (20, 0, 20 / 30, 0.0), "Other": (5, 0, 5 / 30, 0.0), "Ads": (0, 10, 0.0, 10 / 30)}
