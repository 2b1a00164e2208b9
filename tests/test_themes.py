"""Complaint themes on small tables worked out by hand."""

from datetime import datetime

from reviewscope.plans.topics import theme_summary_of, themed_of

COLUMNS = ("source_key string, item_id bigint, review_date timestamp, review_score double, review_text_clean string, "
           "title string, primary_category string, helpful_count bigint, review_text string, review_id string")


def test_theme_summary(spark):
    # made-up reviews for the test
    texts = ["the login fails"] * 15 + ["ads ads and login"] * 5 + ["ads everywhere"] * 19 + ["nothing listed"]
    rows = [("app", i, datetime(2025, 1, 31 if i < 10 else 1), 1.0 + i % 2, text, f"App {i % 4}", "Tools", i if i < 15 else 0, text.upper(), str(i))
            for i, text in enumerate(texts)]
    terms = spark.createDataFrame([("login", "Access", 4), ("login fails", "Access", 9), ("account", "Access", 4), ("ads", "Ads", 2)],
                                  "term string, theme string, weight bigint")
    stops = spark.createDataFrame([("the",), ("and",)], "word string")
    got = theme_summary_of(spark.createDataFrame(rows, COLUMNS), stops, terms).collect()
    # "ads ads and login" is 4 to 4, and goes to the smaller name; "Ads" is left with 19 rows.
    assert len(got) == 1
    theme = got[0]
    assert (theme.theme, theme.review_count, theme.unique_titles) == ("Access", 20, 4)
    assert (theme.topic_name, theme.core_keywords) == ("login fails / account / login", "login fails | account | login")
    assert (theme.representative_review, theme.representative_title) == ("THE LOGIN FAILS", "App 2")
    assert (theme.top_titles, theme.top_categories) == ("App 0 | App 1 | App 2", "Tools")
    assert (theme.recent_7d_count, theme.recent_30d_count, theme.recent_30d_growth_rate) == (10, 10, 0.0)
    # 40 * 20/40 + 25 * 3.5/4 + 20 * 1/2 + 15 * 4/4
    assert (theme.average_rating, theme.priority_score, theme.priority_level) == (1.5, 66.88, "high")


def test_themes_are_found_without_a_shuffle(spark):
    cands = spark.createDataFrame([("1", "ads ads login"), ("2", "login"), ("3", "none"), ("4", "")], "review_id string, review_text_clean string")
    terms = spark.createDataFrame([("login", "Access", 3.0), ("login", "Start", 3.0), ("ads", "Ads", 2.0)], "term string, theme string, weight double")
    themed = themed_of(cands, spark.createDataFrame([("the",)], "word string"), terms)
    assert {(row.review_id, row.theme, row.strength) for row in themed.collect()} == {("1", "Ads", 4.0), ("2", "Access", 3.0)}
    assert "Exchange" not in themed._jdf.queryExecution().executedPlan().toString()
