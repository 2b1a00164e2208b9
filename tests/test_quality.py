"""Faults of crawled reviews, learnt words and complaints of rivals. All rows are made up for the tests."""

import datetime as dt
import math

from reviewscope.operators.lexicon import with_lexicon_sentiment
from reviewscope.plans import complaints
from reviewscope.plans.complaints import rival_gaps_of
from reviewscope.plans.learned_lexicon import learned_lexicon_of
from reviewscope.plans.quality import split_by_faults

CRAWLED = dt.datetime(2024, 5, 2, 12)


def test_faulty_reviews_are_set_aside(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cases = [
        ("5", "2024-05-02 23:00:00", 0, 1, []),
        (None, None, None, 1, []),
        ("N/A", "2024-05-03", 1, 1, ["score_unreadable", "date_in_future"]),
        ("", "02/05/2024", -1, 1, ["score_unreadable", "date_unreadable", "helpful_negative"]),
        (" 6 ", "2024-05-01", 0, 9, ["score_out_of_range", "item_unknown"]),
        ("0", "2024-05-01", 0, 1, ["score_out_of_range"]),
        ("0", "2024-05-01", 0, 1, ["score_out_of_range"]),
    ]
    rows = [("app", item, score, date, helpful, CRAWLED) for score, date, helpful, item, _ in cases]
    reviews = spark.createDataFrame(rows, "source_key string, item_id long, review_score string, review_date string, helpful_count long, crawled_at timestamp")
    items = spark.createDataFrame([("app", 1), ("app", 1), ("game", 9)], "source_key string, item_id long")
    split = split_by_faults(reviews, items, str(tmp_path / "split")).collect()
    key = lambda row: tuple(str(value) for value in row)
    assert sorted((key((r.review_score, r.review_date, r.faults)) for r in split)) == sorted(key((s, d, f)) for s, d, _, _, f in cases)
    assert all(r.quarantined == bool(r.faults) for r in split)
    assert split_by_faults(reviews.limit(0), items, str(tmp_path / "none")).count() == 0


def test_learnt_words_score_texts(spark):
    texts = [("Super super app", False, True)] * 4 + [("mies app", True, False)] * 3 + [("super", True, False), ("", False, True), ("middling", False, False), ("rare", False, True)]
    base = spark.createDataFrame(texts, "review_text string, is_low_score boolean, is_high_score boolean")
    learned = learned_lexicon_of(base, spark.createDataFrame([("SUPER", 2.0)], "word string, valence double"))
    found = {r.word: r for r in learned.collect()}
    assert {word: (r.low_reviews, r.high_reviews, r.listed_valence) for word, r in found.items()} == {
        "super": (1, 4, 2.0), "mies": (3, 0, None), "app": (3, 4, None)}
    assert math.isclose(found["super"].valence, math.log(4.5 / 6) - math.log(1.5 / 5))
    scored = with_lexicon_sentiment(spark.createDataFrame([("super",), ("mies",)], "review_text string"), "review_text", learned)
    assert [r.text_sentiment_score > 0 for r in scored.collect()] == [True, False]


def test_complaints_of_rivals(spark):
    login, advert = "cannot open my account with the login", "every screen shows another advert again"
    reviews = [("A", login)] * 3 + [("A", advert)] + [("B", login)] + [("B", None)] * 3 + [("C", None)] * 2
    rows = [(str(i), "app", title, "Tools", text or "", text or "", text is not None, 1.0, False, 0, CRAWLED) for i, (title, text) in enumerate(reviews)]
    rows += [("x", "app", "Alone", "Games", login, login, True, 1.0, False, 0, CRAWLED)]
    base = spark.createDataFrame(rows, "review_id string, entity_type string, title string, primary_category string, review_text string, review_text_clean string, "
                                       "is_low_score boolean, review_score double, is_abnormal_text boolean, helpful_count long, review_date timestamp")
    base = base.selectExpr("*", "entity_type as source_key", "length(review_text_clean) as review_text_length", "1L as item_id", "review_text_clean = '' as is_empty_review")
    terms = spark.createDataFrame([("account", "login", 1.0), ("ads", "advert", 1.0)], "theme string, term string, weight double")
    stop = spark.createDataFrame([("the",)], "word string")
    got = {(r.title, r.theme): (r.review_count, r.rival_review_count, r.complaints, r.rival_complaints, round(r.share_gap, 6)) for r in rival_gaps_of(base, stop, terms).collect()}
    assert got == {
        ("A", "account"): (4, 6, 3, 1, round(3 / 4 - 1 / 6, 6)), ("A", "ads"): (4, 6, 1, 0, 0.25),
        ("B", "account"): (4, 6, 1, 3, round(1 / 4 - 3 / 6, 6)), ("B", "ads"): (4, 6, 0, 1, round(-1 / 6, 6)),
        ("C", "account"): (2, 8, 0, 4, -0.5), ("C", "ads"): (2, 8, 0, 1, -0.125)}


def test_rival_gaps_keep_no_copy_of_the_texts(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(complaints, "materialize", lambda df: kept.append(df.columns) or df)
    # made-up reviews for the test
    base = spark.createDataFrame([(str(i), "app", f"App {i % 2}", "Tools", "account locked", True, False, False) for i in range(4)],
                                 "review_id string, entity_type string, title string, primary_category string, review_text_clean string, "
                                 "is_low_score boolean, is_empty_review boolean, is_abnormal_text boolean")
    terms = spark.createDataFrame([("account", "login", 1.0)], "term string, theme string, weight double")
    assert rival_gaps_of(base, spark.createDataFrame([("the",)], "word string"), terms).count() == 2
    assert kept and not any("review_text_clean" in columns for columns in kept)
