"""Scalar expressions on small literal rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from reviewscope.functions import categories, labels, parse, periods, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_and_normalize_text(spark):
    raw = [None, "", "  a b　c\t\nd  ", "Don’t GO http://x.y/z now!", "😀😀", "café ok's"]
    df = one_col(spark, raw).select(text.clean_text(F.col("v")).alias("c"))
    df = df.select("c", text.normalize_text(F.col("c")).alias("n"), text.word_count(text.normalize_text(F.col("c"))).alias("w"),
                   text.text_length(F.col("c")).alias("l"))
    rows = df.collect()
    assert [r.c for r in rows] == ["", "", "a b c d", "Don’t GO http://x.y/z now!", "😀😀", "café ok's"]
    assert [r.n for r in rows] == ["", "", "a b c d", "don t go now", "", "caf ok's"]
    assert [r.w for r in rows] == [0, 0, 4, 4, 0, 2]
    assert rows[4].l == 2  # an emoji counts one code point
    again = df.select(text.clean_text(F.col("c")).alias("c2"), text.normalize_text(F.col("n")).alias("n2")).collect()
    assert [r.c2 for r in again] == [r.c for r in rows]
    assert [r.n2 for r in again] == [r.n for r in rows]


def test_empty_texts_are_found_without_normalising(spark):
    raw = ["", "😀😀 。", "http://x.y/z", "HTTP://x.y !", "http://x.y ok", "É", "K", "'", "5", "http"]
    rows = one_col(spark, [*raw, "\u212a"]).select(text.is_empty(F.col("v")).alias("e"), text.normalize_text(F.col("v")).alias("n")).collect()  # the last is the Kelvin sign
    assert [r.e for r in rows] == [r.n == "" for r in rows]


def test_parse_score(spark):
    raw = [" 4 ", "4.0", "", "N/A", "five", "-", "0", "10", None, "2.5", "6"]
    got = [r[0] for r in one_col(spark, raw).select(parse.parse_score(F.col("v"))).collect()]
    assert got == [4.0, 4.0, None, None, None, None, 1.0, 5.0, None, 2.5, 5.0]


def test_parse_date(spark):
    raw = ["2024-01-05", " 2024-01-05 ", "2024-01-05 10:11:12", "05/01/2024", "0000-00-00", "not a date",
           "", None, "2023-02-30", "January 5, 2024"]
    got = [r[0] for r in one_col(spark, raw).select(parse.parse_date(F.col("v"))).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12)]
    assert got[3:] == [None] * 7


def test_primary_category(spark):
    raw = [None, "", "#4 top free, Offline,  Puzzle", "Offline, Single player", "Casual", " ,Action RPG, Casual",
           "#1 top"]
    tags = categories.split_tags(F.col("v"))
    rows = one_col(spark, raw).select(tags.alias("t"), categories.primary_category(tags).alias("p")).collect()
    assert [r.p for r in rows] == ["Unknown", "Unknown", "Puzzle", "Offline", "Casual", "Action RPG", "Unknown"]
    assert rows[2].t == ["Offline", "Puzzle"]


def test_score_labels(spark):
    rows = one_col(spark, [None, 1.0, 2.0, 3.0, 4.0, 5.0], "double").select(
        labels.rating_bucket(F.col("v")), labels.is_low_score(F.col("v")), labels.is_high_score(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [("unknown", False, False), ("low", True, False), ("low", True, False),
                                         ("neutral", False, False), ("high", False, True), ("high", False, True)]


def test_growth_and_compact(spark):
    df = spark.createDataFrame([(0, 0), (3, 0), (3, 2), (1, 4)], "c long, p long")
    got = [r[0] for r in df.select(labels.growth_rate(F.col("c"), F.col("p"))).collect()]
    assert got == [0.0, 1.0, 0.5, -0.75]
    nums = one_col(spark, [999.0, 12345.0, 1_000_000.0, 5e9], "double")
    assert [r[0] for r in nums.select(labels.compact_number(F.col("v"))).collect()] == ["999", "12.3K", "1.0M", "5000.0M"]


def test_week_labels(spark):
    df = one_col(spark, [dt.datetime(2024, 12, 30, 23, 0), dt.datetime(2024, 12, 29)], "timestamp")
    rows = df.select(periods.week_start(F.col("v")), periods.week_label(F.col("v"))).collect()
    assert rows[0][0] == dt.date(2024, 12, 30) and rows[0][1] == "2024-12-30/2025-01-05"
    assert rows[1][0] == dt.date(2024, 12, 23)
