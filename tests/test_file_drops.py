"""Folders of CSV, JSON and Parquet files with layouts of their own. All reviews are made up for the tests."""

import json

import pytest

from reviewscope.plans.ingest import ingest_files


def _drop(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


ITEMS = 'app_id,App Name,categories,updated_at\n1,"One, ""first""",Offline,2024-01-01\n1,New One,"#4 top free,Tools",2024-02-01\n'


def test_mixed_files_add_up(spark, tmp_path):
    _drop(tmp_path, {
        "app_info.csv": ITEMS,
        "a/b/app_reviews_1.csv": 'App ID,Comment,Stars,Date,Likes\n1,"two\nlines, ""quoted"" \\ é",4,2024-03-01,\n2,,N/A,junk,3\n',
        "a/app_reviews_2.json": json.dumps([{"id": 1, "review": "array", "rating": 9, "date": "2024-03-02"}, {"id": None, "review": "no item", "rating": None}], indent=1),
        "c/app_feed.json": '{"id": 1, "text": "by line", "stars": " 2 "}\n{"id": 1, "text": "again", "stars": "five"}\n',
        "c/web_reviews.csv": "id,text,stars\n1,no items for this source,1\n",
        "words.csv": "word,valence\ngood,1\n",
        "notes.txt": "not a table",
    })
    spark.createDataFrame([(1, "stored", 5)], "app_id long, content string, score long").write.parquet(str(tmp_path / "d/app_reviews_3.parquet"))
    got = {r.review_text: tuple(r)[2:] for r in ingest_files(spark, str(tmp_path)).collect()}
    assert set(got) == {'two lines, "quoted" \\ é', "", "array", "no item", "by line", "again", "stored"}
    item_id, _, score, date, helpful, title, category = got['two lines, "quoted" \\ é']
    assert (item_id, score, str(date)[:10], helpful, title, category) == (1, 4.0, "2024-03-01", 0, "New One", "Tools")
    assert got[""] == (2, "", None, None, 3, "", "Unknown")
    assert [got[text][2] for text in ("array", "by line", "again", "stored")] == [5.0, 2.0, None, 5.0]
