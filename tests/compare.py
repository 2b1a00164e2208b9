"""Comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("app_info", "game_info", "app_reviews", "game_reviews", "sentiment_lexicon", "stop_words", "questions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def diff(spark_rows, ref_rows, digits=6, show=5):
    a, b = normalized(spark_rows, digits), normalized(ref_rows, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows spark={len(a)} ref={len(b)}\nonly spark: {only_a}\nonly ref: {only_b}"
