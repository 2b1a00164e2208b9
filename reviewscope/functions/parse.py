"""Parsing of raw scraped values (scores, dates, counts) into typed columns.

Invalid input becomes null instead of failing the job: ANSI mode is on by
default in Spark 4, so plain casts would throw on 'N/A' or 'not a date'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted review-date layouts, with and without a time of day.
TIME_FORMAT, DAY_FORMAT = "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clip(col: Column, lo: float, hi: float) -> Column:
    """Bound to [lo, hi]; null stays null (greatest/least alone would skip nulls)."""
    return F.when(col.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), col)))


def parse_number(raw: Column) -> Column:
    """Text to double; anything that is not a plain decimal number becomes null."""
    text = strip_edges(raw.cast("string"))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_score(raw: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Raw star score (number or text) to a double clipped to [lo, hi]."""
    return clip(parse_number(raw), lo, hi)


def parse_date(raw: Column) -> Column:
    """Raw date text to a timestamp (session time zone); other layouts give null."""
    text = strip_edges(raw)
    # A layout that doesn't fit is slow to fail, so only the one that may fit is tried.
    return F.when(F.contains(text, F.lit(":")), F.try_to_timestamp(text, F.lit(TIME_FORMAT))).otherwise(
        F.try_to_timestamp(text, F.lit(DAY_FORMAT)))


def parse_iso_day(raw: Column) -> Column:
    """Only 'yyyy-MM-dd' (surrounding white space allowed); anything else is null."""
    return F.try_to_timestamp(strip_edges(raw), F.lit(DAY_FORMAT))


def count_or_zero(col: Column) -> Column:
    """Null count to 0, as a bigint."""
    return F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint"))
