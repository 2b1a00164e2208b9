"""Calendar periods of a timestamp: day, Monday-start week, month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(ts: Column) -> Column:
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday on or before the date."""
    return F.to_date(F.date_trunc("week", ts))


def month_start(ts: Column) -> Column:
    return F.to_date(F.date_trunc("month", ts))


def period_start(ts: Column, unit: str) -> Column:
    return {"day": day_start, "week": week_start, "month": month_start}[unit](ts)


def day_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def week_label(ts: Column) -> Column:
    wk = week_start(ts)
    return F.concat_ws("/", F.date_format(wk, "yyyy-MM-dd"), F.date_format(F.date_add(wk, 6), "yyyy-MM-dd"))


def month_label(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")
