"""Helpers shared by the job modules."""

from __future__ import annotations

import functools
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.sources.sinks import ensure_session_defaults, shared_dir


def job(fn):
    """Mark a function of (spark, data_dir, ...) as a job: pins session defaults first."""
    @functools.wraps(fn)
    def run(spark, data_dir, *args, **kwargs):
        ensure_session_defaults(spark)
        return fn(spark, data_dir, *args, **kwargs)
    return run


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table to the shared folder, cutting its lineage.

    Used for result tables that several later plans read (each read would
    otherwise recompute them from the base).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_date(df: DataFrame, col: str = "review_date") -> Column:
    """Latest value of ``col`` as a scalar subquery (computed once, no join)."""
    return df.agg(F.max(col)).scalar()


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus a whole number of days, time of day kept."""
    return ts - F.make_interval(days=F.lit(days))


# The analysis base as DuckDB SQL (a CTE chain ending in ``base_flagged``);
# reference queries over it check the Spark plans in tests.
ANALYSIS_BASE_SQL = Path(__file__).with_name("analysis_base.sql").read_text()


def with_base(select_sql: str) -> str:
    """A DuckDB query over the reference base."""
    return ANALYSIS_BASE_SQL + select_sql
