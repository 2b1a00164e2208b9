"""Keep one row per key, chosen by an explicit order.

Implemented as a grouped ``min_by`` over a struct: the aggregate is combined
map-side before the shuffle, so a key holding a third of all rows is reduced
to one row per map task instead of being gathered into one task (a
``row_number`` window would gather it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_key(col: Column) -> Column:
    """Sort key ordering a column ascending, nulls last."""
    return F.struct(col.isNull().alias("n"), col.alias("v"))


def desc_time_key(col: Column) -> Column:
    """Sort key ordering a timestamp descending, nulls last."""
    return F.struct(col.isNull().alias("n"), F.coalesce(-F.unix_micros(col), F.lit(0)).alias("v"))


def desc_number_key(col: Column) -> Column:
    """Sort key ordering a number descending, nulls last."""
    return F.struct(col.isNull().alias("n"), F.coalesce(-col, F.lit(0)).alias("v"))


def keep_first(df: DataFrame, keys: list[str], order: list[Column],
               count_col: str | None = None) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row that sorts first under ``order``.

    ``order`` is a list of sort keys built with :func:`asc_key`,
    :func:`desc_time_key` or :func:`desc_number_key`; the first differing one
    decides. Optionally counts the rows of each key into ``count_col``.
    """
    payload_cols = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])
    aggs = [F.min_by(F.struct(*payload_cols), order_struct).alias("_kept")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    # Rows are sorted by key. Hashes come first, as they compare much faster than texts.
    out = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(*aggs)
    extra = [count_col] if count_col else []
    return out.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in payload_cols], *extra)
