"""Exact and approximate quantiles of integer-like values.

Exact quantiles are computed from a value histogram: ``groupBy(value).count()``
is combined map-side, and the cumulative walk runs over distinct values only,
so its size is bounded by the number of distinct values (text lengths,
download brackets), never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, value: str, q: float, group_cols: list[str] | tuple = (),
                   out: str = "quantile") -> DataFrame:
    """Linearly interpolated quantile ``q`` of ``value`` per group (nulls ignored).

    Matches the usual definition: position h = (n - 1) * q over the sorted
    values, result v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]).
    """
    groups = list(group_cols)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))
    w_all = Window.partitionBy(*groups) if groups else Window.partitionBy()
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walk = (hist.withColumn("_cum", F.sum("_c").over(w_cum))
                .withColumn("_n", F.sum("_c").over(w_all)))
    h = (F.col("_n") - 1) * F.lit(q)
    lo, hi = F.floor(h), F.ceil(h)
    start = F.col("_cum") - F.col("_c")  # 0-based rank of the first copy of this value
    walk = walk.select(
        *groups, "_n", h.alias("_h"),
        F.when((start <= lo) & (lo < F.col("_cum")), F.col(value)).alias("_vlo"),
        F.when((start <= hi) & (hi < F.col("_cum")), F.col(value)).alias("_vhi"))
    res = walk.groupBy(*groups).agg(F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"),
                                    F.max("_h").alias("_h"))
    frac = F.col("_h") - F.floor(F.col("_h"))
    return res.select(*groups, (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
                      .cast("double").alias(out))


def exact_median(df: DataFrame, value: str, group_cols=(), out: str = "median") -> DataFrame:
    """Median; for an even count the mean of the two middle values."""
    return exact_quantile(df, value, 0.5, group_cols, out)


def approx_quantiles(col: Column, qs: list[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna sketch quantiles; rank error at most 1/accuracy of the count."""
    return F.percentile_approx(col, qs, accuracy)
