"""Row numbers over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.sources.sinks import shared_dir


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows numbered from 1 in ``order``, in a column ``name``.

    The rows are sorted in ranges, each numbered on its own; the sizes of the ranges before
    it are then added. Rows that tie are numbered in any order.
    """
    shared_dir(df.sparkSession)
    # The identifier is the partition's number, then the row's within it.
    ranges = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", 33)).checkpoint()
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))  # one row for each partition
    before = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.join(F.broadcast(before), "_range").select(*df.columns, (F.col("_before") + place + 1).alias(name))
