"""Column expressions over lists of found places in a text.

A list is an array of struct(start, rank, end, kind), sorted: the code points from
``start`` up to ``end``; kinds that start together stand in the order of their rank.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_LIST = "array<struct<start:int,rank:int,end:int,kind:string>>"


def count_of(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column | str) -> Column:
    """``kind:start:end,kind:start:end,...``; an empty string for no span."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column | str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all values up to it combined, such as running sums.

    Each step joins every value with the one 1, 2, 4, ... places before it, so that the
    work is n log n and not the square.
    """
    steps = F.sequence(F.lit(0), F.greatest(F.ceil(F.log2(F.size(values))).cast("int"), F.lit(0)))

    def step(done: Column, power: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(done, lambda x, i: F.when(i >= back, combine(x, F.get(done, i - back))).otherwise(x))

    return F.aggregate(steps, values, step)


def masked(text: Column | str, spans: Column | str, mark: str) -> Column:
    """The text with ``mark`` in place of every stretch that the spans cover.

    Spans that overlap share a mark. The text is taken apart into characters, at some
    50 bytes each, so ask only for texts that have spans.
    """
    spans = F.col(spans) if isinstance(spans, str) else spans

    def kept(text: Column, ends: Column) -> Column:
        def before(span: Column, i: Column) -> Column:
            last = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            stretch = F.slice(text, last + 1, F.greatest(span["start"] - last, F.lit(0)))
            return F.when(span["start"] >= last, F.concat(F.array_join(stretch, ""), F.lit(mark))).otherwise("")

        rest = F.slice(text, F.element_at(ends, -1) + 1, F.size(text))
        return F.concat(F.array_join(F.transform(spans, before), ""), F.array_join(rest, ""))

    characters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    ends = running(F.transform(spans, lambda span: span["end"]), F.greatest)
    return bound(characters, lambda text: bound(ends, lambda ends: kept(text, ends)))
