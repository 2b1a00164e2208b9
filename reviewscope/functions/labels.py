"""Labels, flags and small arithmetic rules shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_SCORE_MAX = 2.0
HIGH_SCORE_MIN = 4.0

# Text-sentiment cut points on the compound score.
POSITIVE_TEXT_MIN = 0.2
NEGATIVE_TEXT_MAX = -0.2


def rating_bucket(score: Column) -> Column:
    return (F.when(score.isNull(), "unknown")
            .when(score <= LOW_SCORE_MAX, "low")
            .when(score >= HIGH_SCORE_MIN, "high")
            .otherwise("neutral"))


def rating_sentiment(score: Column) -> Column:
    return (F.when(score.isNull(), "unknown")
            .when(score <= LOW_SCORE_MAX, "negative")
            .when(score >= HIGH_SCORE_MIN, "positive")
            .otherwise("neutral"))


def is_low_score(score: Column) -> Column:
    """Score at most 2; a null score is not low."""
    return F.coalesce(score <= LOW_SCORE_MAX, F.lit(False))


def is_high_score(score: Column) -> Column:
    """Score at least 4; a null score is not high."""
    return F.coalesce(score >= HIGH_SCORE_MIN, F.lit(False))


def text_sentiment_label(score: Column, text: Column) -> Column:
    return (F.when(text == "", "unknown")
            .when(score >= POSITIVE_TEXT_MIN, "positive")
            .when(score <= NEGATIVE_TEXT_MAX, "negative")
            .otherwise("neutral"))


def sentiment_mismatch(rating_sent: Column, text_sent: Column) -> Column:
    """Stars and text point in opposite directions."""
    return (((rating_sent == "positive") & (text_sent == "negative"))
            | ((rating_sent == "negative") & (text_sent == "positive")))


def growth_rate(current: Column, previous: Column) -> Column:
    """Relative change; a zero previous gives 1 when current is positive, else 0."""
    return (F.when(previous <= 0, F.when(current > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise((current - previous).cast("double") / previous))


def growth_label(growth: Column) -> Column:
    return (F.when(growth >= 0.4, "fast_rise")
            .when(growth >= 0.1, "rise")
            .when(growth <= -0.2, "fall")
            .otherwise("flat"))


def growth_direction(growth: Column) -> Column:
    return F.when(growth >= 0.15, "up").when(growth <= -0.10, "down").otherwise("stable")


def clamp01(x: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))


def priority_level(score: Column) -> Column:
    return F.when(score >= 65, "high").when(score >= 40, "medium").otherwise("low")


def round_even(col: Column, digits: int) -> Column:
    """Half-to-even rounding, as the published tables use."""
    return F.bround(col.cast("double"), digits)


def share(flag: Column) -> Column:
    """Aggregate: share of rows where ``flag`` is true (all rows in the denominator)."""
    return F.avg(F.coalesce(flag, F.lit(False)).cast("double"))


def compact_number(value: Column) -> Column:
    """1,234,567 -> '1.2M', 12,345 -> '12.3K', 999 -> '999'."""
    v = value.cast("double")
    return (F.when(F.abs(v) >= 1_000_000, F.concat(F.bround(v / 1e6, 1).cast("string"), F.lit("M")))
            .when(F.abs(v) >= 1_000, F.concat(F.bround(v / 1e3, 1).cast("string"), F.lit("K")))
            .otherwise(v.cast("bigint").cast("string")))
