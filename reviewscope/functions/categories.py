"""Store tag lists: splitting and picking the primary category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewscope.functions.text import clean_text

# Tags that describe play style or presentation rather than a store category;
# they are skipped when choosing the primary category (compared lower-case).
GENERIC_TAGS = (
    "single player",
    "multiplayer",
    "offline",
    "online",
    "stylized",
    "competitive multiplayer",
    "casual",
    "abstract",
    "abstract graphics",
    "business tools",
    "budgeting tools",
    "offline play",
)


def split_tags(raw: Column) -> Column:
    """Comma-separated tags, white space cleaned, empty and '#rank' tags dropped."""
    pieces = F.transform(F.split(F.coalesce(raw, F.lit("")), ","), clean_text)
    return F.filter(pieces, lambda t: (t != F.lit("")) & ~t.startswith("#"))


def primary_category(tags: Column) -> Column:
    """First non-generic tag, else the first tag, else 'Unknown'."""
    generic = F.array(*[F.lit(t) for t in GENERIC_TAGS])
    specific = F.filter(tags, lambda t: ~F.array_contains(generic, F.lower(t)))
    return F.coalesce(F.get(specific, 0), F.get(tags, 0), F.lit("Unknown"))
