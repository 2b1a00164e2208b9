"""Text cleaning and measuring as native column expressions.

Every function takes and returns a ``Column`` so the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character (no-break space,
# ideographic space, ...), not only the ASCII ones.
_ANY_SPACE_RUN = r"(?U)\s+"
_URL = r"http\S+"
# Listed one by one, characters are looked up in a table; ranges are tried in turn for each
# character, which takes ten times as long.
_KEPT = f"{string.ascii_lowercase}{string.digits}'"
_NOT_KEPT = f"[^{_KEPT}]+"


def clean_text(col: Column) -> Column:
    """Null to '', every run of Unicode white space to one space, trimmed."""
    return F.trim(F.regexp_replace(F.coalesce(col, F.lit("")), _ANY_SPACE_RUN, " "))


def normalize_text(cleaned: Column) -> Column:
    """Lower-case, drop URLs, keep only a-z, 0-9, space and apostrophe, squeeze.

    Takes text that already went through :func:`clean_text`.
    """
    lowered = F.lower(cleaned)
    no_url = F.regexp_replace(lowered, _URL, " ")
    return F.trim(F.regexp_replace(no_url, _NOT_KEPT, " "))


def is_empty(cleaned: Column) -> Column:
    """Whether :func:`normalize_text` leaves nothing; without URLs, the first letter tells."""
    lowered = F.lower(cleaned)
    return F.when(F.contains(lowered, F.lit("http")), normalize_text(cleaned) == "").otherwise(~lowered.rlike(f"[{_KEPT}]"))


def word_count(normalized: Column) -> Column:
    """Number of non-empty space-separated tokens."""
    return F.size(F.filter(F.split(normalized, " "), lambda t: t != F.lit(""))).cast("int")


def text_length(cleaned: Column) -> Column:
    """Length in code points (an emoji counts one)."""
    return F.length(cleaned).cast("int")


def truncate(col: Column, n: int) -> Column:
    """First ``n`` code points."""
    return F.substring(col, 1, n)
