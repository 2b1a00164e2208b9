"""How the columns of a source table map to the fields that the jobs use.

A layout is worked out from what a table's files hold, so a store that calls its review
text ``comment`` is read like one that calls it ``review_text``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Logical fields and their candidate column names, in priority order.
FIELD_CANDIDATES: dict[str, tuple[str, ...]] = {
    "entity_id": ("app_id", "game_id", "id"),
    "title": ("app_name", "game_name", "title", "name"),
    "description": ("description", "summary", "about"),
    "store_score": ("score", "rating", "avg_rating"),
    "ratings_count": ("ratings_count", "rating_count", "reviews_count"),
    "downloads": ("downloads", "installs", "install_count"),
    "categories": ("categories", "category", "genres", "genre"),
    "content_rating": ("content_rating", "age_rating"),
    "section": ("section", "genre_section"),
    "review_text": ("review_text", "review", "content", "text", "comment"),
    "review_score": ("review_score", "score", "rating", "stars"),
    "review_date": ("review_date", "date", "created_at", "timestamp", "time"),
    "helpful_count": ("helpful_count", "likes", "thumbs_up_count", "helpful_votes"),
    "version": ("version", "app_version"),
    "language": ("language", "lang"),
    "country": ("country", "region"),
    "price": ("price",),
    "developer": ("developer",),
    "updated_at": ("updated_at",),
}

# Column that records when a review row was fetched; not a logical field of the
# report, but carried through so re-crawls can be told apart.
CRAWL_TIME_CANDIDATES = ("crawled_at", "fetched_at", "scraped_at")

_NON_ALNUM_RUN = re.compile(r"[^a-z0-9]+")


def standardize_name(name: str) -> str:
    """Lower snake case: runs of anything but a-z/0-9 become '_', edges trimmed."""
    return _NON_ALNUM_RUN.sub("_", name.lower()).strip("_")


class TableLayout(NamedTuple):
    """What a table is (``reviews``, ``info`` or ``unknown``) and which column feeds each field."""

    name: str
    columns: list[str]
    fields: dict[str, str]
    role: str

    @classmethod
    def of(cls, name: str, columns: list[str]) -> TableLayout:
        found = ((logical, [c for c in candidates if c in columns]) for logical, candidates in FIELD_CANDIDATES.items())
        fields = {logical: present[0] for logical, present in found if present}
        roles = {"reviews": {"review_text", "review_score"}, "info": {"title", "entity_id"}}
        return cls(name, columns, fields, next((role for role, needs in roles.items() if needs <= fields.keys()), "unknown"))

    @property
    def source_key(self) -> str:
        return self.name.partition("_")[0]

    @property
    def entity_type(self) -> str:
        return "game" if "game" in self.name else "app"

    @property
    def crawl_time(self) -> str | None:
        return next((c for c in CRAWL_TIME_CANDIDATES if c in self.columns), None)


def complete_sources(layouts: list[TableLayout]) -> set[str]:
    """Keys of the sources with both an item and a review table; an error if there is none."""
    by_role = [{t.source_key for t in layouts if t.role == role} for role in ("info", "reviews")]
    complete = by_role[0] & by_role[1]
    if not complete:
        raise ValueError("no item table and review table share a source key")
    return complete
