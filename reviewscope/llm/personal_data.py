"""Personal data in texts: patterns propose, checksums confirm, context adds to the score.

Every kind has a pattern, a test for what it matches, and words that make a match more
likely when they stand shortly before it. Mail addresses, IP addresses, payment cards
(Luhn) and phone numbers are reported whenever their test holds. Account numbers (mod-97)
and social security numbers are reported from a score of ``LEAST_SCORE``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .spans import count_of, of_kinds, written
from .store import read_table

LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

_DIGITS = re.compile("[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(number: str) -> bool:
    """Whether the digits in ``number`` have a right Luhn check digit."""
    digits = [int(x) for x in reversed(_DIGITS.findall(number))]
    return (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has right check digits."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def _n_digits(text: str) -> int:
    return len(_DIGITS.findall(text))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, looked for from each @, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def _matches(pattern: str, test: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    find = re.compile(pattern).finditer
    return lambda text: (m.span() for m in find(text) if test(m[0]))


class Kind(NamedTuple):
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: re.Pattern
    #: Reported whatever the score.
    sure: bool


def _kind(name: str, find, score: float, context: str, sure: bool = False) -> Kind:
    return Kind(name, find, score, re.compile(rf"\b(?:{context})\b", re.I), sure)


KINDS = (
    _kind("email", _addresses, 0.9, "e-?mail|contact|write|reply", True),
    # A run of digits that starts no address is passed over as a whole.
    _kind("ip", _matches(r"[0-9]+(?:\.[0-9]+){3}|[0-9]+", lambda m: "." in m and all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m.split("."))),
          0.6, "ip|host|server|client|address", True),
    _kind("card", _matches(r"[0-9](?:[ -]?[0-9])+", lambda m: len(m) >= 14 and 14 <= _n_digits(m) <= 19 and luhn(m)),
          0.7, "card|credit|debit|visa|pay|payment", True),
    _kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= _n_digits(m) <= 15), 0.6, "tel|phone|call|mobile|fax", True),
    _kind("account", _matches(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", mod_97), 0.6, "iban|account|bank"),
    _kind("social", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: m[:3] not in ("000", "666") and m[0] != "9"),
          0.3, "ssn|social security"),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.sure)


def find_personal_data(text: str) -> list[tuple[int, int, int, str, float]]:
    """(start, rank of the kind, end, kind, score) of what is found, by place."""
    found = []
    for rank, kind in enumerate(KINDS):
        for start, end in kind.find(text):
            near = kind.context.search(text, max(0, start - CONTEXT_CHARS), start)
            score = min(1.0, kind.score + CONTEXT_BONUS * bool(near))
            if kind.sure or score >= LEAST_SCORE:
                found.append((start, rank, end, kind.name, score))
    return sorted(found)


def personal_data_spans(text: Column | str) -> Column:
    """array<struct(start, rank, end, kind, score)> of a text column; empty for null."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())]))
    names = [field.name for field in kind.value_type]

    @arrow_udf("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    def spans(column: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(names, span, strict=True)) for span in find_personal_data(value.as_py() or "")] for value in column], kind)

    return spans(text)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest for the sure kinds, all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_data_spans("text").alias("spans"))
    return found.select("doc_id", *(count_of("spans", kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(written(of_kinds("spans", BASE_KINDS)), 256).alias("base_sha256"), written("spans").alias("spans"))
