"""Secret scans over every version of every file, with a ledger of scanned contents.

A content (*blob*) is addressed by its SHA-256, so equal versions are scanned once,
wherever and however often they occur. The ledger holds which rule versions have seen a
blob and what they found; a scan takes only the pairs of blob and rule version that it
lacks, and findings are joined back to all places of the blob. Everything is DataFrame
expressions: a rule's matches come from ``regexp_extract_all``, and the text between
them, from ``split``, gives their positions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import SPAN_LIST, bound, count_of, masked, of_kinds, running, written
from .store import read_table, stored


class Rule(NamedTuple):
    """Matches of ``pattern`` are findings if group ``part`` has ``least`` characters."""

    kind: str
    version: int
    pattern: str
    part: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


#: Greedy runs of one character class are as long as they get, so the least length of
#: access keys and hexadecimal digests can stand in the pattern.
GENERAL_RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
#: Formats that carry their own marks.
MARKED_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("host_token", 1, r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = GENERAL_RULES + MARKED_RULES


def _findings(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in ``text``, in order."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    value = (lambda match: F.regexp_extract(match, rule.pattern, rule.part)) if rule.part else (lambda match: match)

    def spans(found: Column) -> Column:
        steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
        placed = F.zip_with(found, running(steps, lambda a, b: a + b), lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.when(F.length(value(match)) >= rule.least, F.lit(rule.kind)).alias("kind")))
        return F.filter(placed, lambda span: span["kind"].isNotNull()).cast(SPAN_LIST)

    return F.when(text.rlike(rule.pattern), bound(found, spans)).otherwise(F.array().cast(SPAN_LIST))


def _current(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, spans): the findings of the given rule versions only."""
    kinds = F.array_compact(F.array(*(F.when(F.array_contains("rules", rule.name), F.lit(rule.kind)) for rule in rules)))
    return ledger.select("blob", F.filter("spans", lambda span: F.array_contains(kinds, span["kind"])).alias("spans"))


def scan_blobs(blobs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks and return the new ledger rows, stored.

    ``blobs`` has blob (its address) and text, in any number of equal rows. A ledger row
    has blob, rules (names with versions that were applied) and spans. Append the result
    to the ledger to have the next scan skip it.
    """
    names = F.array(*(F.lit(rule.name) for rule in rules))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        blobs = blobs.withColumn("rules", names)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
    blobs = blobs.where(F.size("rules") > 0)
    found = [F.when(F.array_contains("rules", rule.name), _findings(F.col("text"), rule, rank)).otherwise(F.array().cast(SPAN_LIST))
             for rank, rule in enumerate(rules)]
    return stored(blobs.select("blob", "rules", F.array_sort(F.concat(*found)).alias("spans")))


def with_secrets(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``spans``: the secrets in ``text``, by place.

    Of the ledger, only findings of the given rule versions count, so that a finding goes
    when a newer version of its rule no longer makes it. A null text counts as empty. An
    input column named spans is replaced; other columns may have any name.
    """
    address = "_" * (1 + max(map(len, documents.columns)))  # like no other column
    documents = documents.drop("spans").withColumn(address, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    scanned = scan_blobs(documents.select(F.col(address).alias("blob"), F.coalesce("text", F.lit("")).alias("text")), ledger, rules)
    if ledger is not None:
        scanned = scanned.unionByName(ledger.select("blob", "rules", "spans"))
    found = (_current(scanned, rules).where(F.size("spans") > 0).groupBy("blob")
             .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))
    # A ledger may hold a row twice.
    once = bound(F.col("spans"), lambda spans: F.filter(spans, lambda span, i: (i == 0) | (span != F.get(spans, i - 1))))
    found = found.withColumn("spans", once)
    return (documents.join(found.withColumnRenamed("blob", address), address, "left").drop(address)
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPAN_LIST))))


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; rows stay."""
    found = with_secrets(documents)
    text = F.when(F.size("spans") > 0, masked("text", "spans", mark)).otherwise(F.col("text"))
    return found.select(*(text.alias(name) if name == "text" else F.col(f"`{name}`") for name in documents.columns))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest for the general rules, all spans."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = tuple(rule.kind for rule in GENERAL_RULES)
    return found.select("doc_id", *(count_of("spans", kind).alias(f"n_{kind}") for kind in kinds),
                        F.sha2(written(of_kinds("spans", kinds)), 256).alias("base_sha256"), written("spans").alias("spans"))
