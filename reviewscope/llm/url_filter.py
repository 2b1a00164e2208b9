"""Allow or block URLs: by rules where one fits, else by what their spelling is like.

Rules name a host, with its subdomains, and the beginning of a path. URLs that a rule
decides are the labelled examples from which gradient-boosted trees learn to judge the
rest, on lexical features: lengths, depth, digit ratio, entropy, numbers of parameters
and hyphens, and how often examples with the same host suffix or first directory are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import read_table, stored

ALLOW, BLOCK = "allow", "block"
#: URLs that the trees learn from, at most (in expectation), chosen by their hash.
MOST_EXAMPLES = 20_000
#: Weight of the overall share of blocked examples in that of one suffix.
PRIOR_EXAMPLES = 5.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def url_host(url: Column | str) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` (an attribute) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, getattr(rule, value)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.try_divide(size - F.length(F.replace(text, c, F.lit(""))), size))
    return F.coalesce(F.aggregate(counts, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)), F.lit(0.0))


def _with_features(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    return urls.withColumns({
        "url_length": size.cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "labels": F.regexp_count("host", F.lit(r"[^.]+")).cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), size), F.lit(0.0)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^&#]")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "top_domain": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "directory": F.regexp_extract("path", "^/([^/]*)", 1),
    })


_NUMBERS = ("url_length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens")
_SUFFIXES = ("top_domain", "domain", "directory")


def _with_suffix_shares(urls: DataFrame, examples: DataFrame, overall: float) -> DataFrame:
    """The share of blocked examples for each suffix of ``urls``."""
    for suffix in _SUFFIXES:
        # At most one row for each example, of which there are about MOST_EXAMPLES.
        shares = examples.groupBy(suffix).agg(
            ((F.sum("label") + overall * PRIOR_EXAMPLES) / (F.count("*") + PRIOR_EXAMPLES)).alias(f"{suffix}_share"))
        urls = urls.join(F.broadcast(shares), suffix, "left").fillna(overall, [f"{suffix}_share"])
    return urls


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """``urls`` (with a column url) with host, path, rule and verdict.

    A null url or one without ``://`` has an empty host and path, fits no rule and is judged
    by the trees like others. If the rules decide no URL, the rest are allowed; if they
    decide all alike, the rest follow. Columns of the same names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    host, path = F.col("host"), F.col("path")
    urls = (urls.drop(*added).withColumns({"host": url_host("url"), "path": url_path("url")})
            .withColumns({"rule": fitting_rule(host, path, rules, "name"), "verdict": fitting_rule(host, path, rules, "verdict")}))
    labelled = urls.where("verdict is not null").select("url", "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label"))
    count, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if blocked in (0, count):
        return urls.withColumn("verdict", F.coalesce("verdict", F.lit(BLOCK if blocked else ALLOW)))

    draw = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) / (1 << 30)
    examples = stored(_with_features(labelled.where(draw < most_examples / count)))
    overall = examples.agg(F.avg("label")).first()[0]
    if overall in (None, 0, 1):
        return urls.withColumn("verdict", F.coalesce("verdict", F.lit(BLOCK if 2 * blocked > count else ALLOW)))
    columns = [*_NUMBERS, *(f"{suffix}_share" for suffix in _SUFFIXES)]
    features = VectorAssembler(inputCols=columns, outputCol="features")
    trees = GBTClassifier(maxDepth=4, maxIter=15, seed=0, checkpointInterval=-1).fit(
        features.transform(_with_suffix_shares(examples, examples, overall)).select("features", "label"))

    wanted = [F.col(f"own.`{name}`").alias(name) for name in urls.columns if name != "verdict"]
    # The input's columns travel in one, clear of the features' names.
    packed = urls.select(F.struct(*(F.col(f"`{name}`") for name in urls.columns)).alias("own"), "url", "host", "path")
    judged = trees.transform(features.transform(_with_suffix_shares(_with_features(packed), examples, overall)))
    return judged.select(*wanted, F.coalesce("own.verdict", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
