"""URL filtering by host rules, and by association rules where none fits.

A host rule names a host, which covers its subdomains, and the start of a path;
the longest one that fits a url decides.  Spark's FP-growth then learns from
the urls that host rules decided which combinations of url tokens go with
``allow`` or ``block``.  Rules of enough support and confidence are kept in an
inverted index under their rarest token, and the most confident one whose
tokens a url has gives its verdict.  A url without such a rule gets the verdict
that is more common among the learned urls.

Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
case.  Path: from there up to ``?``, ``#`` or the end.  Null urls and urls
without ``://`` have neither.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and start of the path, joined, with the verdict of the urls that fit.
Rules = dict[str, str]


def host(url: Column | str) -> Column:
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, UPPER, LOWER), F.lit(""))


def path(url: Column | str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Rules, host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits a url's host and path, or null.  Of two that
    are as long, the first in the order of the alphabet."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        own, _, start = rule.partition("/")
        fits = ((F.col(host) == own) | F.col(host).endswith(f".{own}")) & F.col(path).startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens(host: str = "host", path: str = "path") -> Column:
    """Distinct tokens of a url: the labels of its host, the words in them, and
    the words of its path; numbers count as one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(host, r"[.-]"), lambda x: F.concat(F.lit("word:"), x))
    steps = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "[/._-]+"),
                        lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, words, steps), lambda x: ~x.endswith(":")))


@dataclass
class TokenRules:
    """Association rules under one token each: (all tokens, verdict, confidence)."""

    usual: str = ALLOW
    index: dict[str, list[tuple[frozenset, str, float]]] = field(default_factory=dict)

    def verdict(self, own: list[str]) -> tuple[str, float]:
        """The most confident fitting rule's; of equal ones, the most specific's."""
        have = set(own)
        fits = [(sure, len(need), verdict) for token in own for need, verdict, sure in self.index.get(token, ())
                if need <= have]
        sure, _, verdict = max(fits, default=(0.0, 0, self.usual))
        return verdict, sure


def telling_tokens(sets: DataFrame, least: float) -> list[str]:
    """Tokens in at least ``least`` of the sets, those first whose share of a
    verdict differs most from that of all sets.  A set has few tokens, so only few
    can be this frequent."""
    counts = (sets.select(F.explode("own").alias("token"), "verdict").groupBy("token")
                  .agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == ALLOW).alias("allowed"))
                  .where(F.col("n") >= least).collect())
    total = sets.agg(F.avg((F.col("verdict") == ALLOW).cast("int"))).first()[0]
    return [r["token"] for r in sorted(counts, key=lambda r: (-abs(r["allowed"] / r["n"] - total), -r["n"], r["token"]))]


def mine(judged: DataFrame, support: float = 0.01, confidence: float = 0.8, sample: int = 50_000,
         most_tokens: int = 12, least_urls: int = 5) -> TokenRules:
    """Learn from columns ``host``, ``path`` and ``verdict``.

    Mines about ``sample`` distinct sets of tokens, so repeated urls count once.  A
    rule needs the share ``support`` of them and at least ``least_urls``.  Of a url's
    tokens, the ``most_tokens`` that tell most about the verdict take part, wherever
    they stand, so a url of many parts can't multiply the rules.
    """
    sets = judged.select(tokens().alias("own"), "verdict").distinct()
    counts = {r[0]: r[1] for r in sets.groupBy("verdict").count().collect()}
    if not counts:
        return TokenRules()
    usual = max(sorted(counts), key=counts.get)
    share = min(1.0, sample / sum(counts.values()))
    place = F.pmod(F.xxhash64("own"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sets = sets.where(place < share).persist()
    n = max(1, sets.count())
    support = min(1.0, max(support, least_urls / n))
    telling = telling_tokens(sets, support * n)
    if not telling:
        return TokenRules(usual)
    own = F.slice(F.array_intersect(F.lit(telling), F.col("own")), 1, most_tokens)
    baskets = sets.select(F.concat(own, F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    fitted = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = (fitted.associationRules.where(F.get("consequent", F.lit(0)).startswith("verdict:"))
                   .select("antecedent", F.get("consequent", F.lit(0)), "confidence").collect())
    sets.unpersist()
    # A rule is needless if one with fewer of its tokens is as sure.
    rules: list[tuple[frozenset, str, float]] = []
    by_token = defaultdict(list)
    for need, verdict, sure in sorted(((frozenset(r[0]), r[1][8:], r[2]) for r in found),
                                      key=lambda r: (len(r[0]), -r[2], sorted(r[0]))):
        if not any(small <= need and other == verdict and known >= sure
                   for token in need for small, other, known in by_token[token]):
            rules.append((need, verdict, sure))
            for token in need:
                by_token[token].append(rules[-1])
    common = Counter(token for need, _, _ in rules for token in need)
    index = defaultdict(list)
    for rule in rules:
        index[min(rule[0], key=lambda t: (common[t], t))].append(rule)
    return TokenRules(usual, dict(index))


def verdict_of(spark: SparkSession, learned: TokenRules, own: Column) -> Column:
    """A struct of the learned verdict for a set of tokens and its confidence."""
    shared = spark.sparkContext.broadcast(learned)

    @F.arrow_udf("struct<verdict string, confidence double>")
    def judge(sets: pa.Array) -> pa.Array:
        found = [shared.value.verdict(s or []) for s in sets.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          ["verdict", "confidence"])

    return judge(own)


def judged(pages: DataFrame, rules: Rules, key: str = "page_id", url: str = "url", **limits) -> DataFrame:
    """``key``, ``host``, ``path``, the host ``rule`` or null, ``verdict`` and the
    ``confidence`` behind it (1 for a host rule) for every row.

    Other columns are left out, so their names can't clash.  Repeated rows give
    repeated results, an empty table an empty one.
    """
    split = pages.select(key, host(url).alias("host"), path(url).alias("path"))
    split = split.withColumn("rule", fitting_rule(rules))
    given = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        given = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(given)
    learned = mine(split.where(F.col("rule").isNotNull()).withColumn("verdict", given), **limits)
    out = split.withColumn("_learned", verdict_of(pages.sparkSession, learned, tokens()))
    return out.select(key, "host", "path", "rule",
                      F.coalesce(given, F.col("_learned.verdict")).alias("verdict"),
                      F.when(F.col("rule").isNotNull(), 1.0).otherwise(F.col("_learned.confidence"))
                       .alias("confidence"))
