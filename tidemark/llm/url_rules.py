"""URL filters: pattern rules found by their rarest literal word.

Running every rule's regular expression on every URL grows with rules times URLs.  Instead,
each rule is filed under the one of its literal words that the fewest URLs contain; the
words of a URL fetch the few rules that could fit, and only their expressions run.  Each
distinct URL is judged once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[a-z0-9]+"
#: Words that mark a host or path as not worth crawling, where they stand alone.
UNWANTED_WORDS = "casino gambling jackpot malware phishing pills porn spam torrent viagra warez xxx"


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def prefix_rule(rule: str, verdict: str) -> tuple[str | None, str, int, str, list[str]]:
    """A rule ``host/path`` for the host with all its subdomains and all paths that start so.

    Its last word counts as a literal only if a delimiter ends it.  Longer rules win.
    """
    literals = re.findall(f"{WORD}(?=[^a-z0-9])", rule.lower())
    return rule, verdict, 1000 + len(rule), rf"^(?s:[^/]*\.)?{re.escape(rule)}", literals


def word_rule(word: str) -> tuple[str | None, str, int, str, list[str]]:
    """A nameless rule that blocks URLs with a word standing alone; any prefix rule beats it."""
    return None, "block", len(word), rf"(?i)(?<![a-z0-9]){word}(?![a-z0-9])", [word]


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    """Rules as a table: ``rule`` (its name or null), ``verdict, rank`` (the highest wins), ``pattern, literals``."""
    rows = [
        F.struct(
            F.lit(rule).cast("string").alias("rule"), F.lit(verdict).alias("verdict"), F.lit(rank).alias("rank"),
            F.lit(pattern).alias("pattern"), F.array(*map(F.lit, literals)).alias("literals"),
        )
        for rule, verdict, rank, pattern, literals in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judged_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Each distinct URL that a rule fits, with the ``rule`` and ``verdict`` of the highest rank.

    Patterns see host and path.  Equal ranks are settled by verdict and name.  A rule needs at
    least one literal word; null URLs fit no rule.
    """
    target = F.concat(host_of(url), path_of(url))
    urls = pages.where(F.col(url).isNotNull()).select(F.col(url).alias("url"), target.alias("target")).distinct()
    words = F.array_distinct(F.regexp_extract_all(F.translate("target", UPPER, LOWER), F.lit(WORD), F.lit(0)))
    words_of_urls = urls.select("url", "target", F.explode(words).alias("word"))
    literals = rules.select("pattern", F.explode("literals").alias("word"))
    seen = words_of_urls.join(literals.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = literals.join(seen, "word", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word"))["word"].alias("word"))
    index = rules.drop("literals").join(rarest, "pattern")
    fitting = words_of_urls.join(index, "word").where(F.expr("target RLIKE pattern"))
    best = F.max(F.struct("rank", "verdict", "rule"))
    return fitting.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judged_pages(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Every page with ``rule`` and ``verdict`` in a struct column ``judged``; pages that no rule fits are allowed."""
    best = judged_urls(pages, rules, url).select(F.col("url").alias("judged_url"), F.struct("rule", "verdict").alias("judged"))
    default = F.struct(F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    page = pages.select(F.struct(*(F.col(f"`{name}`") for name in pages.columns)).alias("page"))
    joined = page.join(best, F.col("page").getField(url) == F.col("judged_url"), "left")
    return joined.select("page", F.coalesce("judged", default).alias("judged"))
