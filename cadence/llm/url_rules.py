"""Verdicts on URLs from many pattern rules, of which each URL runs only a few."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_COLUMNS = "rule_id int, name string, pattern string, tokens array<string>, verdict string, rank int"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, and tokens that each URL it fits must have.

    Of the rules that fit a URL the highest ``rank`` decides, then the first given.
    """

    name: str | None
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int = 0


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths under a prefix, such as ``org/news/``.

    A longer rule wins. Only parts that end inside the rule are sure to be whole
    tokens of a URL, so the last part of a prefix without a final ``/`` is not one.
    """
    host, slash, path = site.partition("/")
    closed = f"{host}/{path.rpartition('/')[0]}" if "/" in path else host
    pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    return UrlRule(site, pattern, tuple(t for t in re.split(r"[^a-z0-9]+", closed) if t), verdict, len(site))


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for hosts that have a word between dots or hyphens."""
    return UrlRule(None, rf"^([^/]*[.-])?{re.escape(word)}([.-]|/|$)", (word,), verdict)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages`` (page_id, url).

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; the path from there to ``?``, ``#`` or the end. Both are empty for
    a null URL and one without ``://``. Each rule is filed under whichever of its
    tokens is rarest among the URLs. A URL's tokens fetch the rules filed under
    them, and only those run their expression. Rules without tokens run on all.
    Repeated rows are judged alike; ``rule`` is the deciding rule's name.
    """
    spark = pages.sparkSession
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    split = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    places = split.select("host", "path").distinct()
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", F.lit(" "), "path")), "[^a-z0-9]+"))
    anywhere = any(not r.tokens for r in rules)
    worded = places.withColumn("token", F.explode(F.array_union(tokens, F.array(F.lit(""))) if anywhere else tokens))

    table = spark.createDataFrame(
        [(i, r.name, r.pattern, list(r.tokens) or [""], r.verdict, r.rank) for i, r in enumerate(rules)], RULE_COLUMNS
    )
    own = table.select("rule_id", F.explode("tokens").alias("token"))
    counts = worded.join(own.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    filed = (
        own.join(counts, "token", "left")
        .groupBy("rule_id")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
        .join(table.drop("tokens"), "rule_id")
    )
    best = (
        worded.join(filed, "token")
        .where(F.expr("rlike(concat(host, path), pattern)"))
        .groupBy("host", "path")
        .agg(F.max(F.struct("rank", (-F.col("rule_id")).alias("order"), "name", "verdict")).alias("best"))
    )
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
