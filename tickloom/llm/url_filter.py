"""URL filtering: host and path rules, and trust spread over the links between hosts.

Hosts that rules mostly allow are trusted seeds, hosts that they mostly block are distrusted ones.
Trust flows along links (a trusted host links to good ones) and distrust against them (a host that
links to bad ones is suspect), both as personalised PageRank.  A page that no rule fits is blocked
when its host is more distrusted than trusted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.skew import attach

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\shref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """``allow`` or ``block`` a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fitting(rules: list[Rule]) -> Column:
    """The longest rule that fits columns host and path: struct of length, rule and verdict."""
    if not rules:
        return F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    table = F.create_map(*[x for host, own in by_host.items() for x in (F.lit(host), F.array(*[
        F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"),
                 F.lit(r.path).alias("path")) for r in own]))])
    parts = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    known = F.flatten(F.filter(F.transform(ends, lambda end: F.try_element_at(table, end)), lambda own: own.isNotNull()))
    fits = F.filter(known, lambda r: F.startswith(F.col("path"), r["path"]))
    return F.array_max(F.transform(fits, lambda r: F.struct(r["length"], r["rule"], r["verdict"])))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Distinct links between different hosts (source, target), from the pages' absolute links."""
    links = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), F.lit(1)))
    return (pages.select(host_of(F.col(url_col)).alias("source"), links.alias("link"))
            .select("source", host_of(F.concat(F.lit("x://"), F.regexp_extract("link", r"//(.*)$", 1))).alias("target"))
            .where("source <> target and source <> '' and target <> ''").distinct())


def spread(edges: DataFrame, seeds: DataFrame, follow: float = 0.85, least_change: float = 1e-6) -> DataFrame:
    """Personalised PageRank over ``edges`` (source, target) from ``seeds`` (host, weight).

    Returns host, score for every host that is reached, however far from the seeds.  Scores only
    grow from round to round; it ends once none grows by more than the share ``least_change`` of
    itself, so that small scores are as exact as large ones.  Every round is checkpointed.
    """
    degree = edges.groupBy("source").agg(F.count("*").alias("links"))
    shares = edges.join(degree, "source").select("source", "target", (F.lit(follow) / F.col("links")).alias("share")).checkpoint()
    start = seeds.select("host", (F.col("weight") * (1 - follow)).alias("score"), F.lit(0.0).alias("old")).checkpoint()
    scores, settled = start, shares.isEmpty()
    while not settled:
        moved = shares.join(scores, shares["source"] == scores["host"]).select(
            F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"), F.lit(0.0).alias("old"))
        before = scores.select("host", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        scores = (start.unionByName(moved).unionByName(before).groupBy("host")
                  .agg(F.sum("score").alias("score"), F.sum("old").alias("old")).checkpoint())
        settled = scores.where(F.col("score") - F.col("old") > F.col("score") * least_change).isEmpty()
    return scores.select("host", "score")


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          least_distrust: float = 0.0) -> DataFrame:
    """One row per page: the id, host, path, rule, verdict, trust and distrust.

    The longest rule that fits decides; ``rule`` is null where none fits, and then the page is
    blocked if its host's distrust exceeds its trust by more than ``least_distrust``.  A null url,
    or one without ``://``, has an empty host and path and is allowed.
    """
    split = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = split.withColumn("fit", _fitting(rules)).checkpoint()
    count = lambda verdict: F.count(F.when(F.col("fit.verdict") == verdict, 1))
    hosts = ruled.groupBy("host").agg(F.count("*").alias("pages"), count("allow").alias("good"), count("block").alias("bad")).checkpoint()
    seeds = lambda kind: hosts.where((F.col(kind) * 2 > F.col("pages")) & (F.col("host") != "")).select("host", F.lit(1.0).alias("weight"))
    edges = host_links(pages, url_col, html_col).checkpoint()
    trust = spread(edges, seeds("good")).withColumnRenamed("score", "trust")
    distrust = spread(edges.select(F.col("target").alias("source"), F.col("source").alias("target")), seeds("bad")).withColumnRenamed("score", "distrust")
    scored = (hosts.select("host", "pages").join(trust, "host", "left").join(distrust, "host", "left")
              .fillna(0.0, ["trust", "distrust"]).checkpoint())
    suspect = F.col("distrust") - F.col("trust") > least_distrust
    return attach(ruled, scored, "host", "pages").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
