"""Judging page URLs by explicit rules and by trust that flows along links.

A rule allows or blocks the URLs of a host, its subdomains and a path prefix.  For
URLs that no rule fits, the host decides: trust starts at the hosts of allowed
pages and follows links forward, distrust starts at the hosts of blocked pages and
follows links backward (who links to a blocked site is suspect), both as
personalised PageRank.  A host whose share of distrust exceeds a threshold is
blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import Scratch, materialize

STEPS = 5  # between two looks at how far the scores have settled
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def lower_ascii(c: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null URL or one without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(F.when(F.startswith(path, F.lit("/")), path), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name (host and path prefix) and verdict of the longest rule that fits; nulls when none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        name, verdict = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """One row (``host``, ``to``, ``links``) for every pair of different hosts with links in the pages' HTML."""
    target = F.explode(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lower_ascii))
    links = pages.select("host", target.alias("to")).where("host != '' and host != to")
    return links.groupBy("host", "to").agg(F.count(F.lit(1)).alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of two kinds at once: ``trust`` along the links, ``distrust`` against them.

    ``seeds`` has a row per (``kind``, ``host``) with its share ``score`` of the restarts.  Returns rows of the same
    form for every host that any walk reaches: steps go on until they reach no new host and move less than
    ``tolerance`` of all scores.
    """
    both = links.select(F.lit("trust").alias("kind"), "host", "to", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "links")
    )
    sums = both.groupBy("kind", "host").agg(F.sum("links").alias("_all"))
    flows = materialize(both.join(sums, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("_all")).alias("part")))
    restart = seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    scratch = Scratch(seeds.sparkSession)
    scores = scratch.materialize(seeds.select("kind", "host", "score"))
    while True:
        with scratch:  # the scores of one round are deleted once they have been compared with the next ones
            scratch, before = Scratch(seeds.sparkSession), scores
            for _ in range(STEPS):
                moved = scores.join(flows, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") * F.col("part")).alias("score"))
                scores = restart.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
            scores = scratch.materialize(scores)
            both = scores.withColumn("new", F.lit(1)).unionByName(before.select("kind", "host", (-F.col("score")).alias("score"), F.lit(-1).alias("new")))
            moves = both.groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("moved"), F.sum("new").alias("new"))
            moved, new = moves.agg(F.coalesce(F.sum("moved"), F.lit(0.0)), F.coalesce(F.max("new"), F.lit(0))).head()
        if moved < tolerance and new < 1:
            return scores


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block); such columns are replaced.

    The longest fitting rule decides.  Otherwise a host is blocked when its distrust is more than ``threshold`` of
    its trust and distrust together; a host that neither reaches is allowed, as is a URL without a host.  Repeated
    pages share a verdict and each counts as a page of its host.
    """
    host, path = split_url(F.col("url"))
    placed = pages.withColumn("host", host).withColumn("path", path)
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = placed.withColumn("rule", name).withColumn("_ruled", verdict)

    counts = materialize(
        ruled.where("_ruled is not null")
        .groupBy(F.when(F.col("_ruled") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    totals = counts.groupBy("kind").agg(F.sum("pages").alias("_all"))
    seeds = counts.join(totals, "kind").select("kind", "host", (F.col("pages") / F.col("_all")).alias("score"))
    scores = propagate(host_links(placed.select("host", "html")), seeds)

    distrust = F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0))
    blocked = scores.groupBy(F.col("host").alias("_host")).agg((distrust > threshold * F.sum("score")).alias("_blocked")).where("_blocked")
    return (
        ruled.join(blocked, F.col("host") == F.col("_host"), "left")
        .withColumn("verdict", F.coalesce("_ruled", F.when(F.col("_blocked"), "block"), F.lit("allow")))
        .drop("_ruled", "_host", "_blocked")
    )
