"""Allowing and blocking web pages by rules, and other hosts by whom they link to."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.tables import read, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\shref\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where a page's path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """Host with port, if any, in lower case; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def link_host(link: Column) -> Column:
    """Like ``url_host``, also of links that begin with ``//`` and take the scheme of their page."""
    return F.translate(F.regexp_extract(link, r"^[^/]*//([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """Structure ``rule``, ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def spread(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank of both kinds at once: ``host``, ``trust``, ``distrust``.

    ``links`` has ``source``, ``target`` and ``n``; ``seeds`` has ``host``,
    ``trust`` and ``distrust``. Trust follows links; distrust goes against
    them, from a bad host to those that link to it. What reaches a host without
    further links is not passed on. Turns are repeated until one reaches no new
    host and changes all scores by ``tolerance`` times the smallest seed at most.
    """

    def arcs(kind: str, start: str, end: str) -> DataFrame:
        total = links.groupBy(start).agg(F.sum("n").alias("total"))
        return links.join(total, start).select(
            F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("to"), (F.col("n") / F.col("total")).alias("share")
        )

    def seeded(kind: str) -> DataFrame:
        return seeds.select(F.lit(kind).alias("kind"), "host", F.col(kind).alias("score"))

    ways = stored(arcs("trust", "source", "target").union(arcs("distrust", "target", "source")), "host-arcs")
    start = stored(seeded("trust").union(seeded("distrust")).where("score > 0"), "host-seeds")
    ranks, least = start, start.agg(F.min("score")).first()[0]
    moving = least is not None and bool(ways.take(1))
    none = F.lit(None).cast("double").alias("before")
    while moving:
        moved = ranks.join(ways, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"), none
        )
        kept = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"), none)
        last = ranks.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        sums = kept.union(moved).union(last).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.max("before").alias("before"))
        ranks = stored(sums, "host-ranks")
        change = F.sum(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))
        new, changed = ranks.agg(F.count_if(F.col("before").isNull()), change).first()
        moving = new > 0 or changed > tolerance * least
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*sums)


def judge_pages(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    damping: float = 0.85,
    tolerance: float = 0.001,
    block_ratio: float = 2.0,
) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``
    and ``distrust``. The longest fitting rule decides. Other pages go by
    their host: hosts with pages under allowing rules are seeds of trust,
    those with pages under blocking rules seeds of distrust, each by its share
    of all such pages, and both spread over the links between hosts. A host is
    blocked if its distrust is more than ``block_ratio`` times its trust; one
    that nothing is known about is allowed. A null or odd url has an empty
    host and path; a null ``html`` has no links.
    """
    address = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = fitting_rule(rules, F.col("host"), F.col("path"))
    judged = stored(address.withColumn("found", found).select("page_id", "host", "path", "found.*"), "judged-pages")

    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))
    links = (
        pages.select(url_host(F.col("url")).alias("source"), F.explode(targets).alias("link"))
        .select("source", link_host(F.col("link")).alias("target"))
        .where("source <> '' and target <> '' and source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )
    total = judged.select(F.count("verdict")).scalar()
    seeds = judged.where("verdict is not null and host <> ''").groupBy("host").agg(
        (F.count_if(F.col("verdict") == "allow") / total).alias("trust"),
        (F.count_if(F.col("verdict") == "block") / total).alias("distrust"),
    )
    ranks = stored(spread(stored(links, "host-links"), stored(seeds, "rule-seeds"), damping, tolerance), "host-trust")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust > block_ratio * trust, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page."""
    return judge_pages(read(spark, folder, "pages"))
