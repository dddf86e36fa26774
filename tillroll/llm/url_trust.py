"""Judge page addresses by rules and by the links between their hosts.

Rules decide the pages they fit.  For the others, trust spreads along links
from hosts whose pages the rules mostly allow (personalised PageRank), and
distrust spreads against links from hosts whose pages they mostly block: who
links to bad hosts is suspect.  A host with more distrust than trust is blocked.
Only DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

DAMPING = 0.85
# Spreading takes a round for each link between a host and the seeds; more is an error.
ROUNDS = 1000
# Part of its rank by which any host may still move when spreading stops.
TOLERANCE = 1e-4

# Parts that the pages of a host are dealt into when they meet its rank.
SALTS = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty if it is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _decision(rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    longest = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + rule.host) & F.col("path").startswith(rule.path)
        longest = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(longest)
    return longest


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target``, ``links``."""
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    return pages.select("host", target.alias("url")) \
        .select(F.col("host").alias("source"), url_host(F.concat(F.lit("http:"), F.regexp_replace("url", "(?i)^https?:", ""))).alias("target")) \
        .where("source != '' and target != '' and source != target") \
        .groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of both kinds: (kind, host, rank).

    ``seeds`` (kind, host, weight) restart the walk; ``links`` (kind, source,
    target, links) carry it on in proportion to their number, until no host is
    newly reached and no rank moves.
    """
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = materialize(seeds.join(total, "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank")))
    out = links.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    shares = materialize(links.join(out, ["kind", "source"])
                         .select("kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("out")).alias("share")))
    ranks = start
    for _ in range(ROUNDS):
        moved = ranks.join(shares, ["kind", "host"]) \
            .select("kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"), F.lit(0.0).alias("old"))
        restart = start.select("kind", "host", ((1 - DAMPING) * F.col("rank")).alias("rank"), F.lit(0.0).alias("old"))
        before = ranks.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("old"))
        new = materialize(moved.unionAll(restart).unionAll(before).groupBy("kind", "host")
                          .agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")))
        ranks = new.select("kind", "host", "rank")
        if new.where(F.abs(F.col("rank") - F.col("old")) > TOLERANCE * F.col("rank")).isEmpty():
            return ranks
    raise RuntimeError(f"ranks still move after {ROUNDS} rounds")


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  ``rule`` is the longest rule that fits, host and path together, or
    null; then the host's trust and distrust decide.  A host that neither
    reaches is allowed, as is a page without a host.
    """
    known = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")) \
        .withColumn("decision", _decision(rules))
    # A host is a seed if one verdict holds for more than half of its pages.
    hosts = known.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), *[F.count_if(F.col("decision.verdict") == v).alias(v) for v in ("allow", "block")])
    seeds = hosts.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("allow").alias("weight")),
        F.struct(F.lit("distrust").alias("kind"), F.col("block").alias("weight")))).alias("seed"), "pages") \
        .where("2 * seed.weight > pages").select("seed.kind", "host", "seed.weight")
    links = materialize(host_links(pages.select(url_host(F.col("url")).alias("host"), "html")))
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    ranks = spread(both, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(-F.col("rank"))).alias("trust"))
    # Only distrusted hosts change a verdict; their pages meet them in several parts, as a host can have very many.
    blocked = ranks.where("trust < 0").select("host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit("block").alias("by_links"))
    return known.withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int")).join(blocked, ["host", "salt"], "left").select(
        "page_id", "host", "path", F.col("decision.rule").alias("rule"),
        F.coalesce("decision.verdict", "by_links", F.lit("allow")).alias("verdict"))
