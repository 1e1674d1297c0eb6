"""URL filter: explicit rules first, then trust and distrust spread over the links between hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rectune.llm.common import ascii_lower
from rectune.session import materialize
from rectune.sources.tables import read_table

#: (verdict, host and path prefix); a rule covers its host and all subdomains.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""

#: A host that is or ends in a registrable domain: one label before a public suffix of one label (``com``) or two (``co.uk``).
#: Numeric addresses have none.
DOMAIN = r"(?:^|\.)([^.:@\[\]]+\.(?:(?:ac|co|com|edu|go|gob|gov|ne|net|or|org)\.[a-z]{2}|[^.:@\[\]]*[^.:@\[\]0-9][^.:@\[\]]*))(?::[0-9]*)?$"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """The part from the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that covers the URL, or null."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def domain_links(hosts: DataFrame) -> DataFrame:
    """Links both ways (``src``, ``dst``) between each ``host`` and its parent domain, up to the registrable domain.

    Parent domains need no pages of their own, so hosts of one domain are always connected.
    """
    labels = F.split("host", r"\.")
    above = F.size(labels) - F.size(F.split(F.regexp_extract("host", DOMAIN, 1), r"\."))
    suffix = lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    up = hosts.where(F.col("host").rlike(DOMAIN) & (above > 0)).select(
        F.explode(F.transform(F.sequence(F.lit(0), above - 1), lambda i: F.struct(suffix(i).alias("src"), suffix(i + 1).alias("dst")))).alias("e")).select("e.*").distinct()
    return up.unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts (``src``, ``dst``): absolute links in the pages, and those of ``domain_links``.

    ``pages`` has ``host`` and ``html``.
    """
    linked = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("dst"))
    linked = materialize(linked.select("src", ascii_lower(F.col("dst")).alias("dst")).where("src != dst and src != ''").distinct())
    hosts = pages.select("host").unionByName(linked.select(F.col("dst").alias("host"))).distinct()
    return linked.unionByName(domain_links(hosts)).distinct()


def _packed(df: DataFrame, rows: int = 500_000) -> tuple[DataFrame, bool]:
    """A written table in partitions of about so many rows, and whether it has just one: each round shuffles a piece of each partition."""
    n = df.count() // rows + 1
    return df.coalesce(n), n == 1


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-4, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust`` (0 to 1). Returns the three columns for all hosts
    that either score reaches. Both walks run as one: ``kind`` tells them apart in the edge table. They go on
    until four rounds change the scores by less than ``tolerance`` of what the seeds hold, summed over all hosts.
    """
    edges = links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to")))
    out = edges.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    edges, few = _packed(materialize(edges.join(out, ["kind", "host"])))
    start = materialize(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
                        .where("score > 0"))
    start, few_seeds = _packed(start)
    # A graph of few edges has few scores too, which then go to the edges instead of both being shuffled.
    sent = F.broadcast if few and few_seeds else lambda scores: scores
    seed = start.withColumn("score", F.col("score") * (1 - damping))
    total = start.agg(F.sum("score")).first()[0] or 0.0
    score, change = start, total
    while change > tolerance * total:
        before = score.select("kind", "host", (-F.col("score")).alias("score"))
        for _ in range(4):
            passed = edges.join(sent(score), ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("score") / F.col("degree")).alias("score"))
            score = seed.select("kind", "host", "score").unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = _packed(materialize(score))[0]
        moved = score.unionByName(before).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("by"))
        change = moved.agg(F.sum("by")).first()[0]
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return score.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """A verdict for every page: its longest matching rule's, else that of its host.

    Hosts start with the share of their pages that rules allow or block. After both have spread over
    the links, a host is blocked if distrust makes up more than ``threshold`` of its two scores. A host
    that no score reaches is allowed, as is a page without a host (null URL, or none with ``://``).
    """
    url = F.col("url")
    judged = pages.select("page_id", "html", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda v: F.avg(F.coalesce((F.col("match.verdict") == v).cast("double"), F.lit(0.0)))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread_trust(host_links(judged), seeds)
    blocked = materialize(scores.where(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")))
                          .select("host", F.lit(True).alias("distrusted")))
    return judged.select("page_id", "host", "path", "match").join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("distrusted"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and, where none fits, by the trust its host gathers."""
    return judge_pages(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
