"""Judge URLs by rules and, where no rule fits, by trust and distrust between hosts.

Pages that an allow rule covers make their host a trusted seed, pages that a
block rule covers make it a blocked one, each by their share of its pages, so the
size of a host does not matter to others.  Both spread by personalised PageRank: a
host shares out part of its trust over the hosts it leads to, and part of its distrust
over those that lead to it.  What a host receives is then taken per link, so one bad
link among many does not condemn it.  Edges are hyperlinks to other hosts and the tie
between a host and its registered domain.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodrank.llm.storage import stored

#: Share of a host's standing that comes from its neighbours; the rest is its own.
PASSED_ON = 0.7
ROUNDS = 12
#: A host is blocked if its distrust less its trust exceeds this share of what a
#: host with all pages under a block rule has by itself.
THRESHOLD = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)href\s*=\s*[\"']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"


def url_host(url: str | Column) -> Column:
    """Lower-cased host between the first ``://`` and the path; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path prefix) that fits, or null.

    A rule's host fits itself and all its subdomains.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct ``src``, ``dst`` between hosts; ``pages`` has host and html."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.select(F.col("host").alias("src"), F.explode(targets).alias("dst")).select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
    domain = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    ties = pages.select("host", domain.alias("domain")).distinct()
    both = links.union(ties.select("host", "domain")).union(ties.select("domain", "host"))
    return both.filter("src <> dst and src <> '' and dst <> ''").distinct()


def spread(spark: SparkSession, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust``: the PageRank of each host, personalised by ``seeds`` of the same columns."""
    out = edges.groupBy("src").agg((1 / F.count(F.lit(1))).alias("share"))
    into = edges.groupBy("dst").agg((1 / F.count(F.lit(1))).alias("share"))
    none = F.lit(0.0)
    forward = edges.join(out, "src").select(F.col("src").alias("host"), F.col("dst").alias("to"), F.col("share").alias("good"), none.alias("bad"))
    reverse = edges.join(into, "dst").select(F.col("dst").alias("host"), F.col("src").alias("to"), none.alias("good"), F.col("share").alias("bad"))
    arcs = stored(spark, forward.union(reverse), "hosts")
    own = seeds.select("host", (F.col("trust") * (1 - PASSED_ON)).alias("trust"), (F.col("distrust") * (1 - PASSED_ON)).alias("distrust"))
    now = own
    for k in range(1, ROUNDS + 1):
        passed = now.join(arcs, "host").select(F.col("to").alias("host"), (F.col("trust") * F.col("good") * PASSED_ON).alias("trust"), (F.col("distrust") * F.col("bad") * PASSED_ON).alias("distrust"))
        now = own.union(passed).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if k % 4 == 0:
            now = stored(spark, now, "hosts")
    return now


def suspects(standing: DataFrame, seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Hosts whose distrust outweighs their trust, what they received from others being taken per link."""
    links = edges.select(F.col("src").alias("host"), F.lit(1).alias("out"), F.lit(0).alias("into"))
    links = links.union(edges.select("dst", F.lit(0), F.lit(1))).groupBy("host").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    own = seeds.select("host", (F.col("trust") * (1 - PASSED_ON)).alias("own_trust"), (F.col("distrust") * (1 - PASSED_ON)).alias("own_distrust"))
    rows = standing.join(own, "host", "left").join(links, "host", "left").fillna(0, ["own_trust", "own_distrust", "out", "into"])

    def weighed(what: str, count: str) -> Column:
        return F.col(f"own_{what}") + (F.col(what) - F.col(f"own_{what}")) / F.greatest(F.col(count), F.lit(1))

    return rows.filter(weighed("distrust", "out") - weighed("trust", "into") > THRESHOLD * (1 - PASSED_ON)).select("host")


def judge(spark: SparkSession, pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every page.

    ``pages`` has page_id, url and html; ``rules`` maps ``host/path`` to a verdict.
    A null url or html is an empty one; a page without a host and without a rule is
    allowed, for nothing speaks against it.  Repeated pages are judged each and count
    each in their host's share; an empty table gives no rows.
    """
    named = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "html")
    ruled = named.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("rule").isin([r for r, v in rules.items() if v == "block"]), F.lit(False))
    ruled = ruled.withColumn("blocked", blocked)
    slim = stored(spark, ruled.drop("html"), "hosts")
    seeds = slim.filter("host <> ''").groupBy("host").agg(
        F.avg((F.col("rule").isNotNull() & ~F.col("blocked")).cast("double")).alias("trust"),
        F.avg(F.col("blocked").cast("double")).alias("distrust"),
    )
    seeds = stored(spark, seeds, "hosts")
    edges = stored(spark, host_edges(named), "hosts")
    bad = suspects(spread(spark, edges, seeds), seeds, edges)
    judged = slim.join(bad.withColumn("bad", F.lit(True)), "host", "left")
    verdict = F.when(F.col("blocked") | (F.col("rule").isNull() & F.coalesce("bad", F.lit(False))), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
