"""Allow or block pages by URL rules and, where no rule fits, by their host's links.

Rules name a domain and the start of a path. Hosts whose pages mostly fall under
allow rules are trusted seeds, those mostly blocked are distrusted ones; hosts without
stored pages are judged by the addresses that links to them name. Personalised
PageRank carries trust along the links between hosts. A host's distrust is the part of
the PageRank started from it that lies on blocked hosts; it depends on where the host
links to, not on how many others link there. Everything is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.tables import corpus_table, stored

#: Verdict and rule; a rule is a domain and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

DAMPING = 0.85
TOLERANCE = 1e-4
#: A host is blocked if its distrust is above this and above its trust; a seed alone has 1 - DAMPING.
LEAST_DISTRUST = 0.05

_LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+[^?#"'\s>]*)"""


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for null and for what has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct (verdict, rule) of the longest rule that fits the host or a domain above
    it and the start of the path; null if none does."""
    chain = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        chain = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chain)
    return chain


def verdict_counts() -> list[Column]:
    """How many rows there are, and how many of them `ruled` allows and blocks."""
    counts = [F.count_if(F.col("ruled.verdict") == verdict).alias(name) for verdict, name in (("allow", "allowed"), ("block", "blocked"))]
    return [F.count(F.lit(1)).alias("n"), *counts]


def host_links(pages: DataFrame, host: Column, html: Column, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Links between different hosts, with how many addresses they name and how many of
    these the rules allow and block: (source, target, n, allowed, blocked)."""
    links = pages.select(host.alias("source"), F.explode(F.regexp_extract_all(html, F.lit(_LINK), 1)).alias("to"))
    target = F.substring_index("to", "/", 1)
    # A link to a bare host leads to its path "/".
    links = links.select("source", lower_ascii(target).alias("target"), F.concat(F.lit("/"), F.expr("substring(to, instr(concat(to, '/'), '/') + 1)")).alias("path"))
    links = links.where((F.col("source") != "") & (F.col("source") != F.col("target"))).distinct()
    ruled = links.withColumn("ruled", rule_for(F.col("target"), F.col("path"), rules))
    return ruled.groupBy("source", "target").agg(*verdict_counts())


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of hosts: (kind, host, score). `seeds`: (kind, host) with kind
    trust or distrust. A host splits its trust among the hosts it links to, and its
    distrust is the damped mean of theirs."""
    degree = links.groupBy("source").agg(F.count(F.lit(1)).alias("degree"))
    counted = links.join(degree, "source")
    ways = F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to")),
    )
    edges = stored(counted.select(F.inline(ways), "degree"), "host-links")
    base = seeds.withColumn("score", F.lit(1 - DAMPING))
    scores = stored(base, "host-scores")
    moved = 1.0
    while moved >= TOLERANCE:  # each step moves scores by at most DAMPING times the last
        passed = scores.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("score") / F.col("degree")).alias("score"))
        after = stored(base.unionAll(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
        before = scores.select("kind", "host", F.col("score").alias("before"))
        moved = after.join(before, ["kind", "host"], "left").agg(F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0] or 0.0
        scores = after
    return scores


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Verdict of every page: (id, host, path, rule, verdict).

    Where no rule fits, the page is blocked if its host's distrust exceeds both
    LEAST_DISTRUST and its trust, and allowed otherwise. Pages without a host are
    allowed; null html has no links; repeated rows are judged alike; other columns
    are not carried."""
    host, path = url_parts(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules))
    hosts = judged.where("host <> ''").groupBy("host").agg(*verdict_counts())
    links = stored(host_links(pages, host, F.col(html_col), rules), "page-links")
    linked = links.groupBy(F.col("target").alias("host")).agg(*[F.sum(c).alias(c) for c in ("n", "allowed", "blocked")])
    hosts = hosts.unionByName(linked.join(hosts.select("host"), "host", "left_anti"))
    kind = F.when(2 * F.col("allowed") > F.col("n"), "trust").when(2 * F.col("blocked") > F.col("n"), "distrust")
    seeds = stored(hosts.select(kind.alias("kind"), "host").where("kind is not null"), "host-seeds")
    scores = propagate(links.select("source", "target"), seeds)
    of = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    blocked = scores.groupBy(F.col("host").alias("distrusted")).agg(of("trust").alias("trust"), of("distrust").alias("distrust"))
    blocked = blocked.where((F.col("distrust") > F.col("trust")) & (F.col("distrust") > LEAST_DISTRUST)).select("distrusted")
    found = judged.join(blocked, F.col("host") == F.col("distrusted"), "left")
    by_links = F.when(F.col("distrusted").isNotNull(), "block").otherwise("allow")
    return found.select(
        F.col("id").alias(id_col), "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", by_links).alias("verdict")
    )


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block verdicts for every stored web page."""
    return judge_urls(corpus_table(spark, tables_dir, "pages"))
