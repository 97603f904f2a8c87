"""URL filters: pages allowed or blocked by rules, and where no rule fits by the trust of their host.

A rule names a host and the start of a path, as in ``example.com/en/``. It fits the host and all its subdomains; of
several rules that fit, the longest decides. Rules also mark hosts: the share of a host's pages that rules allow is
its own trust, the share that they block its own distrust. Both spread over the links between hosts, as in a
personalised PageRank. Trust follows the links, as good hosts seldom link to bad ones. Distrust runs against them, as
who links to bad hosts is suspect. What arrives at a host is divided by what would arrive if every host were marked in
full, so both scores lie between 0 and 1 however many links a host has. A host is blocked if its distrust exceeds
its trust by ``BLOCK_ABOVE``.

Everything is built-in functions, joins and aggregates. Each round of the propagation is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import materialize, run_folder

#: The share of a score that a host passes on along its links.
DAMPING = 0.7
#: A host without a mark of its own whose only link leads to a blocked host, which links nowhere, has a distrust of 0.41.
BLOCK_ABOVE = 0.4
#: The propagation ends when no host's score moves by more than this.
SETTLED = 0.005

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: English, French and Spanish sections, and one site that overrides the rule of its domain.
RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_urls(pages: DataFrame) -> DataFrame:
    """``page_id, host, path`` of the column ``url``; both are empty for a NULL url or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract("url", HOST_AND_PATH, i), F.lit(""))
    return pages.select("page_id", _lower(part(1)).alias("host"), part(2).alias("path"))


def page_links(pages: DataFrame) -> DataFrame:
    """``source, target`` host of every link in the column ``html`` that leads to another host.

    Relative links stay on their host and are left out."""
    source = _lower(F.regexp_extract("url", HOST_AND_PATH, 1)).alias("source")
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.select(source, targets.alias("target")).select("source", _lower(F.col("target")).alias("target"))
    return links.filter("source != '' AND target != source")


def _with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with the longest rule that fits each, and its verdict.

    Rules are looked up once for each host, under the host itself and every domain above it."""
    hosts = urls.select("host").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = hosts.select("host", F.explode(domains).alias("domain")).join(rules, "domain")
    longest_first = F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), F.length("domain"), "rule", "start", "verdict")), False)
    known = known.groupBy("host").agg(longest_first.alias("rules"))
    fits = F.filter("rules", lambda r: F.startswith("path", r["start"]))
    best = F.get(fits, F.lit(0))
    return urls.join(known, "host", "left").select("page_id", "host", "path", best["rule"].alias("rule"), best["verdict"].alias("verdict"))


def host_scores(seeds: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``host, trust, distrust`` from 0 to 1 after both have spread over the links.

    ``seeds`` has every known host once with its own trust and distrust, ``links`` source and target hosts, once for
    each link. Hosts that are only linked to count as well.
    """
    pairs = materialize(links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")), f"{folder}/pairs")

    def passed_on(giver: str, taker: str, kind: str) -> DataFrame:
        given = pairs.groupBy(giver).agg(F.sum("n").alias("all"))
        share = (DAMPING * F.col("n") / F.col("all")).alias("share")
        return pairs.join(given, giver).select(F.col(giver).alias("giver"), F.col(taker).alias("host"), F.lit(kind).alias("kind"), share)

    edges = materialize(passed_on("source", "target", "trust").unionAll(passed_on("target", "source", "distrust")), f"{folder}/edges")
    both = F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "own")
    own = seeds.select("host", both).unionAll(edges.select("host", "kind", F.lit(0.0).alias("own")))
    start = own.groupBy("host", "kind").agg(F.sum("own").alias("own")).select("*", F.col("own").alias("marked"), F.lit(1.0).alias("full"))
    scores = materialize(start, f"{folder}/scores-0")
    turn, moved = 0, not edges.isEmpty()
    while moved:
        turn += 1
        gifts = scores.select(F.col("host").alias("giver"), "kind", "marked", "full").join(edges, ["giver", "kind"])
        sums = [F.sum(F.col(c) * F.col("share")).alias(f"more_{c}") for c in ("marked", "full")]
        received = gifts.groupBy("host", "kind").agg(*sums)
        marked = F.col("own") + F.coalesce("more_marked", F.lit(0.0))
        full = 1 + F.coalesce("more_full", F.lit(0.0))
        change = F.abs(marked / full - F.col("marked") / F.col("full")).alias("change")
        after = scores.join(received, ["host", "kind"], "left").select("host", "kind", "own", marked.alias("marked"), full.alias("full"), change)
        stored = materialize(after, f"{folder}/scores-{turn}")
        moved = not stored.filter(F.col("change") > SETTLED).isEmpty()
        scores = stored.drop("change")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("marked") / F.col("full")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url): allow or block.

    A NULL url, or one without a host, has no rule and is allowed, as is a page whose host nothing is known of. An
    empty path fits no rule, since rules' paths start with a slash. Of equally long rules the one with the longer
    host decides. Repeated rows are judged each, texts may be of any length, and other columns are ignored. Without
    rules or links the rest still holds.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "urls")
    listed = spark.createDataFrame([(r.host, r.name, r.path, r.verdict) for r in rules], "domain string, rule string, start string, verdict string")
    urls = materialize(_with_rules(materialize(split_urls(pages), f"{folder}/urls"), listed), f"{folder}/ruled")
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))
    seeds = urls.filter("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = host_scores(seeds, links, folder)
    bad = scores.filter(F.col("distrust") - F.col("trust") >= BLOCK_ABOVE).select("host", F.lit("block").alias("by_host"))
    return urls.join(bad, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict"))
