"""Page verdicts from address rules and from trust that flows over links.

Rules decide the addresses that they fit. For the others the host decides: hosts
with allowed pages pass trust on to the hosts they link to (personalised
PageRank), and hosts with blocked pages pass distrust back to the hosts that
link to them. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.llm.shared import cut_lineage

# Host, beginning of the path, verdict. A rule holds for the host's subdomains too.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
FOLLOWED = 0.85  # share of trust that goes on over links
STEPS = 10
LEAST = 0.5  # distrust from which a host is blocked: half of its pages, say
SPREAD = 16  # parts into which a host's pages are dealt

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between :// and the path, A-Z in lower case; empty without ://."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty without ://."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        fitting = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def judge_pages(
    pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Verdict on every page's address.

    A null address, or one without ://, has an empty host and path, fits no rule
    and is allowed, as is a host of which nothing bad is known. Returns page_id,
    host, path, rule (null where none fits) and verdict (allow or block), one
    row for each row of ``pages``.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    named = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    named = named.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules or RULES))
    shares = named.where("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce("fit.verdict", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("fit.verdict", F.lit("")) == "block").cast("double")).alias("distrust"),
    )
    targets = F.array_distinct(F.regexp_extract_all(F.col(html_col).cast("string"), F.lit(LINK), F.lit(1)))
    links = pages.select(host_of(url).alias("source"), F.explode(targets).alias("target"))
    links = links.select("source", F.translate("target", CAPITALS, CAPITALS.lower()).alias("target"))
    bad = host_trust(links.where("source <> '' and source <> target"), shares)
    bad = bad.where((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= LEAST)).select("host", F.lit("block").alias("judged"))
    bad = bad.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    judged = named.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int")).join(bad, ["host", "part"], "left")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "judged", F.lit("allow")).alias("verdict"))


def host_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of each host, between 0 and 1, after STEPS steps over the links.

    ``links`` has source and target, repeated links counting once; ``seeds`` has
    host, trust and distrust between 0 and 1. What a host passes on is divided
    among its links, so each rank is given as a share of the one that the host
    would have if all seeds were wholly trusted, or distrusted. That share doesn't
    depend on how many others link to the same host.
    """
    seed = ((F.col("trust") > 0) | (F.col("distrust") > 0)).cast("double")
    seeds = seeds.select("host", "trust", seed.alias("most_trust"), "distrust", seed.alias("most_distrust"))
    forward, backward = ("trust", "most_trust"), ("distrust", "most_distrust")
    shares = [F.coalesce(F.try_divide(*map(F.col, x)), F.lit(0.0)).alias(x[0]) for x in (forward, backward)]
    links = links.distinct()
    outward = links.groupBy("source").agg(F.count(F.lit(1)).alias("out"))
    inward = links.groupBy("target").agg(F.count(F.lit(1)).alias("in"))
    links = cut_lineage(links.join(outward, "source").join(inward, "target"))
    start = cut_lineage(seeds.select("host", *[(F.col(c) * (1 - FOLLOWED)).alias(c) for c in forward + backward]))
    ranks = start
    if links.isEmpty():
        return ranks.select("host", *shares)
    for step in range(1, STEPS + 1):
        ahead = links.join(ranks, links["source"] == ranks["host"])
        ahead = ahead.select(F.col("target").alias("host"), *[(F.col(c) / F.col("out") * FOLLOWED).alias(c) for c in forward], *[F.lit(0.0).alias(c) for c in backward])
        back = links.join(ranks, links["target"] == ranks["host"])
        back = back.select(F.col("source").alias("host"), *[F.lit(0.0).alias(c) for c in forward], *[(F.col(c) / F.col("in") * FOLLOWED).alias(c) for c in backward])
        ranks = start.union(ahead).union(back).groupBy("host").agg(*[F.sum(c).alias(c) for c in forward + backward])
        if step % 2 == 0:
            ranks = cut_lineage(ranks)
    return ranks.select("host", *shares)
