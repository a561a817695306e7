"""URL filter: rules decide where they fit, trust and distrust spread over links decide elsewhere.

Pages that a rule allows or blocks seed the graph of hosts.  Trust flows from allowed hosts along
links (personalised PageRank, as in TrustRank: Gyongyi et al. 2004); distrust flows from blocked
hosts against the links, to those who link to them.  A host is blocked if distrust makes up more
than ``threshold`` of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.rows import ROW, numbered, pick
from tabflow.session import discard, materialize

#: (host, path, verdict): fits the host and its subdomains where the path starts alike.
Rule = tuple[str, str, str]

DAMPING = 0.85
#: Ranks are settled when a round adds at most this share to the rank of any host.  After k rounds
#: each host then lacks at most k + 1 such shares, too little to show in the rounded verdict.
SETTLED = 1e-12
#: Rounds from one stored table of ranks to the next.
STORE_EVERY = 5
THRESHOLD = 0.5
#: Hosts of the absolute URLs in a page: up to the path as in ``url_part``, or to where the URL ends.
URL_HOST = r"""://([^/?#\s"'<>]+)"""
#: Names with a dot and IPv4 addresses, wherever they stand in a page, with their port; only hosts of
#: the crawl count as linked.  A label is Latin or not, since some scripts put no space before a name.
HOST_NAME = (r"(?<![\p{IsLatin}0-9.-])(?:"
             r"(?:(?:[\p{IsLatin}0-9][\p{IsLatin}\p{M}0-9_-]{0,62}+|[\p{L}0-9&&\P{IsLatin}][\p{L}\p{M}0-9_\-&&\P{IsLatin}]{0,62}+)\.)+"
             r"(?:[Xx][Nn]--[A-Za-z0-9-]++|\p{IsLatin}{2,}+|[\p{L}\p{M}&&\P{IsLatin}]{2,}+)"
             r"|(?:[0-9]{1,3}\.){3}[0-9]{1,3}+(?!\.[0-9]))(?![\p{IsLatin}0-9-])(?::[0-9]{2,5}+(?![\p{L}0-9]))?")

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def longest_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n``: pages of one host that name the other; from ``host`` and ``html``."""
    names = F.concat(F.regexp_extract_all("html", F.lit(URL_HOST), F.lit(1)), F.regexp_extract_all("html", F.lit(HOST_NAME), F.lit(0)))
    named = pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(F.array_distinct(F.transform(
        names, lower_ascii))).alias("target"))
    counted = named.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))
    known = pages.select(F.col("host").alias("target")).distinct()
    return counted.join(known, "target", "left_semi")


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust per host.

    ``links`` has ``source, target, n``; ``seeds`` has ``host, trust, distrust``, any weights.
    Returns ``host, trust, distrust`` for all hosts that some of it reaches.  Both kinds spread in
    one table, by one join and one aggregate a round, until the ranks are settled.  What a round adds
    is compared with each host's own rank, so hosts far from all seeds count as much as near ones.
    """
    total = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    start = seeds.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col("host"), (F.col(kind) / float(t or 1)).alias("rank"))
        for kind, t in zip(("trust", "distrust"), total)])).alias("s")).select("s.*").where("rank > 0")
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "n"))
    out = both.groupBy("kind", "host").agg(F.sum("n").alias("out"))
    edges = materialize(both.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("out")).alias("share")), "edges")
    start = materialize(start, "seeds")
    fresh = start.select("kind", "host", (F.col("rank") * (1 - damping)).alias("rank"), F.lit(0.0).alias("added"))
    rank, stored = fresh.withColumn("added", F.col("rank")), None
    while True:
        for _ in range(STORE_EVERY):
            passed = rank.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), *[
                (F.col(c) * F.col("share") * damping).alias(c) for c in ("rank", "added")])
            rank = passed.unionByName(fresh).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("added").alias("added"))
        rank = materialize(rank, "rank")
        if stored is not None:
            discard(stored)
        stored = rank
        if (rank.agg(F.max(F.try_divide("added", "rank"))).first()[0] or 0) <= settled:
            break
    held = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return rank.groupBy("host").agg(*held)


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          threshold: float = THRESHOLD) -> DataFrame:
    """The rule and verdict for every page: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``distrust``.

    ``rule`` is null where none fits; the verdict then follows from the host's share of distrust.
    Hosts that neither trust nor distrust reaches, and pages without a host, are allowed.
    """
    parts = numbered(pick(pages, id=id_col, url=url_col, html=html_col)).select(
        ROW, "id", lower_ascii(url_part(F.col("url"), 1)).alias("host"), url_part(F.col("url"), 2).alias("path"), "html")
    ruled = materialize(parts.drop("html").withColumn("found", longest_rule(rules)).select("*", "found.*").drop("found", ROW), "ruled")
    seeds = ruled.where("host <> '' and verdict is not null").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("trust"), F.count_if(F.col("verdict") == "block").alias("distrust"))
    links = materialize(host_links(parts), "links")
    reached = spread(links, materialize(seeds, "seeds"))
    # rounding keeps the verdict the same whatever the order of the sums
    share = F.round(F.try_divide(F.col("distrust"), F.col("trust") + F.col("distrust")), 9)
    hosts = materialize(reached.select("host", share.alias("distrust")), "hosts")
    verdict = F.coalesce("verdict", F.when(F.col("distrust") > threshold, "block").otherwise("allow"))
    return ruled.join(hosts, "host", "left").select("id", "host", "path", "rule", verdict.alias("verdict"), "distrust")
