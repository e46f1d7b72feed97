"""Allowing and blocking pages by their address.

Rules name a host, with all its subdomains, and the beginning of a path; the
longest fitting rule decides.  Pages under no rule are judged by their host's
place among the hosts.  Trust flows from hosts with allowed pages along their
links (personalised PageRank), and distrust flows against the links from hosts
with blocked pages: who links to a bad host is suspect, whoever it links to is
not.  A host also links to the domain it belongs to and back, since
they share an owner.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)(?:href|src)\s{0,9}=\s{0,9}["']?[a-z][a-z0-9+.-]{0,20}://([^/?#"'\s<>]+)"""
FOLLOW = 0.85
SETTLED = 0.01


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules that name it or a domain above it, longest first."""
    fitting = hosts.select("host", F.explode(_domains(F.col("host"))).alias("of")).join(
        rules.select(F.col("host").alias("of"), "path", "verdict"), "of"
    )
    rule = F.struct(
        (-F.length("of") - F.length("path")).alias("order"),
        F.concat("of", "path").alias("rule"),
        "path",
        "verdict",
    )
    return fitting.groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("rules"))


def host_ranks(links: DataFrame, seeds: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust of every host that the seeds reach.

    ``links`` has ``source``, ``target`` and ``n``; ``seeds`` has ``host``,
    ``trust`` and ``distrust``.  Returns ``host``, ``trust``, ``distrust``.
    What the seeds give is passed on until less than the share ``settled`` of it is
    still on its way; each step leaves at most ``FOLLOW`` of it, so this ends on any graph.
    """
    onward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    steps = onward.unionByName(back)
    totals = steps.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    steps = stage(steps.join(totals, ["kind", "host"]).withColumn("share", F.col("n") / F.col("total")), "links")
    given = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
    given = stage(given.where("score > 0"), "seeds")
    moving, ranks = given, given.withColumn("score", F.col("score") * (1 - FOLLOW))
    total = left = given.agg(F.sum("score")).first()[0] or 0.0
    while left > settled * total:
        flow = moving.join(steps, ["kind", "host"]).groupBy(F.col("to").alias("host"), "kind")
        moving = stage(flow.agg(F.sum(F.col("score") * F.col("share") * FOLLOW).alias("score")), "flow")
        left = moving.agg(F.sum("score")).first()[0] or 0.0
        ranks = ranks.unionByName(moving.withColumn("score", F.col("score") * (1 - FOLLOW)))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, keep: list[str] | None = None, settled: float = SETTLED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``pages`` needs ``url`` and ``html``.  ``rules`` has ``host``, ``path``
    and ``verdict`` (``allow`` or ``block``).  ``rule`` is the deciding
    rule's host and path, null where none fits; then the host's ranks decide,
    and a host that neither trust nor distrust reaches is allowed.  A null url
    or one without ``://`` has an empty host and path.  ``keep`` names the
    columns to return (default all), of which those with the names of new columns are
    replaced.
    """
    new = ("host", "path", "rule", "verdict")
    keep = [c for c in (pages.columns if keep is None else keep) if c not in new]
    links = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))
    rows = stage(
        pages.select(
            F.struct(*keep).alias("page"),
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            F.transform(links, lambda h: F.translate(h, UPPER, LOWER)).alias("links"),
        ),
        "pages",
    )
    hosts = stage(rows.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    by_host = _rules_by_host(hosts, rules)
    first = F.get(F.filter("rules", lambda r: F.startswith("path", r["path"])), F.lit(0))
    ruled = rows.join(by_host, "host", "left").withColumn("by", first)
    ruled = stage(ruled.select("page", "host", "path", "by.rule", "by.verdict", "links"), "ruled")

    linked = ruled.select(F.col("host").alias("source"), F.explode("links").alias("target")).groupBy("source", "target")
    linked = linked.agg(F.count("*").cast("double").alias("n"))
    above = hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).where("domain <> host and instr(domain, '.') > 0")
    owned = above.select(F.col("host").alias("source"), F.col("domain").alias("target"), F.lit(1.0).alias("n"))
    owner = owned.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    edges = linked.unionByName(owned).unionByName(owner).where("source <> target")
    share = lambda verdict: F.avg((F.coalesce("verdict", F.lit("")) == verdict).cast("double"))
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    suspect = host_ranks(edges, seeds, settled).where("distrust > trust").select("host", F.lit(True).alias("suspect"))
    judged = ruled.join(suspect, "host", "left")
    by_rank = F.when(F.coalesce("suspect", F.lit(False)), "block").otherwise("allow")
    return judged.select("page.*", "host", "path", "rule", F.coalesce("verdict", by_rank).alias("verdict"))
