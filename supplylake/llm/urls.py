"""Allowing or blocking pages by URL.

Rules decide where they fit.  For other pages the link graph between hosts
decides: trust spreads from allowed pages along links, and distrust spreads
from blocked pages against them, to hosts that link there.  Both are
personalised PageRank.  So is a third score, spread like distrust but from hosts
that distrust doesn't reach: it tells how much of what a host links to is
harmless.  A host is blocked if distrust prevails over the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.llm.text import lower_ascii
from supplylake.session import scratch_table

LINK = r"""(?i)\s(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _after_scheme(url: Column) -> Column:
    return F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lowered; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The number of the longest rule that fits, NULL if none does; of equally long ones a block wins."""
    found = F.lit(None).cast("int")
    for n in sorted(range(len(rules)), key=lambda n: (len(str(rules[n])), not rules[n].allow)):
        found = F.when(rules[n].fits(host, path), n).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts: ``a``, ``b`` and their number ``links``.

    ``pages`` has ``host`` and ``html``.  Besides the links in pages, a host and
    the domains above it that are hosts themselves are linked both ways, since
    one owner runs them.  A suffix such as ``co.uk`` is no host and links nobody.
    """
    targets = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("b"))
    written = targets.select("a", lower_ascii(F.col("b")).alias("b")).where("a <> b and a <> ''").groupBy("a", "b").count()
    hosts = pages.select("host").union(written.select("b")).where("host <> ''").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels) - 1), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    domains = hosts.where(F.size(labels) > 2).select(F.col("host").alias("a"), F.explode(above).alias("b"))
    domains = domains.join(hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b")
    both = domains.union(domains.select("b", "a")).withColumn("count", F.lit(1))
    return written.union(both).groupBy("a", "b").agg(F.sum("count").alias("links"))


def _settled(before: DataFrame, after: DataFrame, tolerance: float) -> bool:
    """Whether ``after`` has no host that ``before`` lacks, and no score that differs by more than ``tolerance`` of itself."""
    both = after.join(before.withColumnRenamed("score", "old"), ["kind", "host"], "left")
    return both.where(F.col("old").isNull() | (F.abs(F.col("score") - F.col("old")) > tolerance * F.col("score"))).isEmpty()


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 12, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank for several kinds of seeds at once.

    ``seeds`` has ``kind``, ``host`` and ``score``; ``links`` has ``kind``,
    ``a``, ``b`` and ``links``.  A host passes its score on in proportion to
    its links.  What a host without links can't pass on is left out, which
    scales all scores of its kind alike.  Returns ``kind``, ``host``, ``score``.

    After at least ``rounds`` rounds it ends when four more reach no new host
    and change no score by more than ``tolerance`` of itself.
    """
    out = links.groupBy("kind", "a").agg(F.sum("links").alias("out"))
    edges = scratch_table(
        links.join(out, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (F.col("links") / F.col("out")).alias("part")),
        "host-links",
    )
    base = scratch_table(seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score")), "host-seeds")
    ranks = before = base
    for n in count(1):
        passed = ranks.join(edges, ["kind", "host"]).select(
            "kind", F.col("b").alias("host"), (F.col("score") * F.col("part") * damping).alias("score")
        )
        ranks = passed.union(base).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if n % 4 == 0:
            ranks = scratch_table(ranks, "host-ranks")
            if n >= rounds and _settled(before, ranks, tolerance):
                return ranks
            before = ranks


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], threshold: float = 0.5) -> DataFrame:
    """A verdict for each of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL if none fits),
    ``verdict`` (``allow`` or ``block``) and the host's ``trust``, ``distrust``
    and ``harmless`` scores.  Where no rule fits, a page is blocked if distrust
    makes up more than ``threshold`` of its host's scores; a host that no score
    reaches is allowed, and so is a page without a host.  Rows that repeat a page
    are each returned.  Other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    placed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    placed = placed.withColumn("n", matching_rule(rules, F.col("host"), F.col("path")))
    names = F.array(*[F.lit(str(rule)) for rule in rules]).cast("array<string>")
    allows = F.array(*[F.lit(rule.allow) for rule in rules]).cast("array<boolean>")
    judged = placed.withColumns({"rule": F.get(names, F.col("n")), "allowed": F.get(allows, F.col("n"))})

    links = scratch_table(host_links(placed), "host-links")
    against = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "links")
    graph = links.select(F.lit("trust").alias("kind"), "a", "b", "links").union(against.select(F.lit("distrust"), "*"))
    part = lambda found: F.avg(F.coalesce(found, F.lit(False)).cast("double"))
    own = judged.where("host <> ''").groupBy("host").agg(part(F.col("allowed")).alias("trust"), part(~F.col("allowed")).alias("distrust"))
    own = scratch_table(own, "judged-hosts")
    seeds = own.select("host", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("score")) for k in ("trust", "distrust")])))
    spread_out = spread(seeds.where("score > 0"), graph)

    reached = spread_out.where("kind = 'distrust'").select("host")
    others = links.select(F.col("b").alias("host")).union(own.select("host")).distinct().join(reached, "host", "left_anti")
    unjudged = own.where("distrust > 0").select("host", (1 - F.col("trust") - F.col("distrust")).alias("score"))
    calm = others.withColumn("score", F.lit(1.0)).union(unjudged.where("score > 0")).withColumn("kind", F.lit("harmless"))
    scores = spread_out.unionByName(spread(calm, against.withColumn("kind", F.lit("harmless"))))
    kinds = ["trust", "distrust", "harmless"]
    hosts = scores.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in kinds])
    hosts = scratch_table(hosts, "host-scores")

    known = judged.drop("html", "n").join(hosts, "host", "left").fillna(0.0, kinds)
    suspect = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust") + F.col("harmless"))
    verdict = F.when(F.coalesce("allowed", ~suspect), "allow").otherwise("block")
    return known.select("page_id", "host", "path", "rule", verdict.alias("verdict"), *kinds)
