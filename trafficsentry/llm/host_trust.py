"""Judge pages by url rules and by what their hosts link to.

A page that a rule fits takes the rule's verdict. The others take their host's,
from two personalised PageRanks over the links between hosts: trust flows from
hosts with allowed pages along links, and distrust flows from hosts with blocked
pages against the links, to those that point at them. A host is blocked when
distrust makes up most of what reaches it.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsentry.session import materialize

DAMPING = 0.85
DISTRUST_SHARE = 0.75
# Rounds end when no host still receives more than this share of what it has. How large the table is plays no part.
SETTLED = 1e-3
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The host and the path of a url: what follows the first ://.
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """A rule such as example.org/news/ fits the host, its subdomains, and paths that start with /news/."""

    address: str
    verdict: str


RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)


def _with_rule(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Adds the longest rule that fits each page, and its verdict."""
    if not rules:
        return pages.withColumn("rule", F.lit(None).cast("string")).withColumn("ruled", F.lit(None).cast("string"))
    known = F.array(*[
        F.struct(F.lit(len(r.address)).alias("length"), F.lit(r.address).alias("address"), F.lit(r.verdict).alias("verdict"),
                 F.lit(r.address.partition("/")[0]).alias("host"), F.lit("/" + r.address.partition("/")[2]).alias("path"))
        for r in rules])
    fits = F.filter(known, lambda r: F.startswith("path", r["path"]) & (
        (F.col("host") == r["host"]) | F.endswith("host", F.concat(F.lit("."), r["host"]))))
    best = F.array_max(fits)
    return pages.withColumn("best", best).withColumn("rule", F.col("best.address")).withColumn("ruled", F.col("best.verdict")).drop("best")


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust of each host.

    seeds has host, trust and distrust (any weights; each is scaled to sum to 1);
    links has source, target and n. Hosts that nothing reaches are left out.
    """
    totals = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    start = materialize(
        seeds.select("host", F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.try_divide(F.col(kind).cast("double"), F.lit(float(total or 0))).alias("rank"))
            for kind, total in zip(("trust", "distrust"), totals, strict=True)])).alias("s"))
        .select("s.kind", "host", "s.rank").where("rank > 0"), "rank-seeds")
    both = links.where("source != target").select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n"))).alias("e")).select("e.*")
    out = both.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    edges = materialize(both.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")), "host-links")
    # Each round passes on what arrived in the last; the sum of all arrivals is the rank.
    moving = ranks = start
    while not moving.isEmpty():
        moving = materialize(
            moving.join(edges, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
            .agg((damping * F.sum(F.col("rank") * F.col("share"))).alias("rank")), "rank-moves")
        ranks = materialize(
            ranks.select("kind", "host", "rank", F.lit(0.0).alias("new")).union(moving.select("kind", "host", "rank", F.col("rank").alias("new")))
            .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("new").alias("new")), "ranks")
        if ranks.where(F.col("new") > SETTLED * F.col("rank")).isEmpty():
            break
        ranks = ranks.drop("new")
    amounts = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*amounts)


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, distrust_share: float = DISTRUST_SHARE) -> DataFrame:
    """A verdict for every page, from page_id, url and html.

    Returns one row per page: page_id, host (A-Z folded), path, rule (the longest
    that fits, else null), verdict (allow or block), trust and distrust of the host.
    rules is a short list that becomes part of the query. Null urls and urls without
    :// have an empty host and path; hosts that neither trust nor distrust reaches are
    allowed. Null html has no links. Repeated rows are judged each; other columns are
    ignored; an empty table gives an empty result.
    """
    address = F.coalesce("url", F.lit(""))
    judged = _with_rule(pages.select(
        "page_id", F.translate(F.regexp_extract(address, _URL, 1), _CAPITALS, _SMALL).alias("host"),
        F.regexp_extract(address, _URL, 2).alias("path"),
        F.when(F.contains("html", F.lit("//")), F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("targets")), rules)
    judged = materialize(judged, "judged-pages")
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("trust"), F.count_if(F.col("ruled") == "block").alias("distrust"))
    links = (
        judged.where("host != ''").select(F.col("host").alias("source"), F.explode("targets").alias("target"))
        .groupBy("source", F.translate("target", _CAPITALS, _SMALL).alias("target")).agg(F.count(F.lit(1)).alias("n")))
    scores = materialize(host_scores(seeds, links), "host-scores")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    own = F.when((distrust > 0) & (distrust >= distrust_share * (trust + distrust)), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
