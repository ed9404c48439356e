"""Judging pages by URL rules and by the trust of their host.

Rules allow or block parts of sites. Pages that no rule fits are judged by their
host: trust spreads from hosts with allowed pages along links, distrust from
hosts with blocked pages against the direction of links (who links to a blocked
host is suspect), both as personalised PageRank over the host graph. A host also
links to its parent domain and back, as parts of one site vouch for each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.session import checkpoint_root

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
DAMPING = 0.85
# Scores have settled when a few more rounds move less than this share of all trust and reach no further host.
TOLERANCE = 1e-2
_ROUNDS_BETWEEN = 5
MIN_TRUST_SHARE = 0.5

_LINK = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rule_of(rules: list[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits host and path, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _host_links(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) links between hosts."""
    linked = pages.select("host", F.explode_outer(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("dst"))
    links = linked.where("dst IS NOT NULL").select(F.col("host").alias("src"), F.translate("dst", _UPPER, _LOWER).alias("dst"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    sites = pages.select("host", parent.alias("parent")).where("parent <> ''").distinct()
    return (
        links.union(sites.select("host", "parent")).union(sites.select("parent", "host"))
        .where("src <> dst AND src <> '' AND dst <> ''").distinct()
    )


def host_trust(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) from links (src, dst) and seeds (host, trust, distrust).

    Runs until the scores have settled and every host that links lead to is reached.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    out = links.groupBy("src").agg((1 / F.count("*")).alias("w"))
    into = links.groupBy("dst").agg((1 / F.count("*")).alias("w"))
    nothing = F.lit(0.0)
    flows = (
        links.join(out, "src").select(F.col("src").alias("host"), F.col("dst").alias("to"), F.col("w").alias("t"), nothing.alias("d"))
        .union(links.join(into, "dst").select(F.col("dst").alias("host"), F.col("src").alias("to"), nothing.alias("t"), F.col("w").alias("d")))
        .checkpoint()
    )
    total = seeds.agg(F.sum("trust"), F.sum("distrust")).first()
    start = seeds.select("host", (F.col("trust") / (total[0] or 1)).alias("trust"), (F.col("distrust") / (total[1] or 1)).alias("distrust")).checkpoint()
    kept = start.select("host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"))
    scores, reached = start, None
    while True:
        before = scores
        for _ in range(_ROUNDS_BETWEEN):
            moved = scores.join(flows, "host").select(
                F.col("to").alias("host"), (damping * F.col("trust") * F.col("t")).alias("trust"), (damping * F.col("distrust") * F.col("d")).alias("distrust")
            )
            scores = moved.union(kept).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        scores = scores.checkpoint()
        change = scores.union(before.select("host", -F.col("trust"), -F.col("distrust"))).groupBy("host").agg(
            F.abs(F.sum("trust")).alias("trust"), F.abs(F.sum("distrust")).alias("distrust")
        ).agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0]
        known, reached = reached, scores.agg(F.count_if(F.col("trust") > 0), F.count_if(F.col("distrust") > 0)).first()
        if reached == known and (change or 0) <= tolerance:
            return scores


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", min_trust_share: float = MIN_TRUST_SHARE) -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust), one row per row of ``pages``.

    Without a rule, a host is blocked when trust is less than ``min_trust_share``
    of its trust and distrust together. Hosts that neither reaches, and urls
    without a host, are allowed.
    """
    url = F.coalesce(url_col, F.lit(""))
    parsed = pages.select(
        F.col(id_col).alias("id"), F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"), F.col(html_col).alias("html"),
    ).withColumn("found", _rule_of(rules))
    share = lambda verdict: F.avg((F.coalesce("found.verdict", F.lit("")) == verdict).cast("double"))
    seeds = parsed.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = host_trust(_host_links(parsed), seeds)
    trusted = F.coalesce(F.col("trust") >= min_trust_share * (F.col("trust") + F.col("distrust")), F.lit(True))
    return parsed.drop("html").join(scores, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(trusted, "allow").otherwise("block")).alias("verdict"), "trust", "distrust",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
