"""Judges urls by rules and, where none fits, by a tree of path templates for each host.

The tree is built level by level. Under a template, path segments that are many and rare
are variable (numbers, titles) and become one wildcard. Of the others, those whose share
of blocked urls can't be told from their parent's are merged. A template is rejected when
its share of blocked urls, smoothed with that of the template above, is high enough. A
level that brings no other labels, or where the path has ended, leaves the share as it is.

The urls that a rule decides serve as labels, and more can be given. A url that the rules leave open is judged
by the deepest template it fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canalcast.session import checkpoint_root

DEPTH = 4
VARIABLE_KINDS = 8
VARIABLE_SHARE = 0.1
SAME_BRANCH_Z = 1.96
SMOOTHING_URLS = 5.0
REJECTED_SHARE = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` for the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


CRAWL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """(name, verdict) of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _grow(urls: DataFrame, level: int) -> DataFrame:
    """Extend each url's template by its segment at ``level`` and update the smoothed blocked share."""
    urls = urls.withColumn("segment", F.expr(f"coalesce(get(segments, {level}), '')"))
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    nodes = urls.groupBy("host", "template", "segment", "share").agg(*sums)
    above = nodes.groupBy("host", "template").agg(F.count("*").alias("kinds"), F.sum("n").alias("n_above"), F.sum("labelled").alias("labelled_above"))
    nodes = nodes.join(above, ["host", "template"])
    variable = (F.col("kinds") > VARIABLE_KINDS) & (F.col("n") < VARIABLE_SHARE * F.col("n_above"))
    apart = F.col("blocked") - F.col("share") * F.col("labelled")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) * F.col("labelled"))
    branch = (
        F.when(F.col("segment") == "", F.lit(""))
        .when(variable, F.lit("/*"))
        .when(F.abs(apart) <= SAME_BRANCH_Z * spread, F.lit("/~"))
        .otherwise(F.concat(F.lit("/"), "segment"))
    )
    nodes = nodes.withColumn("branch", branch)
    merged = nodes.groupBy("host", "template", "branch", "share", "labelled_above").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    share = (F.col("blocked") + SMOOTHING_URLS * F.col("share")) / (F.col("labelled") + SMOOTHING_URLS)
    same = (F.col("branch") == "") | (F.col("labelled") == F.col("labelled_above"))
    merged = merged.select("host", "template", "branch", F.when(same, F.col("share")).otherwise(share).alias("new_share"))
    grown = nodes.select("host", "template", "segment", "branch").join(merged, ["host", "template", "branch"])
    return urls.join(grown, ["host", "template", "segment"]).select(
        "host", "path", "segments", "n", "labelled", "blocked",
        F.concat("template", "branch").alias("template"), F.col("new_share").alias("share"),
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], depth: int = DEPTH, labels: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, rule, verdict, template and blocked_share.

    ``rule`` is the longest rule that fits, else null, and then its verdict holds. A null url
    or one without ``://`` has an empty host and path, which form a template of their own.
    Segments below ``depth`` don't split templates. Without any label nothing is blocked.
    ``labels`` (url, verdict: allow or block) are further urls for the templates to learn from,
    whether or not they are among the pages.
    """
    checkpoint_root(pages.sparkSession)
    host, path = F.col("host"), F.col("path")
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    name, verdict = longest_rule(rules, host, path)
    ruled = parsed.select("page_id", "host", "path", name.alias("rule"), verdict.alias("ruled"))

    known = ruled.select("host", "path", "ruled")
    if labels is not None:
        known = known.union(labels.select(url_host(F.col("url")), url_path(F.col("url")), "verdict"))
    urls = known.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("ruled").alias("labelled"), F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked")
    ).checkpoint()
    whole = urls.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l")).first()
    prior = (whole.b or 0) / whole.l if whole.l else 0.0
    sites = urls.groupBy("host").agg(((F.sum("blocked") + SMOOTHING_URLS * prior) / (F.sum("labelled") + SMOOTHING_URLS)).alias("share"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.join(sites, "host").select("*", segments.alias("segments"), F.lit("").alias("template"))
    for level in range(depth):
        urls = _grow(urls, level).checkpoint()

    judged = urls.select("host", "path", F.concat("host", "template").alias("template"), F.col("share").alias("blocked_share"))
    learnt = F.when(F.col("blocked_share") >= REJECTED_SHARE, "block").otherwise("allow")
    return ruled.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", "blocked_share"
    )


def page_url_verdicts(spark, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's url, by the crawl rules and the templates learnt from them."""
    return judge_urls(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), CRAWL_RULES)
