"""URL filtering with a tree of path templates for each host.

Segments that vary become wildcards, sibling branches whose labelled pages do not
differ by a statistical test are merged, and a template is rejected when the share of blocked pages among those
with a known verdict is high.  The share is smoothed with that of the same
template on all hosts, so that few known pages decide little.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import settle


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; empty for null and without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest ``(verdict, host/path)`` rule that fits, and its verdict.

    A rule fits its host and all subdomains when the path starts with its own.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, action).otherwise(verdict)
    return found, verdict


def _wildcards(paths: DataFrame, rare: float) -> DataFrame:
    """Add ``template``: per host, segments that are rare among their siblings as ``*``.

    The tree grows level by level, each written before the next.  A path leaves when it
    ends, or when no other one shares its template so far: then all its further segments
    are as common as they can be and stay.
    """
    rest = F.filter(F.split("shape", "/"), lambda s: s != "")
    level, done = paths.withColumn("rest", rest).withColumn("template", F.lit("")), None
    while True:
        level = level.withColumn("segment", F.coalesce(F.get("rest", F.lit(0)), F.lit("")))
        own = level.groupBy("host", "template", "segment").agg(F.sum("pages").alias("own"), F.count("*").alias("shapes"))
        siblings = own.groupBy("host", "template").agg(F.sum("own").alias("siblings"), (F.sum("shapes") == 1).alias("alone"))
        names = own.join(siblings, ["host", "template"]).select(
            "host", "template", "segment", "alone", F.when(F.col("own") < rare * F.col("siblings"), "*").otherwise(F.col("segment")).alias("name")
        )
        added = F.when(F.col("alone"), F.col("rest")).when(F.col("segment") == "", F.array().cast("array<string>")).otherwise(F.array("name"))
        placed = level.join(names, ["host", "template", "segment"]).select(
            *paths.columns, F.slice("rest", 2, F.greatest(F.size("rest"), F.lit(1))).alias("rest"),
            F.concat("template", F.array_join(F.transform(added, lambda s: F.concat(F.lit("/"), s)), "")).alias("template"),
            (F.col("alone") | (F.col("segment") == "")).alias("ends"),
        )
        placed = settle(placed, "url-level")
        ended = placed.where("ends").select(*paths.columns, "template")
        done = ended if done is None else done.union(ended)
        level = placed.where("not ends").drop("ends")
        if level.isEmpty():
            return done


def _smoothed(blocked: Column, known: Column, prior: Column, weight: float) -> Column:
    return (blocked + weight * prior) / (known + weight)


def _like_siblings(known: Column, blocked: Column, all_known: Column, all_blocked: Column) -> Column:
    """Whether a branch's blocked share fits that of its siblings, by a two-proportion test at 5%."""
    others, share = all_known - known, all_blocked / all_known
    error = F.sqrt(share * (1 - share) * (1 / known + 1 / others))
    gap = F.abs(blocked / known - (all_blocked - blocked) / others)
    return F.when((known > 0) & (others > 0), gap <= 1.96 * error).otherwise(False)


def template_purity(paths: DataFrame, rare: float, weight: float) -> DataFrame:
    """Blocked share of each ``host, shape`` from ``pages, known, blocked`` of all."""
    placed = settle(_wildcards(paths, rare), "url-templates")
    sums = [F.sum(c).alias(c) for c in ("known", "blocked")]
    overall = placed.agg(*sums).first()
    prior = (overall.blocked or 0) / max(1, overall.known or 0)
    everywhere = placed.groupBy("template").agg(*sums).select(
        "template", _smoothed(F.col("blocked"), F.col("known"), F.lit(prior), weight).alias("elsewhere")
    )
    branches = placed.groupBy("host", "template").agg(*sums).join(everywhere, "template")
    branches = branches.withColumn("parent", F.regexp_replace("template", r"/[^/]*$", ""))
    family = branches.groupBy("host", "parent").agg(F.sum("known").alias("all_known"), F.sum("blocked").alias("all_blocked"))
    alike = _like_siblings(*map(F.col, ("known", "blocked", "all_known", "all_blocked")))
    branches = branches.join(family, ["host", "parent"]).withColumn("branch", F.when(alike, "").otherwise(F.col("template")))
    merged = branches.groupBy("host", "parent", "branch").agg(*sums, F.avg("elsewhere").alias("elsewhere")).select(
        "host", "parent", "branch", _smoothed(F.col("blocked"), F.col("known"), F.col("elsewhere"), weight).alias("purity")
    )
    judged = branches.join(merged, ["host", "parent", "branch"]).select("host", "template", "purity")
    return placed.join(judged, ["host", "template"]).select("host", "shape", "template", "purity")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], rare: float = 0.02, weight: float = 4.0, reject: float = 0.5
) -> DataFrame:
    """Allow or block each page by rule, else by its URL's template.

    ``pages`` needs ``page_id`` and ``url``.  Returns ``page_id, host, path,
    rule, template, verdict``.  The pages that a rule decides are the labelled
    ones from which the templates learn.  Segments with a digit are variable
    from the start.  URLs that are null or lack ``://`` share the template of
    the empty host.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    shape = F.regexp_replace("path", r"(?<=/)[^/0-9]*+[0-9][^/]*+", "*")
    parsed = settle(parsed.select("*", rule.alias("rule"), verdict.alias("ruled"), shape.alias("shape")), "urls")
    paths = parsed.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("known"), F.count_if(F.col("ruled") == "block").alias("blocked")
    )
    found = settle(template_purity(paths, rare, weight), "url-verdicts")
    by_template = F.when(F.col("purity") >= reject, "block").otherwise("allow")
    return parsed.join(found, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", "template", F.coalesce("ruled", by_template).alias("verdict")
    )
